"""Versioned outputs with atomic commits, so an interrupted job leaves the previous version readable.

Spark writes each change to a new subfolder; a numbered manifest in ``_versions`` then lists the
active subfolders. A write may carry an idempotency tag, such as a build date or a batch ID, and is
skipped if that tag was already committed, which makes restarts safe. Each output supports a single writer.
"""

import dataclasses
import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landweave.operators.skew import broadcast_if_small, join_lookup
from landweave.sources.folders import Folder

MAX_FOLDERS_BEFORE_COMPACTION = 64
MAX_CHANGE_SETS_BEFORE_COMPACTION = 16
REWRITE_CHANGE_RATIO = 0.25

# All string tags are recorded. Integer tags must increase, so only the highest needs to be stored.
Tag = str | int | None


@dataclass(frozen=True)
class Version:
    """Manifest of one output version: base data ``folders`` and the keyed ``changes`` applied on top."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    schema: dict | None = None
    tags: list[str] = field(default_factory=list)
    batch: int = -1

    def has(self, tag: Tag) -> bool:
        """Return whether a write with this tag was already committed."""
        return tag <= self.batch if isinstance(tag, int) else tag in self.tags


class Output:
    """An output folder whose current contents are defined by its latest manifest."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)
        self._notes = Folder(spark, f"{self._root.path}/_versions")

    def version(self) -> Version:
        """Return the current version, or version 0 if nothing has been committed."""
        manifests = self._notes.names()
        return (
            Version(**json.loads(self._notes.read_text(manifests[-1])))
            if manifests
            else Version()
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._notes.names())

    def has_tag(self, tag: Tag) -> bool:
        """Return whether a write with this tag was already committed."""
        return self.version().has(tag)

    def superseded(self) -> list[str]:
        """List unreferenced subfolders left by earlier runs, for a retention policy to expire."""
        current = self.version()
        data_folders = filter(
            re.compile(r"v\d+-[0-9a-f]{16}").fullmatch, self._root.names()
        )
        return self._paths(
            [
                name
                for name in data_folders
                if name not in current.folders + current.changes
            ]
        )

    def _required_version(self) -> Version:
        current = self.version()
        if not current.number:
            raise FileNotFoundError(f"Nothing has been stored at {self._root.path}")
        return current

    def _paths(self, names: Sequence[str]) -> list[str]:
        return [f"{self._root.path}/{name}" for name in names]

    def _write(self, current: Version, write_fn: Callable[[str], None]) -> str:
        name = self._root.new_name(f"v{current.number + 1}")
        write_fn(f"{self._root.path}/{name}")
        return name

    def _commit(self, old: Version, tag: Tag, **updates) -> None:
        tag_fields = (
            {"batch": tag}
            if isinstance(tag, int)
            else {"tags": [*old.tags, tag] if tag else old.tags}
        )
        new = dataclasses.replace(old, number=old.number + 1, **tag_fields, **updates)
        self._notes.write_text(
            f"{new.number:012d}.json", json.dumps(dataclasses.asdict(new))
        )
        self._notes.discard(f"{old.number:012d}.json")
        for name in set(old.folders + old.changes) - set(new.folders + new.changes):
            self._root.discard(name)


class Publication(Output):
    """A set of downloadable files, such as Shapefiles or CSV, that is always overwritten in full."""

    def replace(
        self, write_fn: Callable[[str], None], tag: Tag = None
    ) -> "Publication":
        """Call ``write_fn`` with a new folder path and publish the files it writes there."""
        current = self.version()
        if not current.has(tag):
            self._commit(current, tag, folders=[self._write(current, write_fn)])
        return self

    def folder(self) -> str:
        """Return the path of the folder that contains only the published files."""
        return self._paths(self._required_version().folders)[0]


class StoredTable(Output):
    """A versioned Parquet table that supports overwrite, append and merge."""

    def read(self) -> DataFrame:
        """Return the current snapshot, merging any pending change sets on read."""
        current = self._required_version()
        base_df = self._scan(current, current.folders)
        if not current.changes:
            return base_df
        changed_keys = self._changes(current).select(current.keys)
        unchanged_df = join_lookup(
            base_df, changed_keys, current.keys, "left_anti", nulls_match=True
        )
        return unchanged_df.unionByName(
            self._latest_changes(current).where("NOT _deleted").select(base_df.columns)
        )

    def read_in_place(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current snapshot like ``read``, optimized for wide rows with fixed-width keys.

        Only keys are shuffled, unless the changed keys are too many to broadcast.
        ``key_filter`` filters rows by key before the changes are applied.
        """
        current = self._required_version()
        base_df = key_filter(self._scan(current, current.folders))
        if not current.changes:
            return base_df
        changes_df = key_filter(self._changes(current))
        latest_df = changes_df.groupBy(current.keys).agg(
            F.max("_version").alias("_latest")
        )
        versions_df = base_df.unionByName(changes_df, allowMissingColumns=True)
        joined_df = join_lookup(
            versions_df,
            broadcast_if_small(latest_df, latest_df.count()),
            current.keys,
            nulls_match=True,
        )
        return joined_df.where("_version <=> _latest AND _deleted IS NOT TRUE").select(
            base_df.columns
        )

    def last_appended(self) -> DataFrame:
        """Return the rows of the most recent append, without applying later changes."""
        current = self._required_version()
        return self._scan(current, current.folders[-1:])

    def replace(self, rows: DataFrame, tag: Tag = None) -> "StoredTable":
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        current = self.version()
        if not current.has(tag):
            folder = self._write(current, rows.write.parquet)
            self._commit(
                current,
                tag,
                folders=[folder],
                changes=[],
                schema=rows.schema.jsonValue(),
            )
        return self

    def seed(self, rows: DataFrame) -> "StoredTable":
        """Initialize the table with ``rows`` if it does not exist."""
        return self if self.exists() else self.replace(rows)

    def append(self, rows: DataFrame, tag: Tag = None) -> "StoredTable":
        """Append rows, filling missing columns with null. Existing data is only rewritten for compaction."""
        current = self.version()
        if not current.number:
            return self.replace(rows, tag)
        if current.has(tag):
            return self
        if current.changes:
            # Apply pending changes first so they cannot mask a newly appended row with the same key.
            current = self.replace(self.read()).version()
        elif len(current.folders) >= MAX_FOLDERS_BEFORE_COMPACTION:
            current = self._join_small_folders(current)
        folder = self._write(
            current,
            rows.to(StructType.fromJson(current.schema).toNullable()).write.parquet,
        )
        self._commit(current, tag, folders=[*current.folders, folder])
        return self

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        delete: str = "false",
        tag: Tag = None,
    ) -> "StoredTable":
        """Upsert one row per key, or delete the key where the SQL condition ``delete`` is true.

        Only the given rows are written. Key comparison is null-safe.
        """
        current = self.version()
        if not current.number:
            return self.replace(rows.where(f"({delete}) IS NOT TRUE"), tag)
        if current.has(tag):
            return self
        if current.changes and current.keys != list(keys):
            raise ValueError(
                f"{self._root.path} is keyed by {current.keys}, not by {list(keys)}"
            )
        change_set = rows.selectExpr(
            *StructType.fromJson(current.schema).names,
            f"({delete}) IS TRUE AS _deleted",
            f"{current.number}L AS _version",
        )
        folder = self._write(current, change_set.write.parquet)
        self._commit(current, tag, changes=[*current.changes, folder], keys=list(keys))
        if len(current.changes) + 1 >= MAX_CHANGE_SETS_BEFORE_COMPACTION:
            self._compact()
        return self

    def _join_small_folders(self, current: Version) -> Version:
        """Compact the smaller half of the folders into one, to limit the folder count of long-running streams."""
        smallest = sorted(current.folders, key=self._root.size)[
            : len(current.folders) // 2
        ]
        compacted = self._write(current, self._scan(current, smallest).write.parquet)
        self._commit(
            current,
            None,
            folders=[
                *(name for name in current.folders if name not in smallest),
                compacted,
            ],
        )
        return self.version()

    def _compact(self) -> None:
        """Compact the change sets into one, or rewrite the table if they exceed ``REWRITE_CHANGE_RATIO`` of its size."""
        current = self.version()
        change_bytes, base_bytes = (
            sum(map(self._root.size, names))
            for names in (current.changes, current.folders)
        )
        if change_bytes > REWRITE_CHANGE_RATIO * base_bytes:
            self.replace(self.read())
        else:
            self._commit(
                current,
                None,
                changes=[
                    self._write(current, self._latest_changes(current).write.parquet)
                ],
            )

    def _scan(self, current: Version, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(current.schema)).parquet(
            *self._paths(folders)
        )

    def _changes(self, current: Version) -> DataFrame:
        schema = (
            StructType.fromJson(current.schema)
            .add("_deleted", "boolean")
            .add("_version", "long")
        )
        return self.spark.read.schema(schema).parquet(*self._paths(current.changes))

    def _latest_changes(self, current: Version) -> DataFrame:
        changes_df = self._changes(current)
        if len(current.changes) == 1:
            return changes_df
        latest_record = F.max_by(F.struct(*changes_df.columns), "_version")
        return (
            changes_df.groupBy(current.keys)
            .agg(latest_record.alias("latest"))
            .select("latest.*")
        )


def replace_table(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with ``rows`` and return a DataFrame that reads it back."""
    return StoredTable(rows.sparkSession, location).replace(rows).read()
