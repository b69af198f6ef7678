"""Line-level deduplication across documents, backed by an index that supports upserts and deletes.

A line's key is its 128-bit digest after trimming ASCII whitespace and lowercasing A-Z. The index
stores key-to-document references, an exact reference count per key, and sharded cuckoo filters of
the repeated keys. The filters rule out most lines; only the remaining candidates are verified against
the exact counts. The index always reflects the original texts, so after documents are deleted, the
rest deduplicate exactly as if the deleted ones had never been indexed.
"""

import hashlib
import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landweave.llm.arrays import to_utf8_bytes, slice_batches, to_uint64
from landweave.llm.cuckoo import CuckooFilter
from landweave.llm.frames import (
    DOCUMENT_KEY,
    join_documents,
    select_key_and_text,
    materialize_result,
    text_column,
)
from landweave.operators.relational import union_by_name
from landweave.operators.skew import broadcast_if_small, join_lookup
from landweave.session import register_pickle_by_value
from landweave.settings import Limit
from landweave.sources.folders import Folder
from landweave.sources.scratch import materialize, scratch_path, scratch_scope
from landweave.sources.store import Output

register_pickle_by_value(__name__)

# Target number of keys per filter shard, and of lines probed against a shard at a time.
KEYS_PER_SHARD = Limit("spark.landweave.llm.shardKeys", 250_000)
FEWEST_SHARDS = 64
UPDATES_BEFORE_COMPACTION = 16

LINE_KEY = ["high", "low"]
LINE_SCHEMA = "doc_id long, text_hash long, row long, line int, high long, low long"
TABLE_SCHEMAS = {
    "references": "high long, low long, doc_id long, delta long",
    "counts": "high long, low long, documents long, keeper long, before long, version long",
    "filters": "shard long, content binary, shards long, version long",
}


def dedup_lines(
    documents: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    counted: bool = True,
) -> DataFrame:
    """Deduplicate lines as in ``LineIndex.dedup``, using a temporary index of only these documents."""
    spark = documents.sparkSession

    def find_lines_to_drop() -> DataFrame:
        index = LineIndex(spark, scratch_path(spark), min_chars, min_documents)
        lines = index.lines_of(documents)
        return index.update(lines, documents.select("doc_id")).surplus(lines)

    return _drop_lines(
        documents, materialize_result(spark, find_lines_to_drop), counted
    )


class LineIndex(Output):
    """Incremental index of the lines in a corpus.

    A line is repeated if it has at least ``min_chars`` code points after trimming and occurs in at least
    ``min_documents`` documents. Rows that share a ``doc_id`` count as one document, and a null id sorts first.
    Updates are atomic and idempotent, and write only the references, counts and filter shards that change.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_chars: int = 20,
        min_documents: int = 3,
    ):
        super().__init__(spark, location)
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        self.min_chars = min_chars
        self.min_documents = min_documents
        if self._summary()["rule"] != [min_chars, min_documents]:
            raise ValueError(
                f"{location} was built with min_chars and min_documents of {self._summary()['rule']}"
            )

    def insert(self, documents: DataFrame) -> "LineIndex":
        """Upsert documents into the index by ``doc_id``."""
        with scratch_scope():
            return self.update(self.lines_of(documents), documents.select("doc_id"))

    def delete(self, ids: DataFrame) -> "LineIndex":
        """Delete documents from the index by ``doc_id``. Their text is not required, and unknown ids are ignored."""
        return self.update(self._no_rows(LINE_SCHEMA), ids.select("doc_id"))

    def dedup(self, documents: DataFrame, counted: bool = True) -> DataFrame:
        """Remove repeated lines. If ``counted``, add ``n_lines`` (the original line count) and ``n_dropped``.

        Text is split on line feeds. The indexed document with the largest id that contains a repeated line
        keeps all its occurrences of that line. Null text stays null and counts as one line.
        """
        lines_to_drop = materialize_result(
            self.spark, lambda: self.surplus(self.lines_of(documents))
        )
        return _drop_lines(documents, lines_to_drop, counted)

    def counts(self) -> DataFrame:
        """Return each active key's document count (``documents``) and largest document id (``keeper``)."""
        return (
            self._latest(self._log("counts"), LINE_KEY)
            .where("documents > 0")
            .drop("before", "version")
        )

    def lines_of(self, documents: DataFrame) -> DataFrame:
        """Hash every line that meets ``min_chars`` and materialize the result, one row per line."""
        with_row_ids = select_key_and_text(documents).withColumn(
            "row", F.monotonically_increasing_id()
        )
        return materialize(
            with_row_ids.mapInArrow(partial(_hash_lines, self.min_chars), LINE_SCHEMA)
        )

    def surplus(self, lines: DataFrame) -> DataFrame:
        """Return the line numbers to remove from each document, in a ``dropped`` array column."""
        summary = self._summary()
        lines = lines.withColumn("shard", _shard_id(max(summary["shards"], 1)))
        # A hot key (e.g. a line in a third of all documents) skews its shard, so salt each shard by its load
        # and replicate its filter for every salt value.
        salt_counts = lines.groupBy("shard").agg(
            F.ceil(F.count("*") / KEYS_PER_SHARD.of(self.spark)).alias("copies")
        )
        salt_counts = broadcast_if_small(salt_counts, summary["shards"])
        salted = lines.join(salt_counts, "shard").withColumn(
            "copy", F.expr("pmod(xxhash64(row, line), copies)")
        )
        filters = self._filters(summary).join(salt_counts, "shard")
        filters = filters.selectExpr(
            "shard + 0 AS shard", "content", "explode(sequence(0, copies - 1)) AS copy"
        )
        candidates = (
            salted.groupBy("shard", "copy")
            .cogroup(filters.groupBy("shard", "copy"))
            .applyInArrow(_probe_shard, LINE_SCHEMA)
        )
        repeated = (
            self.counts()
            .where(F.col("documents") >= self.min_documents)
            .drop("documents")
        )
        confirmed = join_lookup(
            candidates,
            broadcast_if_small(repeated, summary["repeated"]),
            LINE_KEY,
            "inner",
        )
        return (
            confirmed.where("NOT doc_id <=> keeper")
            .groupBy(DOCUMENT_KEY)
            .agg(F.collect_set("line").alias("dropped"))
        )

    def update(self, lines: DataFrame, ids: DataFrame) -> "LineIndex":
        """Replace all indexed lines of the documents in ``ids`` with ``lines``, the output of ``lines_of``."""
        current = self.version()
        folder = self._write(
            current, partial(self._write_update, lines, ids, current.number + 1)
        )
        self._commit(current, None, folders=[*current.folders, folder])
        return (
            self.compact()
            if len(current.folders) >= UPDATES_BEFORE_COMPACTION
            else self
        )

    def compact(self) -> "LineIndex":
        """Compact all updates into a single snapshot, dropping deleted entries."""
        current, summary = self.version(), self._summary()

        def write_snapshot(path: str) -> None:
            self._store(
                path, "references", _sum_reference_deltas(self._log("references"))
            )
            self._store(
                path,
                "counts",
                self._latest(self._log("counts"), LINE_KEY).where("documents > 0"),
            )
            self._store(path, "filters", self._filters(summary))
            Folder(self.spark, path).write_text("summary.json", json.dumps(summary))

        self._commit(current, None, folders=[self._write(current, write_snapshot)])
        return self

    def _write_update(
        self, lines: DataFrame, ids: DataFrame, version: int, path: str
    ) -> None:
        old_refs = join_lookup(
            self._log("references"),
            ids.distinct(),
            ["doc_id"],
            "left_semi",
            nulls_match=True,
        )
        new_refs = (
            lines.select(*LINE_KEY, "doc_id")
            .distinct()
            .withColumn("delta", F.lit(1).cast("long"))
        )
        deltas = self._store(
            path,
            "references",
            _sum_reference_deltas(
                union_by_name(new_refs, old_refs.withColumn("delta", -F.col("delta")))
            ),
        )
        counts = self._store(
            path, "counts", self._recount(deltas).withColumn("version", F.lit(version))
        )

        step_expr = f"int(documents >= {self.min_documents}) - int(before >= {self.min_documents}) AS step"
        membership_changes = counts.selectExpr(*LINE_KEY, step_expr).where("step <> 0")
        before = self._summary()
        after = {
            **before,
            "repeated": before["repeated"]
            + (membership_changes.agg(F.sum("step")).first()[0] or 0),
        }
        while not after["shards"] or after["repeated"] > after[
            "shards"
        ] * KEYS_PER_SHARD.of(self.spark):
            after["shards"] = max(FEWEST_SHARDS, 2 * after["shards"])
        filters = self._changed_filters(membership_changes, before, after["shards"])
        self._store(
            path,
            "filters",
            filters.withColumns(
                {"shards": F.lit(after["shards"]), "version": F.lit(version)}
            ),
        )
        Folder(self.spark, path).write_text("summary.json", json.dumps(after))

    def _recount(self, deltas: DataFrame) -> DataFrame:
        """Recompute counts for changed keys. References are re-aggregated only for keys that lose their ``keeper``."""
        changes = deltas.groupBy(LINE_KEY).agg(
            F.sum("delta").alias("gained"),
            F.expr("max(doc_id) FILTER (WHERE delta > 0) AS arrived"),
            F.expr("max(doc_id) FILTER (WHERE delta < 0) AS departed"),
        )
        changes = changes.join(self.counts(), LINE_KEY, "left")
        keys_to_reassign = changes.where("departed = keeper").select(LINE_KEY)
        remaining_refs = _sum_reference_deltas(
            join_lookup(
                union_by_name(self._log("references"), deltas),
                keys_to_reassign,
                LINE_KEY,
                "left_semi",
            )
        )
        max_doc_ids = remaining_refs.groupBy(LINE_KEY).agg(
            F.max("doc_id").alias("heir")
        )
        return changes.join(max_doc_ids, LINE_KEY, "left").selectExpr(
            *LINE_KEY,
            "coalesce(documents, 0) + gained AS documents",
            "if(departed = keeper, heir, greatest(keeper, arrived)) AS keeper",
            "coalesce(documents, 0) AS before",
        )

    def _changed_filters(
        self, flips: DataFrame, before: dict, shards: int
    ) -> DataFrame:
        """Insert or delete the filter keys that cross ``min_documents``, rebuilding any shard that overflows."""
        existing_keys = (
            self.counts()
            .where(F.col("documents") >= self.min_documents)
            .selectExpr(*LINE_KEY, "1 AS step")
        )
        members = (
            union_by_name(existing_keys, flips)
            .groupBy(LINE_KEY)
            .agg(F.sum("step").alias("step"))
            .where("step > 0")
        )
        members = members.withColumn("shard", _shard_id(shards))
        schema = "shard long, content binary"
        if shards != before["shards"]:
            return members.groupBy("shard").applyInArrow(_build_shard, schema)
        flips = flips.withColumn("shard", _shard_id(shards))
        affected = self._filters(before).join(
            flips.select("shard").distinct(), "shard", "left_semi"
        )
        updated = materialize(
            flips.groupBy("shard")
            .cogroup(affected.groupBy("shard"))
            .applyInArrow(_update_shard, schema)
        )
        overflowed = updated.where("content IS NULL")
        if overflowed.isEmpty():
            return updated
        rebuilt = (
            members.join(overflowed, "shard", "left_semi")
            .groupBy("shard")
            .applyInArrow(_build_shard, schema)
        )
        return union_by_name(updated.where("content IS NOT NULL"), rebuilt)

    def _summary(self) -> dict:
        folders = self._paths(self.version().folders)
        if not folders:
            return {
                "rule": [self.min_chars, self.min_documents],
                "shards": 0,
                "repeated": 0,
            }
        return json.loads(Folder(self.spark, folders[-1]).read_text("summary.json"))

    def _filters(self, summary: dict) -> DataFrame:
        return self._latest(
            self._log("filters").where(F.col("shards") == summary["shards"]), ["shard"]
        )

    def _log(self, table: str) -> DataFrame:
        paths = [f"{folder}/{table}" for folder in self._paths(self.version().folders)]
        return (
            self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths)
            if paths
            else self._no_rows(TABLE_SCHEMAS[table])
        )

    def _latest(self, log: DataFrame, keys: list[str]) -> DataFrame:
        if len(self.version().folders) < 2:
            return log
        return (
            log.groupBy(keys)
            .agg(F.max_by(F.struct(*log.columns), "version").alias("latest"))
            .select("latest.*")
        )

    def _store(self, path: str, table: str, rows: DataFrame) -> DataFrame:
        schema = self._no_rows(TABLE_SCHEMAS[table]).schema
        rows.to(schema).write.parquet(f"{path}/{table}")
        return self.spark.read.schema(schema).parquet(f"{path}/{table}")

    def _no_rows(self, schema: str) -> DataFrame:
        # The always-false filter lets the optimizer detect the empty relation and prune joins against it.
        return self.spark.createDataFrame([], schema).where("false")


def _sum_reference_deltas(references: DataFrame) -> DataFrame:
    return (
        references.groupBy(*LINE_KEY, "doc_id")
        .agg(F.sum("delta").alias("delta"))
        .where("delta <> 0")
    )


def _shard_id(shards: int) -> Column:
    return F.pmod("high", F.lit(shards))


def _drop_lines(
    documents: DataFrame, lines_to_drop: DataFrame, counted: bool
) -> DataFrame:
    n_dropped = lines_to_drop.agg(F.sum(F.size("dropped"))).first()[0] or 0
    joined = join_documents(documents, lines_to_drop, "left", n_dropped)
    joined = joined.withColumn("lines", F.split(text_column("document.text"), "\n"))
    deduped_expr = r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), line -> lines[line]), '\n')"
    document = F.col("document").withField(
        "text", F.expr(f"if(dropped IS NULL, document.text, {deduped_expr})")
    )
    if counted:
        document = document.withField("n_lines", F.size("lines").cast("long"))
        document = document.withField(
            "n_dropped", F.expr("if(dropped IS NULL, 0L, size(dropped))")
        )
    return joined.select(document.alias("document")).select("document.*")


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        row_indices = []
        line_numbers = []
        digests = bytearray()
        for row_index, text in enumerate(to_utf8_bytes(batch["text"])):
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                # A UTF-8 code point is at most four bytes, so only short keys need decoding.
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    row_indices.append(row_index)
                    line_numbers.append(line_number)
                    digests += hashlib.blake2b(key, digest_size=16).digest()
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        parent_rows = batch.drop_columns("text").take(pa.array(row_indices, pa.int64()))
        columns = [*parent_rows.columns, pa.array(line_numbers, pa.int32()), high, low]
        yield pa.record_batch(columns, [*parent_rows.column_names, "line", *LINE_KEY])


def _build_shard(members: pa.Table) -> pa.Table:
    content = CuckooFilter.holding(to_uint64(members["low"])).to_bytes()
    return pa.table({"shard": members["shard"][:1], "content": [content]})


def _update_shard(flips: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(stored):
        return _build_shard(flips)
    shard = CuckooFilter(stored["content"][0].as_py())
    keys = to_uint64(flips["low"])
    deltas = flips["step"].to_numpy()
    shard.delete(keys[deltas < 0])
    content = shard.to_bytes() if shard.insert(keys[deltas > 0]) else None
    return pa.table(
        {"shard": stored["shard"], "content": pa.array([content], pa.binary())}
    )


def _probe_shard(lines: pa.Table, stored: pa.Table) -> pa.Table:
    lines = lines.select([*DOCUMENT_KEY, "row", "line", *LINE_KEY])
    if not len(stored) or not len(lines):
        return lines.slice(0, 0)
    return lines.filter(
        CuckooFilter(stored["content"][0].as_py()).contains(to_uint64(lines["low"]))
    )
