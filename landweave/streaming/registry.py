"""Streaming assignment of super-unit IDs to incoming units."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.operators.numbering import get_max_id
from landweave.operators.registry import new_registry_rows, select_unit_keys
from landweave.operators.relational import union_by_name
from landweave.operators.skew import join_lookup
from landweave.schemas import NATURAL_KEY
from landweave.sources.store import Tag
from landweave.sources.tables import Tables
from landweave.streaming.batches import StreamJob


class KeyRegistration(StreamJob):
    """Appends each new natural key with no null fields to the registry, and records the units with each key.

    The registry is bucketed by name and its maximum ID is stored separately, so a batch reads only the buckets it needs.
    """

    def __init__(self, tables: Tables, out: str):
        super().__init__(tables, out)
        self.registry = self.bucketed("registry", "park_name").seed(tables.registry)
        self.last_id = self.table("last_id").seed(
            _max_registry_id(self.registry.read())
        )

    def apply(self, batch: DataFrame, tag: Tag) -> None:
        keys_df = select_unit_keys(batch).select("unit_id", *NATURAL_KEY).dropna()
        self.table("units").append(keys_df, tag)
        # Registry rows with a null name could match any key, so always read them.
        candidates_df = self.registry.near(
            keys_df.selectExpr("explode(array(park_name, NULL)) AS park_name")
        )
        self.registry.append(
            new_registry_rows(
                candidates_df,
                keys_df,
                last_id=get_max_id(self.last_id.read(), "suid_nma"),
            ),
            tag,
        )
        # Use the committed rows, so the maximum ID is correct even if the job stopped just before this step.
        self.last_id.replace(
            _max_registry_id(self.last_id.read(), self.registry.last_appended()), tag
        )

    def result(self) -> DataFrame:
        """Return the registry rows added by this job, with their distinct unit count in ``units``."""
        added_df = self.registry.read().join(
            self.tables.registry.hint("merge"), "suid_nma", "left_anti"
        )
        unit_counts = (
            self.table("units")
            .read()
            .groupBy(NATURAL_KEY)
            .agg(F.count_distinct("unit_id").alias("units"))
        )
        return join_lookup(added_df, unit_counts.hint("merge"), NATURAL_KEY).select(
            *NATURAL_KEY, "suid_nma", "units"
        )


def _max_registry_id(*dfs: DataFrame) -> DataFrame:
    return union_by_name(*(df.select("suid_nma") for df in dfs)).agg(
        F.max("suid_nma").alias("suid_nma")
    )
