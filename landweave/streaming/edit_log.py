"""Streaming validation and daily counts of edits. Redelivered edits are deduplicated and counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.operators.skew import join_lookup
from landweave.plans.holdings import join_unit
from landweave.schemas import GEOMETRY
from landweave.sources.scratch import materialize
from landweave.sources.store import Tag
from landweave.streaming.batches import (
    StreamJob,
    deduplicate_batch,
    received_at,
    filter_from_batch_min,
)

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def validate_edits(edits: DataFrame, units: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: 'accepted', 'unknown_unit', 'no_shape' or 'invalid_shape'."""
    verdict = (
        F.when(F.col("op") == "delete", "accepted")
        .when(F.isnull("known"), "unknown_unit")
        .when(F.isnull(GEOMETRY) | geo.is_empty(GEOMETRY), "no_shape")
        .when(geo.is_invalid(GEOMETRY), "invalid_shape")
        .otherwise("accepted")
    )
    return join_unit(edits, units, "true AS known").select(
        *edits.columns, verdict.alias("verdict")
    )


class EditValidation(StreamJob):
    """Appends valid edits to 'accepted' and the full records of invalid edits to 'quarantine'."""

    def apply(self, batch: DataFrame, tag: Tag) -> None:
        accepted = self.table("accepted")
        quarantine = self.table("quarantine")
        new_edits = deduplicate_batch(
            batch.withColumn("arrival", received_at()),
            "edit_id",
            "arrival",
            accepted,
            quarantine,
        )
        validated_df = materialize(validate_edits(new_edits, self.tables.land_unit))
        accepted.append(validated_df.where("verdict = 'accepted'"), tag)
        quarantine.append(validated_df.where("verdict <> 'accepted'"), tag)

    def result(self) -> DataFrame:
        return (
            self.table("accepted").read().unionByName(self.table("quarantine").read())
        )


class DailyEdits(StreamJob):
    """Counts edits per day, county and operation, recomputing earlier days when late edits arrive."""

    KEYS = ["day", "county", "op"]

    def apply(self, batch: DataFrame, tag: Tag) -> None:
        dated_df = batch.drop(GEOMETRY, "cff").withColumns(
            {"day": F.to_date("edited_at"), "arrival": received_at()}
        )
        enriched_df = join_unit(dated_df, self.tables.land_unit, "county")
        log_table = self.table("log")
        log_table.append(
            deduplicate_batch(enriched_df, "edit_id", "arrival", log_table), tag
        )
        recent_df = filter_from_batch_min(dated_df, log_table.read(), "day")
        affected_df = join_lookup(
            recent_df,
            enriched_df.select(self.KEYS).distinct(),
            self.KEYS,
            "left_semi",
            nulls_match=True,
        )
        counts_df = affected_df.groupBy(self.KEYS).agg(
            F.count("*").alias("edits"),
            F.count_distinct("holding_id").alias("holdings"),
            F.expr(
                f"count_if(received_at > edited_at + {LATENESS_THRESHOLD}) AS late_edits"
            ),
            F.max("received_at").alias("last_received"),
        )
        self.table("counts").merge(counts_df, self.KEYS, tag=tag)

    def result(self) -> DataFrame:
        return self.table("counts").read()
