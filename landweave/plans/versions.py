"""Build SCD Type 2 parcel history from the edit log, for point-in-time reads of any past build's holdings."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.operators.copies import digest
from landweave.operators.edits import get_latest_edits
from landweave.operators.numbering import add_row_numbers
from landweave.operators.relational import union_by_name
from landweave.operators.skew import join_lookup
from landweave.schemas import GEOMETRY, HOLDING
from landweave.sources.scratch import materialize

VERSION_KEY = ["holding_id", "edited_at"]


def build_parcel_versions(holding: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per maximal interval in which a holding exists unchanged, with versions starting at 1.

    ``valid_from`` is null for original rows. ``valid_to`` is exclusive, and null for current rows.
    Adjacent rows are joined by row number, so a heavily edited parcel is not confined to a single task.
    """
    events = materialize(
        union_by_name(
            holding, get_latest_edits(edits.drop("received_at"), ["edited_at"])
        )
    )
    state = F.when(
        ~F.col("op").eqNullSafe("delete"),
        F.struct("unit_id", "cff", digest(GEOMETRY).alias("shape")),
    )
    states = _join_adjacent_row(
        events.select(*VERSION_KEY, state.alias("state")), -1, "state AS before"
    )
    changes = materialize(
        states.where("NOT state <=> before").select(
            *VERSION_KEY, F.isnotnull("state").alias("starts")
        )
    )
    intervals = _join_adjacent_row(changes, +1, "edited_at AS valid_to").where("starts")
    numbered = add_row_numbers(intervals, VERSION_KEY, "number")
    min_numbers = numbered.groupBy("holding_id").agg(F.min("number").alias("first"))
    versions = join_lookup(
        events,
        join_lookup(numbered, min_numbers, ["holding_id"]),
        VERSION_KEY,
        "inner",
        nulls_match=True,
    )
    return versions.selectExpr(
        "holding_id",
        "int(number - first + 1) AS version",
        *HOLDING.names[1:],
        "edit_id",
        "edited_at AS valid_from",
        "valid_to",
    )


def holdings_as_of(versions: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Return a snapshot of the holding table as of a timezone-naive timestamp."""
    timestamp = f"TIMESTAMP_NTZ '{as_of.isoformat()}'"
    return versions.where(
        f"(valid_from > {timestamp} OR valid_to <= {timestamp}) IS NOT TRUE"
    ).select(HOLDING.names)


def _join_adjacent_row(df: DataFrame, offset: int, value_expr: str) -> DataFrame:
    numbered = add_row_numbers(df, VERSION_KEY, "turn")
    shifted = numbered.selectExpr(
        "holding_id", f"turn - ({offset}) AS turn", value_expr
    )
    return numbered.join(shifted, ["holding_id", "turn"], "left").drop("turn")
