"""Incremental updates from the edit log to the stored holdings, the unit layer and the statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.operators.edits import (
    apply_edits,
    get_edited_ids,
    get_upserted_rows,
    get_latest_edits,
    get_affected_groups,
)
from landweave.operators.layers import repair_layer
from landweave.operators.net_area import sum_acres, unions_by_tile
from landweave.operators.relational import add_null_columns, union_by_name, sums_of
from landweave.operators.skew import broadcast_if_small, join_lookup
from landweave.plans.holdings import join_unit
from landweave.plans.units import build_unit_layer, dissolve_units
from landweave.schemas import GEOMETRY, HOLDING, UNIT_KEY
from landweave.sources.buckets import BucketedTable
from landweave.sources.scratch import materialize, scratch_scope
from landweave.sources.store import StoredTable, Tag

MIN_CHANGE_ACRES = 0.01
# Add and subtract acres as decimals to avoid floating-point drift in running totals.
EXACT_ACRES_TYPE = "decimal(26,14)"
EDIT_METADATA_TYPES = {
    "last_edit_id": "bigint",
    "edited_at": "timestamp_ntz",
    "deleted": "boolean",
}


def init_edit_metadata(df: DataFrame) -> DataFrame:
    """Add null metadata columns that track the last edit of each row, keyed by ``holding_id``.

    A deleted holding keeps a tombstone marked ``deleted``, so that a late-arriving older edit cannot restore it.
    """
    return add_null_columns(df, EDIT_METADATA_TYPES)


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows and drop the ``deleted`` column."""
    return df.where("deleted IS NOT TRUE").drop("deleted")


def get_unapplied_edits(target: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each holding's latest edit if newer than ``target``, with metadata and the replaced row as ``before``."""
    incoming = get_latest_edits(edits).selectExpr(
        *HOLDING.names,
        "edit_id AS last_edit_id",
        "edited_at",
        "op = 'delete' AS deleted",
    )
    existing = target.drop(GEOMETRY).join(
        get_edited_ids(edits), "holding_id", "left_semi"
    )
    joined = incoming.join(
        existing.selectExpr("holding_id", "struct(*) AS before"), "holding_id", "left"
    )
    return joined.where(
        "struct(edited_at, last_edit_id) > struct(before.edited_at, before.last_edit_id)"
    )


def merge_edits(target: BucketedTable, edits: DataFrame, tag: Tag = None) -> DataFrame:
    """Merge edits into a stored holding table with edit metadata and return the non-deleted holdings."""
    # Only previously edited rows can supersede an edit, and Parquet statistics let the scan skip all others.
    previously_edited = target.near(edits).where("last_edit_id IS NOT NULL")
    return drop_tombstones(
        target.merge(
            get_unapplied_edits(previously_edited, edits), ["holding_id"], tag=tag
        ).read()
    )


def refresh_units(
    target: StoredTable,
    holding: DataFrame,
    edits: DataFrame,
    unit: DataFrame,
    agency: DataFrame,
) -> None:
    """Incrementally refresh a unit layer built from ``holding``, dissolving only the affected groups."""
    with scratch_scope():
        affected = materialize(get_affected_groups(holding, edits, UNIT_KEY))
        groups = broadcast_if_small(affected, affected.count())
        # Every edited holding ends up in an affected group, so other groups can be filtered out before any shuffle.
        members = join_lookup(holding, groups, UNIT_KEY, "left_semi", nulls_match=True)
        parcels = materialize(apply_edits(members, edits))
        rebuilt = join_lookup(
            affected,
            build_unit_layer(dissolve_units(parcels), unit, agency),
            UNIT_KEY,
            nulls_match=True,
        )
        target.merge(rebuilt, UNIT_KEY, delete="agncy_id IS NULL")


def compute_unit_changes(holding: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each affected unit's holding count and acres before and after the edits, and acres gained and lost."""
    affected = get_affected_groups(holding, edits, ["unit_id"])
    edited_ids = get_edited_ids(edits).withColumn("after", F.lit(0))
    originals = join_lookup(
        join_lookup(holding, affected, ["unit_id"], "left_semi"),
        edited_ids,
        ["holding_id"],
    )
    parcels = union_by_name(
        originals.selectExpr(
            "unit_id", GEOMETRY, "1 AS before", "coalesce(after, 1) AS after"
        ),
        get_upserted_rows(edits, ["unit_id", GEOMETRY])
        .dropna(subset="unit_id")
        .selectExpr("*", "0 AS before", "1 AS after"),
    )
    subsets = {
        "kept": F.expr("before = after"),
        "removed": F.expr("after = 0"),
        "added": F.expr("before = 0"),
    }
    tiled = unions_by_tile(
        materialize(parcels), ["unit_id"], subsets, ["before", "after"], repair_layer
    )
    old_geometry = geo.union(F.array("kept", "removed"))
    new_geometry = geo.union(F.array("kept", "added"))
    states = tiled.withColumns({"old": old_geometry, "new": new_geometry})
    geometries = {
        "acres_before": F.col("old"),
        "acres_after": F.col("new"),
        "gained_acres": F.when(F.isnotnull("added"), geo.difference("new", "old")),
        "lost_acres": F.when(F.isnotnull("removed"), geo.difference("old", "new")),
    }
    totals = sum_acres(states, ["unit_id"], geometries, ["before", "after"])
    totals = totals.withColumnsRenamed(
        {"before": "holdings_before", "after": "holdings_after"}
    )
    return totals.withColumns(
        {
            name: F.expr(f"if({name} >= {MIN_CHANGE_ACRES}, {name}, 0)")
            for name in geometries
        }
    )


def compute_monthly_statistics(
    holding: DataFrame, edits: DataFrame, unit: DataFrame, agency: DataFrame
) -> DataFrame:
    """Compute month-end summary statistics for each month that has an edit.

    No monthly snapshots are built. Each version of a holding contributes +1 in the month it begins and -1
    in the month it ends. Running totals of these deltas determine when a unit, and in turn an owner, appears or
    disappears. Each window partition has at most one row per month.
    """
    owned_units = join_lookup(unit, agency, ["agncy_id"], "left_semi")
    per_group = (
        _monthly_deltas(holding, edits)
        .groupBy(*UNIT_KEY, "month")
        .agg(*sums_of(["holdings", "acres"]))
    )
    per_group = join_unit(per_group, owned_units, "agncy_id").withColumn(
        "units", _group_count_delta("holdings", "unit_id, cff")
    )
    per_owner = per_group.groupBy("agncy_id", "month").agg(
        *sums_of(["holdings", "acres", "units"])
    )
    per_owner = per_owner.withColumn(
        "agencies", _group_count_delta("units", "agncy_id")
    )
    per_month = per_owner.groupBy("month").agg(
        *sums_of(["holdings", "acres", "units", "agencies"])
    )
    running_totals = per_month.selectExpr(
        "month",
        "sum(holdings) OVER (ORDER BY month) AS holding_count",
        "sum(units) OVER (ORDER BY month) AS unit_count",
        "sum(agencies) OVER (ORDER BY month) AS agency_count",
        "double(coalesce(sum(acres) OVER (ORDER BY month), 0)) AS total_acres",
    )
    return running_totals.where("month IS NOT NULL")


def _monthly_deltas(holding: DataFrame, edits: DataFrame) -> DataFrame:
    """Return holding and acreage deltas by month; the original holdings begin in the null month, which sorts first."""
    acres = geo.acres(geo.repair(GEOMETRY)).cast(EXACT_ACRES_TYPE).alias("acres")
    edit_acres = edits.select(
        "holding_id", "edit_id", "edited_at", "op", *UNIT_KEY, acres
    )
    monthly = get_latest_edits(
        edit_acres.withColumn("month", F.expr("trunc(date(edited_at), 'month')")),
        ["month"],
    )
    versions = union_by_name(
        holding.select("holding_id", *UNIT_KEY, acres), monthly
    ).selectExpr(
        *UNIT_KEY,
        "acres",
        "if(op = 'delete', 0, 1) AS present",
        "month AS begins",
        "lead(month) OVER (PARTITION BY holding_id ORDER BY month) AS ends",
    )
    unpivot_expr = "stack(2, begins, present, ends, if(ends IS NULL, 0, -present)) AS (month, holdings)"
    deltas = versions.selectExpr("*", unpivot_expr)
    return deltas.selectExpr(
        *UNIT_KEY, "month", "holdings", "holdings * acres AS acres"
    )


def _group_count_delta(delta: str, partition_by: str) -> Column:
    """Return +1 in the month a published group's running total of ``delta`` turns positive, -1 when it drops to 0."""
    running_total = f"sum({delta}) OVER (PARTITION BY {partition_by} ORDER BY month)"
    return F.expr(
        f"if(agncy_id IS NULL, 0, int({running_total} > 0) - int({running_total} - {delta} > 0))"
    )
