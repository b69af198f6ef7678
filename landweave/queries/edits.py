"""Batch processing of the edit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landweave.operators.edits import apply_edits, get_affected_groups
from landweave.operators.layers import restore_exact_acres
from landweave.operators.relational import union_by_name
from landweave.operators.skew import join_lookup
from landweave.plans import changes
from landweave.plans.versions import build_parcel_versions
from landweave.queries import output_folder
from landweave.queries.layers import store_units
from landweave.schemas import GEOMETRY, UNIT_KEY
from landweave.sources.buckets import BucketedTable
from landweave.sources.scratch import scratch_scope
from landweave.sources.store import replace_table
from landweave.sources.tables import Tables


def merge_holding_edits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the edit log's inserts, updates and deletes into a stored copy of the holdings."""
    tables = Tables(spark, data_dir)
    target = BucketedTable(
        spark, f"{output_folder(spark, out)}/edited_holdings", ["holding_id"]
    )
    return changes.merge_edits(
        target.seed(changes.init_edit_metadata(tables.holding)), tables.holding_edit
    )


def incremental_unit_rebuild(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the unit layer, then refresh it incrementally by rebuilding only the units affected by edits."""
    tables = Tables(spark, data_dir)
    holding = tables.holding
    edits = tables.holding_edit
    unit_table = store_units(tables, out).layers["units"]
    changes.refresh_units(unit_table, holding, edits, tables.land_unit, tables.agency)
    holdings_and_affected_keys = union_by_name(
        apply_edits(holding.drop(GEOMETRY), edits),
        get_affected_groups(holding, edits, UNIT_KEY),
    )
    unit_stats = holdings_and_affected_keys.groupBy(UNIT_KEY).agg(
        F.count("holding_id").alias("holdings"),
        F.bool_or(F.isnull("holding_id")).alias("rebuilt"),
    )
    layer = join_lookup(
        restore_exact_acres(unit_table.read_in_place()),
        unit_stats,
        UNIT_KEY,
        nulls_match=True,
    )
    return layer.select(
        *UNIT_KEY, "unit_name", "agncy_id", "holdings", "rebuilt", GEOMETRY, "acres"
    )


def unit_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the area each edited unit gained and lost between two builds."""
    tables = Tables(spark, data_dir)
    return changes.compute_unit_changes(tables.holding, tables.holding_edit)


def backfill_monthly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end summary statistics from the edit log."""
    tables = Tables(spark, data_dir)
    return changes.compute_monthly_statistics(
        tables.holding, tables.holding_edit, tables.land_unit, tables.agency
    )


def holding_versions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the edit log as SCD Type 2 parcel versions, for point-in-time reads of any past build's holdings."""
    tables = Tables(spark, data_dir)
    out = output_folder(spark, out)
    with scratch_scope():
        return replace_table(
            build_parcel_versions(tables.holding, tables.holding_edit),
            f"{out}/holding_versions",
        )
