"""Compute, export and analyse the metrics in the statistics history."""

from pyspark.sql import DataFrame, SparkSession

from landweave.operators.layers import repair_layer
from landweave.operators.relational import distinct_keys
from landweave.plans import history
from landweave.plans.units import join_unit_owner, superunit_keys
from landweave.queries import output_folder
from landweave.queries.layers import store_units
from landweave.schemas import UNIT_KEY
from landweave.sources.history_csv import (
    export_history_csv,
    read_history_csv,
    with_line_numbers,
)
from landweave.sources.store import Publication, replace_table
from landweave.sources.tables import Tables


def total_acres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total acreage of all repaired parcels, including overlaps and orphans."""
    return history.total_acres(repair_layer(Tables(spark, data_dir).holding))


def agency_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of agencies that own published land, without reading geometry."""
    tables = Tables(spark, data_dir)
    unit_ids = distinct_keys(tables.holding, ["unit_id"])
    return history.agency_count(
        join_unit_owner(unit_ids, tables.land_unit, tables.agency)
    )


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count each of the three layers will have, without reading geometry."""
    tables = Tables(spark, data_dir)
    units = join_unit_owner(
        distinct_keys(tables.holding, UNIT_KEY), tables.land_unit, tables.agency
    )
    return history.layer_counts(
        tables.holding, units, superunit_keys(units, tables.registry)
    )


def vertex_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices in each of the three layers, as a proxy for download size."""
    tables = Tables(spark, data_dir)
    outputs = store_units(tables, None)
    superunits = outputs.store_superunits(tables)
    return history.vertex_totals(
        repair_layer(tables.holding), outputs.layers["units"].read(), superunits
    )


def history_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the history as a twelve-column CSV sorted by date, and read it back with line numbers."""
    report_df = history.report_rows(Tables(spark, data_dir).stats_history)
    publication = Publication(spark, f"{output_folder(spark, out)}/history_csv")
    publication.replace(lambda folder: export_history_csv(report_df, folder))
    return with_line_numbers(
        read_history_csv(spark, publication.folder(), history.REPORT_COLUMNS)
    )


def export_full_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export all history columns as CSV, and seed a new history table from that export."""
    history_df = Tables(spark, data_dir).stats_history
    out = output_folder(spark, out)
    export = Publication(spark, f"{out}/full_history_csv").replace(
        lambda folder: export_history_csv(history_df, folder)
    )
    return replace_table(
        read_history_csv(spark, export.folder()), f"{out}/seeded_history"
    )


def history_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily time series per metric, flagging sudden changes that suggest a failed build."""
    return history.daily_changes(Tables(spark, data_dir).stats_history)
