"""Ingest and validate Shapefiles delivered by agencies."""

from pyspark.sql import DataFrame, SparkSession

from landweave.functions import geometry as geo
from landweave.operators.layers import add_bounds, add_exact_acres, add_part_counts
from landweave.plans import deliveries
from landweave.queries import output_folder
from landweave.schemas import GEOMETRY
from landweave.sources.scratch import scratch_path, scratch_scope
from landweave.sources.store import StoredTable, replace_table
from landweave.sources.tables import Tables


def import_shapefiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Unpack deliveries to files and load them into one MultiPolygon table, recording any rejects."""
    out = output_folder(spark, out)
    with scratch_scope():
        staging_dir = scratch_path(spark)
        deliveries.unpack_deliveries(
            Tables(spark, data_dir).shapefile_delivery, staging_dir
        )
        imported = deliveries.import_folder(spark, staging_dir, out)
    return add_part_counts(imported.features).withColumn(
        "planar_area", geo.area(GEOMETRY)
    )


def validate_deliveries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate all deliveries, quarantine invalid ones and flag duplicates."""
    raw_deliveries = Tables(spark, data_dir).shapefile_delivery
    reports = deliveries.build_delivery_reports(raw_deliveries)
    replace_table(
        deliveries.get_invalid_deliveries(raw_deliveries, reports),
        f"{output_folder(spark, out)}/quarantine",
    )
    return reports


def append_delivered_parcels(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append delivered parcels to a stored copy of the holdings, with new IDs and coordinates in degrees."""
    tables = Tables(spark, data_dir)
    target = StoredTable(spark, f"{output_folder(spark, out)}/extended_holdings")
    target.seed(deliveries.init_provenance_columns(tables.holding))
    holdings = deliveries.append_parcels(target, tables.shapefile_delivery)
    return add_exact_acres(
        add_bounds(holdings.where("delivery_id IS NOT NULL"))
    ).selectExpr(
        *deliveries.RECORD_KEY,
        "holding_id",
        "unit_id",
        "cff",
        "min_x AS min_lon",
        "min_y AS min_lat",
        "acres",
    )


def delivery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each delivered parcel existing holdings cover, to identify new land."""
    tables = Tables(spark, data_dir)
    return deliveries.compute_holding_coverage(
        tables.shapefile_delivery, tables.holding
    )
