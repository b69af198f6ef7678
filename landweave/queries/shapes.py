"""Validation, repair and measurement of parcel geometries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.operators import layers
from landweave.operators.skew import ensure_min_partitions
from landweave.plans.holdings import find_duplicate_geometries, flag_and_repair
from landweave.queries import output_folder
from landweave.schemas import GEOMETRY
from landweave.sources.store import replace_table
from landweave.sources.tables import Tables


def invalid_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels whose geometries violate the OGC validity rules, with the reason and location."""
    invalid = layers.add_vertex_count(
        layers.find_invalid_features(Tables(spark, data_dir).holding)
    )
    return invalid.select(
        "holding_id", "unit_id", "cff", "vertices", "reason", "lon", "lat"
    )


def repair_holdings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the nightly repair to invalid parcels, write all parcels, and return them with part counts and acres."""
    location = f"{output_folder(spark, out)}/repaired_holdings"
    stored = replace_table(flag_and_repair(Tables(spark, data_dir).holding), location)
    measured = layers.add_exact_acres(layers.add_part_counts(stored))
    return measured.select(
        "holding_id", "repaired", GEOMETRY, "polygons", "holes", "acres"
    )


def make_holdings_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid parcels without losing area, and include the nightly repair's acreage for comparison."""
    holding = Tables(spark, data_dir).holding.withColumn("stored", F.col(GEOMETRY))
    valid = layers.add_exact_acres(
        layers.add_part_counts(flag_and_repair(holding, geo.make_valid))
    )
    nightly_acres = F.when(
        F.col("repaired"), geo.acres(geo.repair("stored"))
    ).otherwise(F.col("acres"))
    return valid.select(
        "holding_id",
        "repaired",
        GEOMETRY,
        "polygons",
        "acres",
        nightly_acres.alias("nightly_acres"),
    )


def buffer_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each parcel outward and inward by the build tolerance, flagging thin parcels that become empty."""
    repaired = layers.repair_layer(
        ensure_min_partitions(Tables(spark, data_dir).holding)
    )
    buffer_structs = [
        F.struct(
            F.lit(direction).alias("direction"),
            geo.buffer(GEOMETRY, distance).alias(GEOMETRY),
        )
        for direction, distance in (
            ("grow", layers.TOLERANCE),
            ("shrink", -layers.TOLERANCE),
        )
    ]
    buffered = repaired.select("holding_id", F.inline(F.array(*buffer_structs)))
    return layers.add_exact_acres(
        buffered.withColumn("is_empty", geo.is_empty(GEOMETRY))
    )


def simplify_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each parcel's geometry, preserving validity and all polygons and holes."""
    with_counts = layers.add_vertex_count(
        ensure_min_partitions(Tables(spark, data_dir).holding), "vertices_before"
    )
    simplified = layers.add_part_counts(
        layers.simplify_layer(layers.repair_layer(with_counts))
    )
    return simplified.selectExpr(
        "holding_id",
        GEOMETRY,
        "polygons",
        "holes",
        "vertices_before",
        "vertices AS vertices_after",
    )


def reproject_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each parcel to a MultiPolygon in the equal-area export CRS (metres) and add its bounding box."""
    projected = layers.add_bounds(
        layers.add_part_counts(layers.reproject_layer(Tables(spark, data_dir).holding))
    )
    return projected.select(
        "holding_id",
        GEOMETRY,
        "polygons",
        "vertices",
        "min_x",
        "min_y",
        "max_x",
        "max_y",
    )


def measure_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's polygon, hole and vertex counts and its acreage, without repairing the geometry."""
    measured = layers.add_acres(layers.add_part_counts(Tables(spark, data_dir).holding))
    return measured.select(
        "holding_id", "unit_id", "polygons", "holes", "vertices", "acres"
    )


def duplicate_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels with duplicate geometries, regardless of vertex order."""
    return find_duplicate_geometries(Tables(spark, data_dir).holding)
