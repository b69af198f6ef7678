"""The holdings layer: every parcel with its access class, managing agency and acreage."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.operators.copies import digest, deduplicate_shapes
from landweave.operators.fabric import fit_together
from landweave.operators.layers import (
    add_acres,
    add_exact_acres,
    add_metric_size,
    repair_layer,
    filter_valid_features,
)
from landweave.operators.relational import update_where
from landweave.operators.skew import join_lookup, add_group_totals
from landweave.schemas import GEOMETRY
from landweave.sources.scratch import materialize

MANAGER_COLUMNS = ["agncy_id", "agncy_name", "agncy_lev"]


def flag_and_repair(
    layer: DataFrame, repair_fn: Callable[[str], Column] = geo.repair
) -> DataFrame:
    """Repair invalid geometries and flag them as ``repaired``; all others stay byte-identical."""
    flagged = layer.withColumn("repaired", geo.is_invalid(GEOMETRY))
    return update_where(flagged, {GEOMETRY: repair_fn(GEOMETRY)}, F.col("repaired"))


def join_unit(
    df: DataFrame, unit: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join the given columns or SQL expressions from the unit table on ``unit_id``."""
    return join_lookup(df, unit.selectExpr("unit_id", *columns), ["unit_id"], how)


def with_access_and_agency(
    df: DataFrame, unit: DataFrame, agency: DataFrame, join_key: str = "mng_ag_id"
) -> DataFrame:
    """Add the unit's access class and the agency referenced by its ``join_key`` column, or nulls if unmatched."""
    agencies = agency.selectExpr("agncy_id AS _agency", *MANAGER_COLUMNS)
    with_unit = join_unit(df, unit, "access_typ", f"{join_key} AS _agency")
    return join_lookup(with_unit, agencies, ["_agency"]).drop("_agency")


def holdings_view(
    holding: DataFrame,
    unit: DataFrame,
    agency: DataFrame,
    join_key: str = "mng_ag_id",
    shapes: bool = True,
) -> DataFrame:
    """Return each holding, repaired and measured, with its manager, or its owner if ``join_key`` is 'agncy_id'.

    If ``shapes`` is false, ``metric_size`` replaces the geometry column, so the joins shuffle no geometries.
    """
    measured = add_metric_size(add_acres(repair_layer(holding), "gis_acres"))
    enriched = with_access_and_agency(measured, unit, agency, join_key)
    spatial_column = GEOMETRY if shapes else "metric_size"
    return enriched.select(
        "holding_id",
        "unit_id",
        "cff",
        "access_typ",
        *MANAGER_COLUMNS,
        "gis_acres",
        spatial_column,
    )


def acres_per_unit(holding: DataFrame) -> DataFrame:
    """Count the ``holdings`` of each unit id and sum their unrounded ``acres`` and rounded ``gis_acres``.

    Reports start from this aggregate, so no geometry is shuffled and a skewed unit is one row before any join.
    """
    measured = add_exact_acres(repair_layer(holding))
    return measured.groupBy("unit_id").agg(
        F.count("*").alias("holdings"),
        F.zeroifnull(F.sum("acres")).alias("acres"),
        F.sum(geo.round_published_acres(F.col("acres"))).alias("gis_acres"),
    )


def find_duplicate_geometries(holding: DataFrame) -> DataFrame:
    """Return valid holdings that are spatially equal to another, regardless of how the geometry is represented."""
    hashes = filter_valid_features(holding).select(
        "holding_id",
        "unit_id",
        digest(geo.canonical(GEOMETRY)).alias("land"),
        digest(GEOMETRY).alias("bytes"),
    )
    grouped = add_group_totals(
        materialize(hashes),
        ["land"],
        "holding_id",
        first=(F.min, F.struct("holding_id", "bytes")),
        copies=(F.sum, F.lit(1)),
    )
    return grouped.where("copies > 1").selectExpr(
        "holding_id",
        "unit_id",
        "first.holding_id AS first_holding_id",
        "copies",
        "bytes = first.bytes AS same_bytes",
    )


def clean_parcel_fabric(holding: DataFrame) -> DataFrame:
    """Assign each sliver gap and each overlap to one holding, and add the area each holding gained and lost.

    Among duplicate parcels, the lowest ``holding_id`` keeps the geometry and the others become empty.
    """
    distinct_shapes = deduplicate_shapes(
        holding, [], F.min("holding_id").alias("holding_id")
    )
    cleaned = fit_together(distinct_shapes, "holding_id")
    joined = (
        repair_layer(holding)
        .withColumnRenamed(GEOMETRY, "before")
        .join(cleaned, "holding_id", "left")
    )
    joined = joined.withColumn(
        GEOMETRY, F.when(F.isnotnull("before"), F.coalesce(GEOMETRY, geo.empty()))
    )

    def diff_m2(left: str, right: str) -> Column:
        square_metres = F.round(geo.area_square_metres(geo.difference(left, right)), 1)
        return F.when(F.col(left).eqNullSafe(F.col(right)), 0.0).otherwise(
            square_metres
        )

    return joined.select(
        *holding.columns,
        diff_m2(GEOMETRY, "before").alias("gained_m2"),
        diff_m2("before", GEOMETRY).alias("lost_m2"),
    )
