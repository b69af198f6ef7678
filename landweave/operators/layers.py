"""Shuffle-free geometry operations on a layer, which is a DataFrame with a ``wkb_geometry`` column."""

from pyspark.sql import Column, DataFrame

from landweave.functions import geometry as geo
from landweave.schemas import GEOMETRY, MEASURES

# In degrees (about one metre). Buffering by this distance closes gaps narrower than twice the tolerance.
TOLERANCE = 0.00001
SLIVER_WIDTH_METRES = 2


def is_sliver(measure: Column) -> Column:
    """Check whether the mean width (2 * area / perimeter) is under two metres. ``measure`` must be in metres."""
    return 2 * measure["area"] < SLIVER_WIDTH_METRES * measure["length"]


def find_invalid_features(layer: DataFrame) -> DataFrame:
    """Return rows that violate the OGC validity rules, with the ``reason``, ``lon`` and ``lat`` of the error."""
    invalid = layer.withColumn("_fault", geo.fault(GEOMETRY)).where(
        "_fault IS NOT NULL"
    )
    return invalid.selectExpr(
        "* EXCEPT (_fault)", "_fault.reason", "_fault.x AS lon", "_fault.y AS lat"
    )


def filter_valid_features(layer: DataFrame) -> DataFrame:
    """Return rows whose geometry is valid, non-null and non-empty."""
    return layer.where(~geo.is_empty(GEOMETRY) & ~geo.is_invalid(GEOMETRY))


def repair_layer(layer: DataFrame) -> DataFrame:
    """Apply the nightly repair, a zero-distance buffer of invalid geometries. This can lose area."""
    return layer.withColumn(GEOMETRY, geo.repair(GEOMETRY))


def make_layer_valid(layer: DataFrame) -> DataFrame:
    """Apply the release repair, which preserves all area enclosed by an invalid geometry."""
    return layer.withColumn(GEOMETRY, geo.make_valid(GEOMETRY))


def buffer_layer(layer: DataFrame, distance: float) -> DataFrame:
    """Buffer each geometry by a signed ``distance``; zero only cleans it. Thin geometries may become empty."""
    return layer.withColumn(GEOMETRY, geo.buffer(GEOMETRY, distance))


def promote_to_multi(layer: DataFrame) -> DataFrame:
    """Convert every geometry to a MultiPolygon."""
    return layer.withColumn(GEOMETRY, geo.multi(GEOMETRY))


def simplify_layer(layer: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Simplify each geometry independently. Boundaries shared between rows may not be preserved."""
    return layer.withColumn(GEOMETRY, geo.simplify(GEOMETRY, tolerance))


def reproject_layer(
    layer: DataFrame,
    source_srid: int = geo.WGS84_SRID,
    target_srid: int = geo.ALBERS_SRID,
) -> DataFrame:
    """Reproject every geometry. An unsupported coordinate system raises before any job runs."""
    return layer.withColumn(GEOMETRY, geo.transform(GEOMETRY, source_srid, target_srid))


def add_acres(layer: DataFrame, output_col: str = "acres") -> DataFrame:
    """Add each geometry's acreage, rounded to the three decimals used in stored layers."""
    return layer.withColumn(output_col, geo.round_published_acres(geo.acres(GEOMETRY)))


def add_exact_acres(layer: DataFrame, output_col: str = "acres") -> DataFrame:
    """Add each geometry's unrounded acreage."""
    return layer.withColumn(output_col, geo.acres(GEOMETRY))


def round_acres(layer: DataFrame, output_col: str = "acres") -> DataFrame:
    """Add a measured layer's ``exact_acres``, rounded to three decimals."""
    return layer.withColumn(output_col, geo.round_published_acres(layer["exact_acres"]))


def restore_exact_acres(layer: DataFrame, output_col: str = "acres") -> DataFrame:
    """Copy a stored layer's unrounded acreage to ``output_col`` and drop the ``MEASURES`` columns."""
    return layer.withColumn(output_col, layer["exact_acres"]).drop(*MEASURES)


def add_vertex_count(layer: DataFrame, output_col: str = "vertices") -> DataFrame:
    """Add each geometry's vertex count, including ring closing points."""
    return layer.withColumn(output_col, geo.vertices(GEOMETRY))


def add_metric_size(layer: DataFrame) -> DataFrame:
    """Add ``metric_size``, each geometry's ``geo.measure`` in the equal-area projection, if not already present."""
    if "metric_size" in layer.columns:
        return layer
    return layer.withColumn("metric_size", geo.measure(geo.transform(GEOMETRY)))


def add_part_counts(layer: DataFrame) -> DataFrame:
    """Add each geometry's counts of ``polygons``, ``holes`` and ``vertices``."""
    measured = layer.withColumn("_size", geo.measure(GEOMETRY))
    return measured.select(
        *layer.columns, "_size.polygons", "_size.holes", "_size.vertices"
    )


def add_bounds(layer: DataFrame) -> DataFrame:
    """Add the bounding box as ``min_x``, ``min_y``, ``max_x`` and ``max_y``, which are null without a geometry."""
    with_bounds = layer.withColumn("_box", geo.bounds(GEOMETRY))
    bound_exprs = [
        "_box.xmin AS min_x",
        "_box.ymin AS min_y",
        "_box.xmax AS max_x",
        "_box.ymax AS max_y",
    ]
    return with_bounds.selectExpr("* EXCEPT (_box)", *bound_exprs)


def shrink_and_simplify(buffered: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Reverse a buffer of ``tolerance`` and simplify to remove the vertices it added.

    ``closed_acres`` holds each geometry's acreage after the negative buffer and before simplification.
    """
    return simplify_layer(
        add_exact_acres(buffer_layer(buffered, -tolerance), "closed_acres"), tolerance
    )
