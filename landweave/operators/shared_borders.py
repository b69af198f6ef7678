"""Topology-preserving simplification of a layer whose geometries share borders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.functions.runs import POINT_BYTES, bends, cut_runs
from landweave.operators.outlines import join_runs, simplify_runs
from landweave.operators.skew import join_lookup
from landweave.schemas import GEOMETRY
from landweave.sources.scratch import materialize

# In degrees, about five metres: less than a pixel on a web map until street-level zoom.
WEB_TOLERANCE = 0.00005


def simplify_coverage(
    layer: DataFrame, keys: Sequence[str], tolerance: float = WEB_TOLERANCE
) -> DataFrame:
    """Simplify a materialized layer of valid geometries, unique by ``keys``, without adding gaps or overlaps.

    Borders are split into runs (arcs) at the junctions where they meet or diverge, so neighbours share identical
    runs. Each distinct run is simplified once, however many geometries share it, without crossing other borders.
    """
    point, prev_point, next_point = (
        F.substring("bend", 1 + POINT_BYTES * i, POINT_BYTES) for i in range(3)
    )
    neighbour_hash = F.xxhash64(
        F.least(prev_point, next_point), F.greatest(prev_point, next_point)
    ).alias("course")
    vertices = layer.select(*keys, F.explode(bends(GEOMETRY)).alias("bend")).select(
        *keys, point.alias("point"), neighbour_hash
    )
    junctions = (
        vertices.groupBy("point")
        .agg((F.min("course") != F.max("course")).alias("forks"))
        .where("forks")
    )
    junction_vertices = join_lookup(vertices, junctions, ["point"], "left_semi")
    split_points = junction_vertices.groupBy(*keys).agg(
        F.collect_set("point").alias("pins")
    )

    with_split_points = join_lookup(
        layer.select(*keys, GEOMETRY), split_points, keys, nulls_match=True
    )
    polygons = with_split_points.select(
        *keys, F.posexplode(cut_runs(GEOMETRY, "pins")).alias("tract", "runs")
    )
    runs = materialize(
        polygons.select(*keys, "tract", F.lit(0).alias("piece"), F.inline("runs"))
    )
    simplified = join_runs(simplify_runs(runs, [], tolerance), keys)
    placeholders = layer.withColumn(
        GEOMETRY, F.when(F.isnotnull(GEOMETRY), geo.empty())
    )
    joined = join_lookup(
        placeholders,
        simplified.withColumnRenamed(GEOMETRY, "_simpler"),
        keys,
        nulls_match=True,
    )
    return joined.withColumn(GEOMETRY, F.coalesce("_simpler", GEOMETRY)).drop(
        "_simpler"
    )
