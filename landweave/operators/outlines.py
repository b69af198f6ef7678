"""Represent geometries too large for one task as rows of runs (short sequences of boundary vertices).

Runs are measured and simplified in parallel. Only two steps collect data into one task, and both just copy
coordinates: stitching a tract's chains across tile seams, and assembling a published row.
In addition to its keys and run fields, each row has the ``tract`` and ``piece`` that its ring belongs to.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.functions import runs as run_functions
from landweave.functions.runs import POINT_BYTES
from landweave.operators.copies import digest
from landweave.operators.graph import add_component
from landweave.operators.layers import simplify_layer
from landweave.operators.relational import union_by_name
from landweave.operators.skew import join_lookup
from landweave.operators.tiling import assign_tiles, materialize_with_bounds
from landweave.schemas import GEOMETRY
from landweave.settings import ROW_BYTES, TILE_BYTES
from landweave.sources.scratch import materialize

HEADER_BYTES_PER_RUN = 13


@dataclass(frozen=True)
class Outlines:
    """One geometry per key, stored whole for ``light`` groups and in ``runs`` for any ``heavy`` groups."""

    keys: Sequence[str]
    light: DataFrame
    heavy: DataFrame | None = None
    runs: DataFrame | None = None

    def measured(
        self, acres_col: str = "exact_acres", vertices_col: str = "vertices"
    ) -> "Outlines":
        """Add each geometry's unrounded acreage and vertex count."""
        size = geo.measure(geo.transform(GEOMETRY))
        light = self.light.withColumns(
            {
                acres_col: size["area"] / geo.SQUARE_METRES_PER_ACRE,
                vertices_col: size["vertices"],
            }
        )
        if self.heavy is None:
            return replace(self, light=light)
        totals = self.runs.groupBy(*self.keys).agg(
            F.sum(
                run_functions.partial_area_square_metres("points").cast("decimal(28,9)")
            )
            .cast("double")
            .alias("_area"),
            F.expr(
                f"int(sum(length(points) div {POINT_BYTES} - int(run > 0))) AS _points"
            ),
        )
        measures = {
            acres_col: F.col("_area") / geo.SQUARE_METRES_PER_ACRE,
            vertices_col: F.col("_points"),
        }
        measures = {
            name: F.when(F.col("_has_shape"), F.zeroifnull(total))
            for name, total in measures.items()
        }
        heavy = self._with(totals).withColumns(measures)
        return replace(self, light=light, heavy=heavy.drop("_area", "_points"))

    def simplified(self, tolerance: float) -> "Outlines":
        """Simplify each geometry. The same vertices are removed whether its group is light or heavy."""
        runs = (
            None
            if self.heavy is None
            else materialize(simplify_runs(self.runs, self.keys, tolerance))
        )
        return replace(self, light=simplify_layer(self.light, tolerance), runs=runs)

    def rows(self) -> DataFrame:
        """Return one row per key with its assembled geometry."""
        if self.heavy is None:
            return self.light
        geometry = F.when(F.col("_has_shape"), F.coalesce(GEOMETRY, geo.empty()))
        heavy = self._with(join_runs(self.runs, self.keys)).withColumn(
            GEOMETRY, geometry
        )
        # Tasks start in union order, so large geometries are assembled alongside the light groups, not after them.
        return heavy.select(self.light.columns).unionByName(self.light)

    def tracts(self) -> DataFrame:
        """Return one row per polygon."""
        light = self.light.select(
            *self.keys, F.explode(geo.polygons(GEOMETRY)).alias(GEOMETRY)
        )
        if self.heavy is None:
            return light
        return light.unionByName(
            join_runs(self.runs, [*self.keys, "tract"]).drop("tract")
        )

    def holes(self) -> DataFrame:
        """Return one row per interior ring, with the polygon it encloses."""
        light = self.light.select(
            *self.keys, F.explode(geo.holes(GEOMETRY)).alias(GEOMETRY)
        )
        if self.heavy is None:
            return light
        rings = self.runs.where("area < 0").withColumn("area", -F.col("area"))
        return light.unionByName(
            join_runs(rings, [*self.keys, "tract", "piece", "ring"]).select(
                light.columns
            )
        )

    def _with(self, lookup: DataFrame) -> DataFrame:
        return join_lookup(self.heavy, lookup, self.keys, nulls_match=True)


def trace_runs(tiled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trace and materialize each key's boundary runs from geometries that are exact within their ``tile``.

    Pieces that overlap along a tile seam belong to the same tract, a polygon of the full geometry.
    """
    traced = tiled.select(
        *keys,
        F.xxhash64("tile").alias("tile_id"),
        F.inline(run_functions.trace(GEOMETRY, "tile")),
    )
    pieces = materialize(traced.withColumn("piece", F.monotonically_increasing_id()))
    preceding = (
        Window.partitionBy(*keys, "axis", "line")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seams = pieces.select(*keys, "piece", F.inline("seams"))
    seams = seams.withColumn("reach", F.max(F.struct("high", "piece")).over(preceding))
    edges = seams.where("reach.high > low").selectExpr("piece AS a", "reach.piece AS b")
    pieces = add_component(pieces, "piece", edges).withColumnRenamed(
        "component", "tract"
    )

    chains = pieces.select(*keys, "tract", "tile_id", F.inline("chains")).groupBy(
        *keys, "tract"
    )
    chains = chains.agg(
        F.sort_array(F.collect_list(F.struct("points", "pins", "tile_id"))).alias(
            "chains"
        )
    )
    stitched = chains.select(
        *keys,
        "tract",
        F.lit(-1).alias("piece"),
        F.inline(run_functions.stitch("chains")),
    )
    return materialize(
        union_by_name(
            pieces.select(*keys, "tract", "piece", F.inline("runs")), stitched
        )
    )


def join_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assemble one geometry per key. If one exceeds the row size limit, fail with its key before collecting it."""
    limit = ROW_BYTES.of(runs.sparkSession)
    size = F.sum(F.length("points") + HEADER_BYTES_PER_RUN).over(
        Window.partitionBy(*keys)
    )
    error_msg = F.format_string(
        f"The shape of %s has more than {limit} bytes", F.to_json(F.struct(*keys))
    )
    validated = runs.withColumn(
        "points",
        F.when(size <= limit, F.col("points")).otherwise(F.raise_error(error_msg)),
    )
    sort_key = F.struct(
        "tract", F.col("area") < 0, F.abs("area"), "piece", "ring"
    ).alias("place")
    ordered = F.sort_array(
        F.collect_list(
            F.struct(sort_key, F.struct("area", "run", "points").alias("content"))
        )
    )
    return validated.groupBy(*keys).agg(
        run_functions.join_runs(ordered["content"]).alias(GEOMETRY)
    )


def simplify_runs(runs: DataFrame, keys: Sequence[str], tolerance: float) -> DataFrame:
    """Simplify materialized runs without introducing crossings between runs with the same ``keys``.

    Each tile that a run touches reports the vertices needed to preserve topology in that tile. Their
    union is exactly the set of vertices that simplifying all boundaries together would retain.
    """
    with_ids = runs.withColumn("run_id", digest("points"))
    distinct = with_ids.select(*keys, "run_id", "points", "box").distinct()
    with_bounds = materialize_with_bounds(
        distinct.withColumn("wkb_bytes", F.length("points").cast("bigint")),
        F.col("box"),
    )
    tiling = assign_tiles(
        with_bounds, keys, TILE_BYTES.of(runs.sparkSession), margin=tolerance
    )
    by_tile = tiling.meetings(keys, F.struct("run_id", "points"))
    by_tile = by_tile.withColumn(
        "kept", run_functions.kept_vertices("members.points", tolerance)
    )
    by_run = by_tile.select(
        *keys, F.inline(F.arrays_zip("members.run_id", "kept"))
    ).groupBy(*keys, "run_id")
    retained_indices = by_run.agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("kept")))).alias("kept")
    )
    point_expr = f"substr(points, {POINT_BYTES} * at + 1, {POINT_BYTES})"
    simplified_expr = (
        f"aggregate(kept, X'', (sofar, at) -> concat(sofar, {point_expr}))"
    )
    joined = join_lookup(
        with_ids, retained_indices, [*keys, "run_id"], "inner", nulls_match=True
    )
    return joined.withColumn("points", F.expr(simplified_expr)).select(runs.columns)
