"""Dissolve operators that union the geometries in each group, regardless of group size.

A light group (within the tile budget) is unioned in one step after a single shuffle. A heavy group
is unioned per tile, using all geometries that touch the tile, and each tile emits the boundary
chains inside it. The chains are then stitched at their endpoints. No geometry is clipped and no
overlay processes more than one tile, yet the result has the same vertices as an untiled union.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.functions import tiles
from landweave.operators.layers import repair_layer
from landweave.operators.outlines import Outlines, trace_runs
from landweave.operators.relational import union_by_name, sums_of
from landweave.operators.tiling import (
    assign_tiles,
    split_by_group_size,
    materialize_with_bounds,
    add_wkb_size,
)
from landweave.schemas import GEOMETRY
from landweave.settings import TILE_BYTES
from landweave.sources.scratch import materialize

SALTS_PER_MERGE = 16
GLOBAL_GROUP_KEY = ["_all"]

PrepareFn = Callable[[DataFrame], DataFrame]
MergeFn = Callable[[Column], Column]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input as is; a no-op ``prepare`` step for geometries known to be valid."""
    return rows


def add_global_group_key(layer: DataFrame) -> DataFrame:
    """Add a constant ``GLOBAL_GROUP_KEY`` column. A literal would turn joins on it into nested loop joins."""
    return add_wkb_size(layer).withColumn(
        *GLOBAL_GROUP_KEY, F.least("wkb_bytes", F.lit(0))
    )


def aggregate_union(
    geometry: Column | str = GEOMETRY, union: MergeFn = geo.union
) -> Column:
    """Build a union aggregate for a group of bounded size. Sorting makes it independent of row order."""
    return union(F.sort_array(F.collect_set(geometry)))


@dataclass(frozen=True)
class Unions:
    """Per-key unions, stored whole for ``light`` groups and in ``tiled`` for any ``heavy`` groups.

    A tiled row's geometry is exact within its ``tile`` but may be incomplete outside it.
    """

    keys: Sequence[str]
    light: DataFrame
    heavy: DataFrame | None = None
    tiled: DataFrame | None = None

    def stored(self) -> "Unions":
        """Materialize the per-tile unions for reuse."""
        return (
            self if self.heavy is None else replace(self, tiled=materialize(self.tiled))
        )

    def reshaped(self, transform: PrepareFn) -> "Unions":
        """Apply a geometry transform, whose effect must not extend beyond the tiling margin."""
        return replace(
            self,
            light=transform(self.light),
            tiled=None if self.heavy is None else transform(self.tiled),
        )

    def measured_parts(self, acres_col: str) -> DataFrame:
        """Return the unions as parts of bounded size. One row per key holds the total unrounded acreage."""
        materialized = self.stored()
        measured = materialized.outlines().measured(acres_col)
        if self.heavy is None:
            return measured.light
        totals = measured.heavy.withColumn(
            GEOMETRY, F.when(F.col("_has_shape"), geo.empty())
        ).drop("_has_shape")
        return union_by_name(measured.light, totals, materialized.heavy_parts())

    def heavy_parts(self) -> DataFrame:
        """Return the heavy groups' unions as one clipped geometry per tile."""
        return self.tiled.select(
            *self.keys, tiles.clip(GEOMETRY, "tile").alias(GEOMETRY)
        )

    def outlines(self) -> Outlines:
        """Return the outlines of the complete geometries, with tile seams removed."""
        runs = None if self.heavy is None else trace_runs(self.tiled, self.keys)
        return Outlines(self.keys, self.light, self.heavy, runs)


def dissolve(
    layer: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str] = (),
    prepare: PrepareFn = unchanged,
) -> DataFrame:
    """Return one row per key with the exact union of its valid geometries and the totals of ``sum_cols``.

    Null keys are grouped together. Null geometries are skipped, and an all-null group yields null.
    ``prepare`` is a row-wise geometry transform; it runs after group sizing, so it is evaluated only once.
    """
    if not keys:
        return dissolve(
            add_global_group_key(layer), GLOBAL_GROUP_KEY, sum_cols, prepare
        ).drop(*GLOBAL_GROUP_KEY)
    return union_by_group(layer, keys, sum_cols, prepare).outlines().rows()


def dissolve_clean(
    layer: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Dissolve raw geometries, applying the nightly repair to invalid ones first."""
    return dissolve(layer, keys, sum_cols, repair_layer)


def dissolve_with_measures(
    layer: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``dissolve_clean``, but add ``exact_acres`` and ``vertices``, summed over the parts of heavy groups."""
    return (
        union_by_group(layer, keys, sum_cols, repair_layer).outlines().measured().rows()
    )


def dissolve_to_polygons(
    layer: DataFrame, keys: Sequence[str], prepare: PrepareFn = unchanged
) -> DataFrame:
    """Return one row per polygon of each group's exact union, for unions too large to fit in one row."""
    return union_by_group(layer, keys, (), prepare).outlines().tracts()


def find_dissolved_holes(
    layer: DataFrame,
    keys: Sequence[str],
    prepare: PrepareFn = unchanged,
    fitted: bool = False,
) -> DataFrame:
    """Return one row per hole in each group's union, without assembling the full geometry of heavy groups."""
    return union_by_group(layer, keys, (), prepare, fitted=fitted).outlines().holes()


def union_by_group(
    layer: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str] = (),
    prepare: PrepareFn = unchanged,
    budget: int | None = None,
    margin: float = 0.0,
    pieces: Callable[[str], Column] = geo.polygons,
    fitted: bool = False,
) -> Unions:
    """Union light groups directly, and heavy groups per tile from the geometry ``pieces`` within ``margin`` of it.

    ``fitted`` is a fast path for geometries that share boundaries but do not overlap: it skips the
    deduplication shuffle and unions each tile's geometries in one step.
    """
    budget = budget or TILE_BYTES.of(layer.sparkSession)
    light, heavy = split_by_group_size(
        add_wkb_size(layer).select(*keys, *sum_cols, GEOMETRY, "wkb_bytes"),
        keys,
        budget,
    )
    light_unions = (
        prepare(light)
        .groupBy(*keys)
        .agg(aggregate_union().alias(GEOMETRY), *sums_of(sum_cols))
    )
    if heavy is None:
        return Unions(keys, light_unions)
    prepared = (
        prepare(heavy) if fitted else deduplicate_and_prepare(heavy, sum_cols, prepare)
    )
    with_bounds = materialize_with_bounds(
        _explode_pieces(prepared, keys, sum_cols, pieces(GEOMETRY))
    )
    tiling = assign_tiles(with_bounds, keys, budget, margin)
    union = tiles.union if fitted else geo.union
    tiled = merge_salted_tiles(
        tiling.shuffled(), tiling.most_salts, keys, [GEOMETRY], union=union
    )
    return Unions(
        keys, light_unions, summarize_heavy_groups(with_bounds, keys, sum_cols), tiled
    )


def summarize_heavy_groups(
    parts: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Return one row per heavy group with its totals and a flag for whether it has a non-null geometry."""
    return parts.groupBy(*keys).agg(
        (F.count(GEOMETRY) > 0).alias("_has_shape"), *sums_of(sum_cols)
    )


def deduplicate_and_prepare(
    heavy: DataFrame, sum_cols: Sequence[str], prepare: PrepareFn
) -> DataFrame:
    """Count duplicates before the shuffle, prepare each distinct row once, and scale ``sum_cols`` by the count."""
    prepared = prepare(heavy.groupBy(heavy.columns).agg(F.count("*").alias("_copies")))
    return prepared.withColumns(
        {name: F.col(name) * F.col("_copies") for name in sum_cols}
    ).drop("_copies")


def _explode_pieces(
    layer: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], pieces: Column
) -> DataFrame:
    """Explode to one row per piece, with ``sum_cols`` set only on the first. Null and empty geometries keep a row."""
    placeholder = F.when(F.col(GEOMETRY).isNotNull(), geo.empty()).alias("_stub")
    with_pieces = layer.select(*keys, *sum_cols, placeholder, pieces.alias("_pieces"))
    exploded = with_pieces.select(
        *keys,
        *sum_cols,
        "_stub",
        F.posexplode_outer("_pieces").alias("_position", "_piece"),
    )
    first_piece_values = [
        f"if(_position > 0, NULL, {name}) AS {name}" for name in sum_cols
    ]
    return exploded.selectExpr(
        *keys, f"coalesce(_piece, _stub) AS {GEOMETRY}", *first_piece_values
    )


def merge_salted_tiles(
    rows: DataFrame,
    max_salts: int,
    keys: Sequence[str],
    geometry_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    union: MergeFn = geo.union,
) -> DataFrame:
    """Aggregate tiled rows to one row per group and ``tile``, unioning each of ``geometry_cols``.

    Salted tiles are merged by tree aggregation, so no step processes more than a few tiles' worth of data.
    """

    def union_by_salt(df: DataFrame) -> DataFrame:
        unions = [aggregate_union(name, union).alias(name) for name in geometry_cols]
        return df.groupBy(*keys, "tile_id", "salt", "salts", "tile").agg(
            *unions, *sums_of(sum_cols)
        )

    if max_salts == 1:
        return union_by_salt(rows).drop("tile_id", "salt", "salts")
    salted = union_by_salt(rows.where("salts > 1"))
    while max_salts > 1:
        salted = union_by_salt(
            salted.withColumn("salt", F.expr(f"int(salt DIV {SALTS_PER_MERGE})"))
        )
        max_salts = -(-max_salts // SALTS_PER_MERGE)
    return (
        union_by_salt(rows.where("salts = 1"))
        .unionByName(salted)
        .drop("tile_id", "salt", "salts")
    )
