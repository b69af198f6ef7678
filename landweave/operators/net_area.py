"""Compute union areas without assembling the full geometries, so groups can be arbitrarily large.

Each tile unions the geometries that touch it, and the area is summed over the resulting boundary
runs. The total equals the area of the full union, even when a long edge crosses many tiles.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.functions import tiles
from landweave.functions.runs import partial_area_square_metres
from landweave.operators.dissolve import (
    PrepareFn,
    deduplicate_and_prepare,
    unchanged,
    aggregate_union,
    merge_salted_tiles,
)
from landweave.operators.outlines import trace_runs
from landweave.operators.relational import union_by_name, sums_of
from landweave.operators.tiling import (
    assign_tiles,
    split_by_group_size,
    materialize_with_bounds,
)
from landweave.schemas import GEOMETRY
from landweave.settings import TILE_BYTES
from landweave.sources.scratch import materialize


def unions_by_tile(
    layer: DataFrame,
    keys: Sequence[str],
    subsets: Mapping[str, Column],
    sums: Sequence[str] = (),
    prepare: PrepareFn = unchanged,
    by: Sequence[str] = (),
) -> DataFrame:
    """Union geometries by group and ``tile``, with one column for each named condition in ``subsets``.

    Combine the unions as needed, then use ``sum_acres`` to compute their acreage and total the ``sums``
    columns. A light group has a single tile.
    The ``by`` columns split each tile's row into subgroups that share the same tiling.
    Exclude row ids from ``layer`` so that duplicate geometries are deduplicated and processed once.
    """
    budget = TILE_BYTES.of(layer.sparkSession)
    light, heavy = split_by_group_size(layer, keys, budget, by)
    geometries = {
        name: F.when(condition, F.col(GEOMETRY)) for name, condition in subsets.items()
    }
    unbounded = tiles.unbounded_tile().alias("tile")
    unions = [
        aggregate_union(geometry).alias(name) for name, geometry in geometries.items()
    ]
    light_unions = (
        prepare(light).groupBy(*keys, *by).agg(unbounded, *unions, *sums_of(sums))
    )
    if heavy is None:
        return light_unions
    with_bounds = materialize_with_bounds(deduplicate_and_prepare(heavy, sums, prepare))
    tiling = assign_tiles(with_bounds, keys, budget)
    tiled = merge_salted_tiles(
        tiling.shuffled().withColumns(geometries),
        tiling.most_salts,
        [*keys, *by],
        list(geometries),
    )
    placeholders = [
        F.when(F.count(geometry) > 0, geo.empty()).alias(name)
        for name, geometry in geometries.items()
    ]
    return union_by_name(
        light_unions,
        tiled,
        with_bounds.groupBy(*keys, *by).agg(unbounded, *placeholders, *sums_of(sums)),
    )


def sum_acres(
    tiled: DataFrame,
    keys: Sequence[str],
    geometries: Mapping[str, Column],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key with the totals of ``sums`` and an acreage column for each name in ``geometries``."""
    is_untiled = F.col("tile") == tiles.unbounded_tile()
    geom_array = F.col("_land")
    untiled_acres = [
        geo.acres(
            F.when(
                is_untiled | geom_array[index].isNull(), geom_array[index]
            ).otherwise(geo.empty())
        ).alias(name)
        for index, name in enumerate(geometries)
    ]
    df = tiled.withColumn("_land", F.array(*geometries.values()))
    partials = materialize(
        df.select(
            *keys,
            *sums,
            *untiled_acres,
            "tile",
            F.when(~is_untiled, geom_array).alias("_land")
        )
    )
    parts = partials.select(
        *keys, "tile", F.posexplode(geom_array).alias("_number", GEOMETRY)
    )
    if not parts.isEmpty():
        run_acres = partial_area_square_metres("points") / geo.SQUARE_METRES_PER_ACRE
        acre_cols = [
            F.when(F.col("_number") == index, run_acres).alias(name)
            for index, name in enumerate(geometries)
        ]
        partials = union_by_name(
            partials, trace_runs(parts, [*keys, "_number"]).select(*keys, *acre_cols)
        )
    return partials.groupBy(*keys).agg(*sums_of([*sums, *geometries]))


def net_acres(
    layer: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str] = (),
    prepare: PrepareFn = unchanged,
) -> DataFrame:
    """Return one row per key with the ``net_acres`` of its union, or null if all its geometries are null."""
    tiled = unions_by_tile(layer, keys, {"land": F.lit(True)}, sums, prepare)
    return sum_acres(tiled, keys, {"net_acres": F.col("land")}, sums)
