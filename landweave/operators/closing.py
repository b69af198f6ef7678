"""Dissolve operations that use a tolerance to close narrow gaps and fill sliver holes.

Whether a point is filled depends only on nearby geometry. Large groups are therefore buffered out and back in
per tile, with an overlap margin from neighbouring tiles, which gives the same boundary as the untiled operation.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from landweave.functions import tiles
from landweave.functions.runs import POINT_BYTES
from landweave.operators.dissolve import Unions, union_by_group
from landweave.operators.layers import TOLERANCE, buffer_layer
from landweave.settings import TILE_BYTES

# Buffering with round joins multiplies a geometry's vertex count by up to this factor.
GROWTH_FACTOR = 8
PIECES_PER_TILE = 16
MIN_PIECE_VERTICES = 32
# Buffering out and in reaches 2x the tolerance, but which dense vertices each pass drops depends on geometry within 20x.
MARGIN_TOLERANCE_FACTOR = 48


def dissolve_tolerant(
    layer: DataFrame, keys: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Union valid geometries to one row per key, buffer outward by ``tolerance``, and add exact_acres and vertices."""
    buffered = union_with_margins(layer, keys, tolerance).reshaped(
        partial(buffer_layer, distance=tolerance)
    )
    return buffered.outlines().measured().rows()


def close_gaps(
    layer: DataFrame,
    keys: Sequence[str],
    tolerance: float = TOLERANCE,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Union valid geometries to one row per key, then buffer outward, buffer inward and simplify by ``tolerance``.

    ``closed_acres`` is measured before simplification, and ``exact_acres`` and ``vertices`` after it.
    """
    unions = union_with_margins(layer, keys, tolerance, sums)
    closed = unions.reshaped(
        lambda df: buffer_layer(buffer_layer(df, tolerance), -tolerance)
    )
    return (
        closed.outlines()
        .measured("closed_acres")
        .simplified(tolerance)
        .measured()
        .rows()
    )


def union_with_margins(
    layer: DataFrame, keys: Sequence[str], tolerance: float, sums: Sequence[str] = ()
) -> Unions:
    """Union geometries by key, with tile margins wide enough to buffer outward and inward by ``tolerance``."""
    budget = buffered_tile_budget(layer)
    subdivide_fn = partial(
        tiles.subdivide,
        max_vertices=max(MIN_PIECE_VERTICES, budget // PIECES_PER_TILE // POINT_BYTES),
    )
    return union_by_group(
        layer,
        keys,
        sums,
        budget=budget,
        margin=MARGIN_TOLERANCE_FACTOR * tolerance,
        pieces=subdivide_fn,
    )


def buffered_tile_budget(layer: DataFrame) -> int:
    """Return the maximum WKB bytes per tile, leaving room for the vertices that buffering adds."""
    return max(1, TILE_BYTES.of(layer.sparkSession) // GROWTH_FACTOR)
