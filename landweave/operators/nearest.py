"""Nearest-neighbour search with no distance limit, using a coarse-to-fine hierarchical grid.

Each cell stores the bounding box of all its geometries (a lower bound on their distance) and that of one
sample (an upper bound on the nearest distance). Each query prunes the cells that cannot contain a match.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.functions import tiles
from landweave.operators.skew import join_lookup
from landweave.schemas import GEOMETRY
from landweave.sources.scratch import materialize

# Base-2 exponents of the cell size in metres at each level. The top-level cell covers the whole earth.
CELL_BITS = (27, 21, 18, 15, 12, 9)


def find_nearest_shapes(
    queries: DataFrame, targets: DataFrame, tolerance: float
) -> DataFrame:
    """Return each query's minimum ``distance`` to a target, with every target within ``tolerance`` of that minimum.

    Both layers must come from ``materialize_with_bounds`` and hold valid geometries in metres. The result has
    the query's ``row_no`` as ``seeker``, and all target columns except the geometry.
    """
    queries, targets = (layer.where("box IS NOT NULL") for layer in (queries, targets))
    leaves = targets.groupBy(*map(_cell_id, CELL_BITS)).agg(
        _search_box("box"), F.min("box").alias("sample")
    )
    leaves = materialize(leaves)
    candidates = queries.select(
        F.col("row_no").alias("seeker"),
        F.col("box").alias("own"),
        _cell_id(CELL_BITS[0]),
    )
    for parent, child in pairwise(f"cell_{bits}" for bits in CELL_BITS):
        cells = leaves.groupBy(parent, child).agg(
            _search_box("around"), F.min("sample").alias("sample")
        )
        expanded = join_lookup(candidates.drop("limit"), cells, [parent], "inner")
        limit = (
            F.min(_box_distance("own", "sample", farthest=True)).over(
                Window.partitionBy("seeker")
            )
            + tolerance
        )
        candidates = expanded.withColumn("limit", limit).where(
            _box_distance("own", "around") <= F.col("limit")
        )
        candidates = candidates.select("seeker", "own", "limit", child)

    pairs = join_lookup(
        candidates,
        targets.select("*", _cell_id(CELL_BITS[-1])),
        [f"cell_{CELL_BITS[-1]}"],
        "inner",
    )
    pairs = pairs.where(_box_distance("own", "box") <= F.col("limit"))
    pairs = pairs.join(
        queries.selectExpr("row_no AS seeker", f"{GEOMETRY} AS own_shape"), "seeker"
    )
    target_cols = [name for name in targets.columns if name != GEOMETRY]
    distances = materialize(
        pairs.select(
            "seeker", *target_cols, geo.distance("own_shape", GEOMETRY).alias("apart")
        )
    )
    nearest = distances.groupBy("seeker").agg(F.min("apart").alias("distance"))
    return join_lookup(distances, nearest, ["seeker"], "inner").where(
        F.col("apart") <= F.col("distance") + tolerance
    )


def _cell_id(bits: int) -> Column:
    cell_indices = (
        f"floor((box.{axis}min + {2 ** (CELL_BITS[0] - 1)}) / {2**bits})"
        for axis in "xy"
    )
    return F.expr("shiftleft({}, 32) + {}".format(*cell_indices)).alias(f"cell_{bits}")


def _search_box(box: str) -> Column:
    bounds = (
        F.min(f"{box}.xmin"),
        F.min(f"{box}.ymin"),
        F.max(f"{box}.xmax"),
        F.max(f"{box}.ymax"),
    )
    return tiles.box(*bounds).alias("around")


def _box_distance(a: str, b: str, farthest: bool = False) -> Column:
    """Return the minimum distance between two bounding boxes, or the maximum if ``farthest`` is set."""
    end, start = ("max", "min") if farthest else ("min", "max")
    deltas = (
        f"greatest(0, {a}.{axis}{end} - {b}.{axis}{start}, {b}.{axis}{end} - {a}.{axis}{start})"
        for axis in "xy"
    )
    return F.hypot(*map(F.expr, deltas))
