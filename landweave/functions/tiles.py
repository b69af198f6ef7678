"""Per-tile column functions used by the tiled operators.

A tile or bounding box is a struct of ``xmin``, ``ymin``, ``xmax`` and ``ymax``. Bounds may be infinite.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landweave.functions.jvm import call_geometry_udf


def box(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Build a bounding box from four double columns."""
    return F.struct(
        xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax")
    )


def unbounded_tile() -> Column:
    """Return a tile with infinite bounds."""
    return F.expr(
        "struct(double('-inf') xmin, double('-inf') ymin, double('inf') xmax, double('inf') ymax)"
    )


def expand_box(tile: Column, margin: Column | float) -> Column:
    """Expand a bounding box by ``margin`` on every side."""
    return box(
        tile["xmin"] - margin,
        tile["ymin"] - margin,
        tile["xmax"] + margin,
        tile["ymax"] + margin,
    )


def clip(shape: Column | str, tile: Column | str) -> Column:
    """Clip a valid shape to a bounding box."""
    return call_geometry_udf("clip", shape, tile)


def subdivide(shape: Column | str, max_vertices: int) -> Column:
    """Subdivide a valid shape into an array of single polygons with at most ``max_vertices`` each.

    The pieces are safe to clip, buffer and union, but touching holes may disconnect a piece's interior.
    """
    if max_vertices < 32:
        raise ValueError("Cutting adds vertices, so max_vertices must be at least 32")
    return call_geometry_udf("subdivide", shape, F.lit(max_vertices))


def union(shapes: Column | str) -> Column:
    """Compute ``geometry.union`` without ordering the rings, which is faster for many shapes."""
    return call_geometry_udf("tile_union", shapes)


def buffer(shape: Column | str, distance: float) -> Column:
    """Compute ``geometry.buffer`` without ordering the rings, which is faster for many polygons."""
    return call_geometry_udf("tile_buffer", shape, F.lit(float(distance)))


def near_pairs(
    members: Column | str,
    tile: Column | str,
    distance: float | None,
    cross_block_only: Column,
) -> Column:
    """Return index pairs ``a`` < ``b`` of members at most ``distance`` apart, using an R-tree.

    Members are structs whose first fields are a shape, a party and a block. Pairs within a party are
    excluded, as are pairs within a block if ``cross_block_only``. Each pair is emitted by only one of
    the tiles that contain both members. If ``distance`` is None, members must overlap to match.
    """
    return call_geometry_udf(
        "near_pairs", members, tile, F.lit(distance).cast("double"), cross_block_only
    )


def misaligned_pairs(
    members: Column | str,
    tile: Column | str,
    tolerance: float,
    cross_block_only: Column,
) -> Column:
    """Return the ``near_pairs`` in which one member has ``borders.stray_vertices`` relative to the other."""
    return call_geometry_udf(
        "misaligned_pairs", members, tile, F.lit(float(tolerance)), cross_block_only
    )


def near_groups(shapes: Column | str, distance: float) -> Column:
    """Label each shape with the lowest array index in its connected component, linking shapes within ``distance``."""
    return call_geometry_udf("near_groups", shapes, F.lit(float(distance)))


def linked_groups(edge_endpoints: Column | str) -> Column:
    """Label each ``node`` with the lowest id in its connected ``component``, given a flat array of id pairs."""
    return call_geometry_udf("linked_groups", edge_endpoints)
