"""Column functions on *runs*, the short boundary polylines used to store a large shape.

A run is a struct of its ``ring``, that ring's planar ``area`` (negative for a hole), its index
``run`` within the ring, its WKB-encoded ``points`` including both endpoints, and their bounding ``box``.
The polygon interior lies to its right. Rings are split into runs where they touch and at vertices
selected by their coordinates, so a shape has the same runs regardless of how it was constructed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landweave.functions.jvm import call_geometry_udf

POINT_BYTES = 16


def cut_runs(shape: Column | str, split_points: Column | str) -> Column:
    """Split each polygon of a valid shape into an array of runs, with extra splits at the ``split_points`` array."""
    return call_geometry_udf("cut_runs", shape, split_points)


def bends(shape: Column | str) -> Column:
    """Return a (vertex, previous, next) point triple for each vertex of a valid shape."""
    return call_geometry_udf("bends", shape)


def trace(shape: Column | str, tile: Column | str) -> Column:
    """Trace each polygon's boundary within a tile, without moving vertices or running an overlay.

    Rings fully inside the tile produce ``runs``; the others produce ``chains``. ``seams`` are the intervals,
    from ``low`` to ``high``, that the polygon covers on the tile edge at ``line`` on ``axis`` 0 or 1.
    """
    return call_geometry_udf("trace", shape, tile)


def stitch(chains: Column | str) -> Column:
    """Stitch an array of chains into rings and return their runs. Each chain's last field must be its tile id."""
    return call_geometry_udf("stitch", chains)


def join_runs(runs: Column | str) -> Column:
    """Assemble a shape from an array of (area, run, points) structs in WKB order. This only copies bytes."""
    return call_geometry_udf("join_runs", runs)


def partial_area_square_metres(points: Column | str) -> Column:
    """Return a run's contribution to its shape's area in the equal-area projection."""
    return call_geometry_udf("swept_area", points)


def kept_vertices(points: Column | str, tolerance: float) -> Column:
    """Return the vertex indices kept by simplifying each run in an array, treating the other runs as obstacles."""
    return call_geometry_udf("kept_vertices", points, F.lit(float(tolerance)))
