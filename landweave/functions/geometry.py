"""Geometry column functions.

A shape is a binary column holding a 2-D WKB Polygon or MultiPolygon. Computed shapes are always
MultiPolygons, and null input returns null unless documented otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landweave.functions.jvm import call_geometry_udf

# EPSG codes. Both geographic systems are treated as plain degrees: no datum shift is applied.
WGS84_SRID = 4326
NAD83_SRID = 4269
WEB_MERCATOR_SRID = 3857
ALBERS_SRID = 3310
SUPPORTED_SRIDS = (WGS84_SRID, NAD83_SRID, WEB_MERCATOR_SRID, ALBERS_SRID)

# US survey acre.
SQUARE_METRES_PER_ACRE = 4046.872609874252

Shape = Column | str


def from_text(wkt: Column | str) -> Column:
    """Parse a shape from well-known text (WKT)."""
    return call_geometry_udf("from_text", wkt)


def as_text(shape: Shape) -> Column:
    """Serialize a shape as well-known text (WKT)."""
    return call_geometry_udf("as_text", shape)


def from_shape_record(record: Column | str) -> Column:
    """Decode a Shapefile polygon record, assigning each hole to the smallest enclosing shell."""
    return call_geometry_udf("from_shape_record", record)


def as_shape_record(shape: Shape) -> Column:
    """Encode a shape as a Shapefile polygon record, or return null if it is empty."""
    return call_geometry_udf("as_shape_record", shape)


def empty() -> Column:
    """Return an empty MultiPolygon literal."""
    return F.lit(bytes.fromhex("010600000000000000"))


def multi(shape: Shape) -> Column:
    """Convert a shape to a MultiPolygon without changing its rings."""
    return call_geometry_udf("multi", shape)


def canonical(shape: Shape) -> Column:
    """Return a canonical encoding that matches for two valid shapes if and only if they are topologically equal."""
    return call_geometry_udf("canonical", shape)


def transform(
    shape: Shape, source: int = WGS84_SRID, target: int = ALBERS_SRID
) -> Column:
    """Reproject a shape without adding or dropping vertices."""
    for srid in (source, target):
        if srid not in SUPPORTED_SRIDS:
            raise ValueError(
                f"Unsupported coordinate system EPSG:{srid}; choose from {SUPPORTED_SRIDS}"
            )
    return (
        multi(shape)
        if source == target
        else call_geometry_udf("transform", shape, F.lit(source), F.lit(target))
    )


def measure(shape: Shape) -> Column:
    """Return a struct of ``polygons``, ``holes`` and ``vertices`` counts and planar ``area`` and ``length``.

    The vertex count includes closing and repeated points. The area excludes holes.
    """
    return call_geometry_udf("measure", shape)


def area(shape: Shape) -> Column:
    """Return the planar area in the shape's coordinate units."""
    return measure(shape)["area"]


def vertices(shape: Shape) -> Column:
    """Return the number of stored vertices."""
    return measure(shape)["vertices"]


def is_empty(shape: Shape) -> Column:
    """Return whether the shape has no vertices."""
    return vertices(shape) == 0


def area_square_metres(shape: Shape) -> Column:
    """Return the area of a shape in geographic coordinates, measured in the equal-area projection."""
    return area(transform(shape))


def acres(shape: Shape) -> Column:
    """Return the unrounded acreage of a shape in geographic coordinates."""
    return area_square_metres(shape) / SQUARE_METRES_PER_ACRE


def round_published_acres(raw_acres: Column) -> Column:
    """Round acres half up to three decimals, the precision stored in layers."""
    return raw_acres.cast("decimal(15,3)")


def bounds(shape: Shape) -> Column:
    """Return the bounding box as a struct of ``xmin``, ``ymin``, ``xmax`` and ``ymax``, or null for an empty shape."""
    return call_geometry_udf("bounds", shape)


def polygons(shape: Shape) -> Column:
    """Split a shape into an array with one shape per polygon."""
    return call_geometry_udf("subdivide", shape, F.lit(2**31 - 1))


def holes(shape: Shape) -> Column:
    """Return an array of the regions enclosed by each interior ring, including any islands."""
    return call_geometry_udf("holes", shape)


def fault(shape: Shape) -> Column:
    """Return the OGC validity error and its location (``reason``, ``x``, ``y``), or null for a valid shape."""
    return call_geometry_udf("fault", shape)


def is_invalid(shape: Shape) -> Column:
    """Return whether a shape violates the OGC validity rules; false for null and empty shapes."""
    return fault(shape).isNotNull()


def repair(shape: Shape) -> Column:
    """Repair an invalid shape with a zero-distance buffer; a bow-tie keeps only its larger lobe."""
    return call_geometry_udf("repair", shape)


def make_valid(shape: Shape) -> Column:
    """Rebuild an invalid shape, preserving all enclosed area; a bow-tie keeps both lobes."""
    return call_geometry_udf("make_valid", shape)


def buffer(shape: Shape, distance: float) -> Column:
    """Buffer a valid shape with round joins. A negative distance shrinks it."""
    return call_geometry_udf("buffer", shape, F.lit(float(distance)))


def simplify(shape: Shape, tolerance: float) -> Column:
    """Simplify a shape, preserving validity and all polygons and holes, regardless of each ring's start vertex."""
    return call_geometry_udf("simplify", shape, F.lit(float(tolerance)))


def union(shapes: Column | str) -> Column:
    """Union an array of valid shapes, skipping nulls. Return null if all elements are null."""
    return call_geometry_udf("union", shapes)


def distance(shape: Shape, other: Shape) -> Column:
    """Return the minimum planar distance between two valid shapes: 0 if they intersect, null if either is empty."""
    return call_geometry_udf("distance", shape, other)


def intersection(shape: Shape, other: Shape) -> Column:
    """Return the polygonal intersection of two valid shapes."""
    return call_geometry_udf("intersection", shape, other)


def difference(shape: Shape, other: Shape) -> Column:
    """Subtract ``other`` from a valid shape; a null ``other`` is treated as empty."""
    return call_geometry_udf("difference", shape, other)
