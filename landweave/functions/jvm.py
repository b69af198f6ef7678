"""Register the Java adapter for Spark's bundled JTS library as SQL UDFs."""

from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

JAR_PATH = Path(__file__).with_name("landweave-geometry.jar")
UDF_PREFIX = "lw_"
BBOX_TYPE = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"
RUNS_TYPE = f"array<struct<ring:int,area:double,run:int,points:binary,box:{BBOX_TYPE}>>"
SEAMS_TYPE = "array<struct<axis:int,line:double,low:double,high:double>>"

# Java class -> UDF name -> return type. Each UDF maps to a nested class, e.g. as_text to AsText.
UDF_RETURN_TYPES = {
    "ShapeFunctions": {
        "from_text": "binary",
        "as_text": "string",
        "from_shape_record": "binary",
        "as_shape_record": "binary",
        "multi": "binary",
        "canonical": "binary",
        "transform": "binary",
        "measure": "struct<polygons:int,holes:int,vertices:int,area:double,length:double>",
        "bounds": BBOX_TYPE,
        "holes": "array<binary>",
        "fault": "struct<reason:string,x:double,y:double>",
        "repair": "binary",
        "make_valid": "binary",
        "buffer": "binary",
        "simplify": "binary",
        "union": "binary",
        "distance": "double",
        "intersection": "binary",
        "difference": "binary",
    },
    "TileFunctions": {
        "clip": "binary",
        "subdivide": "array<binary>",
        "tile_union": "binary",
        "tile_buffer": "binary",
        "near_pairs": "array<struct<a:int,b:int>>",
        "misaligned_pairs": "array<struct<a:int,b:int>>",
        "near_groups": "array<int>",
        "linked_groups": "array<struct<node:bigint,component:bigint>>",
    },
    "BorderFunctions": {
        "weld": "binary",
        "trim": "binary",
        "shared_length": "double",
        "stray_vertices": "array<struct<x:double,y:double>>",
        "snap_to": "binary",
    },
    "RunFunctions": {
        "cut_runs": f"array<{RUNS_TYPE}>",
        "bends": "array<binary>",
        "trace": f"array<struct<runs:{RUNS_TYPE},chains:array<struct<points:binary,pins:binary>>,seams:{SEAMS_TYPE}>>",
        "stitch": RUNS_TYPE,
        "join_runs": "binary",
        "swept_area": "double",
        "kept_vertices": "array<array<int>>",
    },
}


def register_functions(spark: SparkSession) -> SparkSession:
    """Register the geometry UDFs in a session. They are also callable from SQL with the ``lw_`` prefix."""
    udfs = [
        (cls, name, dtype)
        for cls, members in UDF_RETURN_TYPES.items()
        for name, dtype in members.items()
    ]
    _, last_name, _ = udfs[-1]
    if not spark.catalog.functionExists(UDF_PREFIX + last_name):
        spark.sql(f"ADD JAR '{JAR_PATH}'")
        for cls, name, dtype in udfs:
            nested_class = name.title().replace("_", "")
            spark.udf.registerJavaFunction(
                UDF_PREFIX + name, f"landweave.{cls}${nested_class}", dtype
            )
    return spark


def call_geometry_udf(name: str, *args: Column | str) -> Column:
    """Call a registered geometry UDF on columns or column names."""
    return F.call_function(UDF_PREFIX + name, *args)
