"""Deduplication of identical geometries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.operators.layers import repair_layer
from landweave.operators.tiling import materialize_with_bounds
from landweave.schemas import GEOMETRY


def digest(column: Column | str) -> Column:
    """Return the SHA-256 digest of a binary column, for use as a join or grouping key."""
    return F.unhex(F.sha2(column, 256))


def deduplicate_shapes(
    layer: DataFrame, keys: Sequence[str] = (), *aggregates: Column
) -> DataFrame:
    """Return one row per key and distinct non-null geometry, repaired and ready for tiling.

    Each row has a ``shape_id`` (the digest of the original bytes), the number of ``copies`` and the aggregates.
    After deduplication, a heavily duplicated geometry costs no more to compare than any other.
    """
    grouped = layer.where(F.isnotnull(GEOMETRY)).groupBy(*keys, GEOMETRY)
    deduplicated_df = grouped.agg(F.count("*").alias("copies"), *aggregates).withColumn(
        "shape_id", digest(GEOMETRY)
    )
    return materialize_with_bounds(repair_layer(deduplicated_df))
