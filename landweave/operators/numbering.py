"""Assign consecutive row numbers across a table without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.operators.skew import broadcast_if_small
from landweave.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive bigint row numbers as ``output_col``, starting at ``after + 1`` in the given order.

    Rows are range-partitioned, sorted and materialized with their position, so the numbers are stable
    across task retries. Only one summary row per partition is collected. The sort reads its input twice,
    so materialize an expensive input first.
    """
    ordered = df.orderBy(*order_by).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _position",
    )
    materialized = materialize(ordered)
    stats = sorted(
        materialized.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )
    first_numbers = accumulate(
        (row_count for _, _, row_count in stats), initial=after + 1
    )
    offsets = pa.table(
        {
            "_range": pa.array(
                [partition_id for partition_id, _, _ in stats], pa.int32()
            ),
            "_shift": pa.array(
                [
                    first - min_pos
                    for (_, min_pos, _), first in zip(stats, first_numbers)
                ],
                pa.int64(),
            ),
        }
    )
    with_offsets = materialized.join(
        broadcast_if_small(df.sparkSession.createDataFrame(offsets), len(stats)),
        "_range",
    )
    return with_offsets.select(
        *df.columns, F.expr("_position + _shift").alias(output_col)
    )


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the maximum id in a column, or 0 if there is none."""
    return df.agg(F.max(column)).first()[0] or 0
