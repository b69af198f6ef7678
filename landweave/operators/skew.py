"""Skew-tolerant joins, group aggregates and partitioning."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landweave.settings import BROADCAST_ROWS, TASK_BYTES

NUM_SALTS = 4096
MIN_TASK_BYTES = 64 << 10
# Groups and tiles vary widely in cost. Several tasks per core let idle cores pick up the remaining work.
TASKS_PER_CORE = 4
MIN_EXTRA_TASK_BYTES = 512 << 10


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table on identically named join keys.

    Spark broadcasts the lookup if its measured size is small, and otherwise splits skewed partitions. It can
    only do the latter if the join has its own shuffles, not shared with an upstream or downstream
    aggregation; comparing with ``<=>`` forces those shuffles.
    """
    filtered_lookup = (
        lookup
        if nulls_match
        else lookup.where(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(
        filtered_lookup.withColumnsRenamed(key_aliases), condition, how
    ).drop(*key_aliases.values())


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a table of fixed-width rows if ``row_count`` is within the broadcast threshold."""
    return (
        F.broadcast(lookup)
        if row_count <= BROADCAST_ROWS.of(lookup.sparkSession)
        else lookup
    )


def add_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without sending a whole group to one task.

    Each aggregate is a pair of ``F.sum``, ``F.min`` or ``F.max`` and its input column. Groups
    are salted by ``row_id``, so the window only processes one partial aggregate per salt.
    """
    salted = df.withColumn("_salt", F.expr(f"pmod(xxhash64({row_id}), {NUM_SALTS})"))
    partials = salted.groupBy(*keys, "_salt").agg(
        *(func(col).alias(name) for name, (func, col) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {name: func(F.col(name)).over(window) for name, (func, _) in aggregates.items()}
    )
    return join_lookup(
        salted, totals, [*keys, "_salt"], "inner", nulls_match=True
    ).drop("_salt")


def estimate_task_count(spark: SparkSession, wkb_bytes: int) -> int:
    """Estimate the task count for geometry work, which is so CPU-intensive that even small inputs need every core."""
    cores = spark.sparkContext.defaultParallelism
    active_cores = min(cores, math.ceil(wkb_bytes / MIN_TASK_BYTES))
    tasks_per_core = min(TASKS_PER_CORE, wkb_bytes // (cores * MIN_EXTRA_TASK_BYTES))
    return max(
        2,
        active_cores,
        cores * tasks_per_core,
        math.ceil(wkb_bytes / TASK_BYTES.of(spark)),
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if ``df`` has fewer; otherwise return it without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
