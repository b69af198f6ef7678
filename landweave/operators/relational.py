"""Projections, keyed updates and key checks: DataFrame equivalents of SQL ALTER and UPDATE."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.operators.skew import join_lookup


def project_layer(layer: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select columns under their published names; ``columns`` maps each output name to its source column."""
    return layer.selectExpr(
        *(f"`{source}` AS `{name}`" for name, source in columns.items())
    )


def add_default_columns(
    layer: DataFrame, defaults: Mapping[str, tuple[object, str]]
) -> DataFrame:
    """Add constant columns, each given as a value and its SQL type."""
    return layer.withColumns(
        {
            name: F.lit(value).cast(data_type)
            for name, (value, data_type) in defaults.items()
        }
    )


def add_null_columns(layer: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add typed null columns for a later step to populate."""
    return add_default_columns(
        layer, {name: (None, data_type) for name, data_type in types.items()}
    )


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but prevent Spark from re-evaluating an expensive expression in each filter on it."""
    return df.withColumn(name, F.explode(F.array(value)))


def update_where(
    df: DataFrame, assignments: Mapping[str, Column], condition: Column | None = None
) -> DataFrame:
    """Update rows matching ``condition``, or all rows if omitted. Every assignment reads the original values."""
    if condition is None:
        return df.withColumns(dict(assignments))
    return df.withColumns(
        {
            name: F.when(condition, expr).otherwise(F.col(name))
            for name, expr in assignments.items()
        }
    )


def update_from(
    target: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    matched: str | None = None,
    unique: bool = False,
) -> DataFrame:
    """Update ``target`` from the same-named columns of ``lookup``, preserving the row count.

    Unmatched rows keep their values, null keys never match, and a matched null does overwrite. With
    multiple matches, the first in column order (ascending, nulls last) is used; set ``unique`` only if
    the lookup keys are already unique. ``matched`` names an optional column that flags updated rows.
    """
    value_cols = [name for name in lookup.columns if name not in keys]
    updates = (lookup if unique else first_per_key(lookup, keys, value_cols)).select(
        *keys, F.struct(*value_cols).alias("_new")
    )
    has_match = F.col("_new").isNotNull()
    updated = update_where(
        join_lookup(target, updates, keys),
        {name: F.col("_new")[name] for name in value_cols},
        has_match,
    )
    return (updated.withColumn(matched, has_match) if matched else updated).drop("_new")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count: str | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by`` (ascending, nulls last); ``count`` names a group size column.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    sort_key = F.struct(
        *(field for name in order_by for field in (F.isnull(name), F.col(name)))
    )
    first_rows = df.groupBy(*keys).agg(
        F.min_by(values, sort_key).alias("_first"), F.count("*").alias("_rows")
    )
    return first_rows.select(
        *keys, "_first.*", *([F.col("_rows").alias(count)] if count else [])
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys, treating nulls as equal."""
    return df.select(*keys).distinct()


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``count``."""
    return df.groupBy(*keys).count().where("count > 1").select("count", *keys)


def sums_of(columns: Sequence[str]) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_scalars(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row without a join."""
    combined = union_by_name(*dfs)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
