"""Tests for keyed updates, row numbering and skewed joins."""

from pyspark.sql import functions as F

from landweave.operators.numbering import add_row_numbers
from landweave.operators.relational import combine_scalars, update_from, update_where
from landweave.operators.skew import join_lookup, add_group_totals
from tests.register import frame


def test_update_from_preserves_target_rows(spark):
    target_df = frame(
        spark, [(key, "old") for key in (1, 2, 3, None)], "key int, label string"
    )
    lookup_df = frame(
        spark,
        [(2, None), (3, "b"), (3, None), (3, "a"), (None, "n")],
        "key int, label string",
    )
    assert dict(update_from(target_df, lookup_df, ["key"]).collect()) == {
        1: "old",
        2: None,
        3: "a",
        None: "old",
    }


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = frame(spark, [(1, 2), (4, 3), (None, 5)], "a int, b int")
    swap = {"a": F.col("b"), "b": F.col("a")}
    assert update_where(df, swap, F.expr("a < b")).collect() == [
        (2, 1),
        (4, 3),
        (None, 5),
    ]
    assert update_where(df, swap).collect() == [(2, 1), (3, 4), (5, None)]


def test_combine_scalars_preserves_nulls(spark):
    assert combine_scalars(
        spark.range(3).agg(F.count("*")), spark.range(0).agg(F.sum("id"))
    ).collect() == [(3, None)]


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = add_row_numbers(
        spark.range(5000).repartition(7), [F.desc("id")], "number", after=10
    )
    assert sorted(numbered_df.collect()) == [(n, 5010 - n) for n in range(5000)]


def test_group_totals_match_window_aggregates(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, NULL, id % 1000) AS key")
    totals_df = add_group_totals(
        df, ["key"], "id", first=(F.min, F.col("id")), size=(F.sum, F.lit(1))
    )
    expected_df = df.selectExpr(
        "*", "min(id) OVER (PARTITION BY key)", "count(*) OVER (PARTITION BY key)"
    )
    assert sorted(totals_df.collect()) == sorted(expected_df.collect())


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 64)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.max(F.struct("payload", "count")))
    assert len(aggregated_df.collect()) == 60_001
    assert "skew=true" in aggregated_df._jdf.queryExecution().executedPlan().toString()
