"""Tables bucketed by key hash, so that selective key lookups read only a few files."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landweave.operators.skew import broadcast_if_small, join_lookup
from landweave.sources.store import StoredTable, Tag

NUM_BUCKETS = 16_384
# A longer bucket list slows query planning and prunes few files.
MAX_BUCKETS_FOR_PRUNING = NUM_BUCKETS // 4


def cluster_by_bucket(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_bucket`` column and cluster by it, so that each output file contains few buckets."""
    return (
        rows.withColumn("_bucket", _bucket(keys))
        .hint("rebalance", "_bucket")
        .sortWithinPartitions("_bucket")
    )


def prune_buckets(
    bucketed: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter bucketed rows to the buckets of the lookup keys. Parquet dictionary filtering skips the other files."""
    return bucketed.where(_bucket_predicate(_rows_per_bucket(lookup_df, keys))).drop(
        "_bucket"
    )


class BucketedTable(StoredTable):
    """A stored table bucketed by a subset of its merge keys. See ``cluster_by_bucket``."""

    def __init__(self, spark: SparkSession, location: str, by: Sequence[str]):
        super().__init__(spark, location)
        self.by = by

    def read(self) -> DataFrame:
        return super().read().drop("_bucket")

    def near(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the lookup keys, plus any other rows in the same buckets."""
        return prune_buckets(super().read(), lookup_df, self.by)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return only the current rows matching the lookup keys, which must be fixed-width. See ``read_in_place``."""
        buckets = _rows_per_bucket(lookup_df, self.by)
        keys = broadcast_if_small(lookup_df.select(*self.by), sum(buckets.values()))
        bucket_filter = (
            F.expr(_bucket_predicate(buckets))
            if len(buckets) <= MAX_BUCKETS_FOR_PRUNING
            else F.lit(True)
        )
        return self.read_in_place(
            lambda rows: join_lookup(
                rows.where(bucket_filter), keys, self.by, "left_semi", nulls_match=True
            )
        ).drop("_bucket")

    def replace(self, rows: DataFrame, tag: Tag = None) -> "BucketedTable":
        return super().replace(cluster_by_bucket(rows, self.by), tag)

    def append(self, rows: DataFrame, tag: Tag = None) -> "BucketedTable":
        return super().append(cluster_by_bucket(rows, self.by), tag)

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        delete: str = "false",
        tag: Tag = None,
    ) -> "BucketedTable":
        return super().merge(
            cluster_by_bucket(rows, self.by), ["_bucket", *keys], delete, tag
        )


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_BUCKETS)).cast("int")


def _rows_per_bucket(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    return dict(rows.groupBy(_bucket(keys)).count().collect())


def _bucket_predicate(buckets: Iterable[int]) -> str:
    return f"_bucket IN ({', '.join(map(str, buckets)) or -1})"
