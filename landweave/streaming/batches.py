"""Base class and helpers for running and replaying micro-batch streaming jobs."""

from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landweave.sources.buckets import BucketedTable
from landweave.sources.scratch import scratch_scope
from landweave.sources.store import StoredTable, Tag
from landweave.sources.tables import Tables

REPLAY_BATCHES = 3


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files arriving in a folder."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to the stored tables in the output folder ``out``."""

    def __init__(self, tables: Tables, out: str):
        self.tables = tables
        self.out = out

    def table(self, name: str) -> StoredTable:
        """Return the named table in the job's output folder."""
        return StoredTable(self.tables.spark, f"{self.out}/{name}")

    def bucketed(self, name: str, *bucket_cols: str) -> BucketedTable:
        """Return the named table, bucketed so each micro-batch can look up a few keys efficiently."""
        return BucketedTable(self.tables.spark, f"{self.out}/{name}", bucket_cols)

    @abstractmethod
    def apply(self, batch: DataFrame, tag: Tag) -> None:
        """Process one micro-batch. Must be idempotent for a given tag."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint and trigger every ``interval``; if unset, process available data and stop."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch, batch_id)

        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.out}/checkpoint"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def replay(
        self, log_df: DataFrame, arrival_col: Column, num_batches: int = REPLAY_BATCHES
    ) -> DataFrame:
        """Replay a stored log in batches ordered by the numeric ``arrival_col``, and return the result.

        The job stops after each batch and resumes from its checkpoint, simulating scheduled runs.
        """
        spark = self.tables.spark
        inbox = f"{self.out}/inbox"
        boundaries = (
            log_df.agg(
                F.percentile_approx(
                    arrival_col, [i / num_batches for i in range(num_batches)]
                )
            ).first()[0]
            or []
        )
        for lower, upper in pairwise([None, *boundaries[1:], None]):
            batch = log_df if lower is None else log_df.where(arrival_col > lower)
            batch = batch if upper is None else batch.where(arrival_col <= upper)
            batch.write.mode("append").parquet(inbox)
            self.start(read_inbox(spark, inbox, log_df.schema)).awaitTermination()
        return self.result()


def deduplicate_batch(
    batch: DataFrame, key: str, sequence_col: str, *stored_tables: StoredTable
) -> DataFrame:
    """Deduplicate a batch by ``key`` and drop keys that already exist in any of the stored tables.

    Checking against the tables avoids unbounded streaming state. Duplicates must have the same value in
    the integer column ``sequence_col``, which lets the scan skip older data using Parquet statistics.
    """
    new_df = batch.dropDuplicates([key])
    for table in filter(StoredTable.exists, stored_tables):
        new_df = new_df.join(
            filter_from_batch_min(batch, table.read(), sequence_col).select(key),
            key,
            "left_anti",
        )
    return new_df


def filter_from_batch_min(batch: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Keep rows of ``df`` where ``column`` is at least the batch minimum. The filter is pushed down to the scan."""
    return df.where(F.col(column) >= batch.agg(F.min(column)).scalar())


def received_at() -> Column:
    """Return the arrival time as epoch microseconds, which support data skipping, unlike TIMESTAMP_NTZ."""
    return F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', received_at)"
    )
