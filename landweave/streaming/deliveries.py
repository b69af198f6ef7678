"""Streaming ingestion of Shapefile deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.plans.deliveries import (
    decode_deliveries,
    get_invalid_deliveries,
    extract_features_with_srid,
)
from landweave.sources.scratch import materialize
from landweave.sources.shapefiles import file_reports
from landweave.sources.store import Tag
from landweave.streaming.batches import StreamJob, deduplicate_batch


class DeliveryImport(StreamJob):
    """Appends valid deliveries to 'features' and invalid ones to 'quarantine', and records each in 'ledger'."""

    def apply(self, batch: DataFrame, tag: Tag) -> None:
        new_deliveries = deduplicate_batch(
            batch, "delivery_id", "delivery_id", self.table("ledger")
        )
        decoded_df = materialize(decode_deliveries(new_deliveries, "agncy_id"))
        ledger_entries = decoded_df.groupBy("delivery_id", "agncy_id").agg(
            F.expr("if(bool_or(status = 'ok'), 'loaded', 'rejected') AS status"),
            F.count("record_no").alias("features"),
            F.expr("count(record_no) - count(shape_record) AS null_shapes"),
            F.zeroifnull(
                F.sum(geo.vertices(geo.from_shape_record("shape_record")))
            ).alias("vertices"),
        )
        self.table("features").append(extract_features_with_srid(decoded_df), tag)
        self.table("quarantine").append(
            get_invalid_deliveries(new_deliveries, file_reports(decoded_df)), tag
        )
        self.table("ledger").append(ledger_entries, tag)

    def result(self) -> DataFrame:
        return self.table("ledger").read()
