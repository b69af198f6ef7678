"""Streaming jobs that replay the stored logs in arrival order, restarting between rounds of input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landweave.queries import output_folder
from landweave.sources.tables import Tables
from landweave.streaming.batches import StreamJob, received_at
from landweave.streaming.deliveries import DeliveryImport
from landweave.streaming.edit_log import DailyEdits, EditValidation
from landweave.streaming.holdings import CurrentHoldings, ManagerAcres
from landweave.streaming.registry import KeyRegistration
from landweave.streaming.unit_shapes import UnitShapes


def _replay_edits(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str, out: str | None
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return job_class(tables, output_folder(spark, out)).replay(
        tables.holding_edit, received_at()
    )


def stream_current_holdings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the holdings table from the edit stream."""
    return _replay_edits(CurrentHoldings, spark, data_dir, out).drop("edited_at")


def stream_manager_acres(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update each manager's parcel count and acreage as parcels are added, reshaped, moved and deleted."""
    return _replay_edits(ManagerAcres, spark, data_dir, out)


def stream_unit_shapes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the dissolved unit geometries without waiting for the nightly build."""
    return _replay_edits(UnitShapes, spark, data_dir, out)


def stream_edit_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate each edit on arrival, quarantining those with an unknown unit or an invalid geometry."""
    validated = _replay_edits(EditValidation, spark, data_dir, out)
    return validated.select("edit_id", "holding_id", "op", "unit_id", "verdict")


def stream_daily_edits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count edits and late arrivals by day, county and edit type."""
    return _replay_edits(DailyEdits, spark, data_dir, out)


def stream_shapefile_import(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Import each Shapefile delivery exactly once as it arrives, and return the import log."""
    tables = Tables(spark, data_dir)
    return DeliveryImport(tables, output_folder(spark, out)).replay(
        tables.shapefile_delivery, received_at()
    )


def stream_register_keys(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign ids to new natural keys as units arrive. Ids are stable across restarts."""
    tables = Tables(spark, data_dir)
    return KeyRegistration(tables, output_folder(spark, out)).replay(
        tables.land_unit, F.col("unit_id")
    )
