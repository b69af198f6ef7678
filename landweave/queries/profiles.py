"""Table snapshots, approximate statistics and ML models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from landweave.plans import models, profiles
from landweave.queries import output_folder
from landweave.sources.store import Publication
from landweave.sources.tables import Tables


def load_master_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a validated snapshot of the five master tables, and report row and null counts per column."""
    snapshot = profiles.snapshot_tables(
        Tables(spark, data_dir), f"{output_folder(spark, out)}/snapshot"
    )
    return profiles.null_counts(snapshot)


def approx_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the next nightly build's unit, super-unit and agency counts without reading geometry."""
    tables = Tables(spark, data_dir)
    return profiles.estimated_layer_counts(
        tables.holding, tables.land_unit, tables.agency
    )


def approx_holding_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of parcel size and vertex count by managing agency level."""
    tables = Tables(spark, data_dir)
    return profiles.size_percentiles(tables.holding, tables.land_unit, tables.agency)


def predict_unknown_access(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a classifier on units with a known access type, save the model, and score all units."""
    tables = Tables(spark, data_dir)
    examples = models.build_access_examples(tables.land_unit, tables.agency)
    model = models.train_access_model(examples)
    if model is not None:
        publication = Publication(
            spark, f"{output_folder(spark, out)}/access_model"
        ).replace(model.save)
        model = PipelineModel.load(publication.folder())
    return models.predict_access(model, examples)


def cluster_holding_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster parcels into eight shape types, so strips or over-digitised outlines can be reviewed together."""
    return models.cluster_shapes(Tables(spark, data_dir).holding)


def score_suspect_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all edits by how anomalous their changes to parcel area, position and vertices are."""
    tables = Tables(spark, data_dir)
    return models.rank_suspect_edits(
        models.compute_edit_metrics(tables.holding, tables.holding_edit)
    )
