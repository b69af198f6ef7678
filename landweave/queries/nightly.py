"""Run end-to-end nightly builds and report on their published archives and recorded statistics."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.operators.edits import apply_edits
from landweave.operators.relational import union_by_name
from landweave.plans import downloads
from landweave.plans.acreage import (
    get_top_managers_by_unit_count,
    aggregate_view_by_unit,
)
from landweave.plans.history import acreage_breakdown, append_history
from landweave.plans.nightly import STAGES, NightlyOutputs, run_nightly
from landweave.plans.publishing import published_totals
from landweave.queries import output_folder
from landweave.schemas import AGENCY_METRICS, GEOMETRY, LAND_UNIT, TOTAL_METRICS
from landweave.sources.history_csv import read_history_csv
from landweave.sources.scratch import materialize
from landweave.sources.shapefiles import import_shapefile_zip
from landweave.sources.tables import Tables

# Default build timestamps: one before the first edit in the log and one after the last.
FIRST_BUILD_TIME = datetime.datetime(2025, 1, 1, 2)
SECOND_BUILD_TIME = datetime.datetime(2025, 8, 1, 2)


def nightly_build(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    stats_date: datetime.datetime = FIRST_BUILD_TIME,
) -> DataFrame:
    """Build, write and publish the three layers, and record the statistics."""
    outputs = run_nightly(
        Tables(spark, data_dir), output_folder(spark, out), stats_date
    )
    return published_totals(outputs.archives).withColumn(
        "history_rows", _row_count(outputs.published_history())
    )


def nightly_build_restart(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stop a build after the units stage, resume it, then rerun it; report which attempt wrote each layer."""
    tables = Tables(spark, data_dir)
    out = output_folder(spark, out)
    attempt_by_stage = {}
    for attempt, stop_after in enumerate(("units", None, None), start=1):
        attempt_by_stage |= dict.fromkeys(
            _run_and_list_published(
                tables, out, FIRST_BUILD_TIME, stop_after=stop_after
            ),
            attempt,
        )
    outputs = NightlyOutputs(spark, out)
    attempt_map = F.map_from_arrays(
        F.lit(list(STAGES)), F.lit([attempt_by_stage.get(stage, 0) for stage in STAGES])
    )
    return published_totals(outputs.archives).select(
        "layer",
        attempt_map[F.col("layer")].alias("attempt"),
        "features",
        "acres",
        _row_count(outputs.history.read()).alias("history_rows"),
    )


def nightly_rerun_after_edits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build into the same folder before and after applying edits, overwriting layers and appending to the history."""
    tables = Tables(spark, data_dir)
    out = output_folder(spark, out)
    reports = []
    for run, (inputs, date) in enumerate(
        ((tables, FIRST_BUILD_TIME), (_with_edits_applied(tables), SECOND_BUILD_TIME)),
        start=1,
    ):
        outputs = run_nightly(inputs, out, date)
        history_count = _row_count(outputs.published_history()).alias("history_rows")
        totals = published_totals(outputs.archives).withColumn("night", F.lit(run))
        reports.append(
            materialize(
                totals.select("night", "layer", "features", "acres", history_count)
            )
        )
    return union_by_name(*reports)


def rebuild_from_stage(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run a full build, then rebuild with edits applied, first from the super-units stage and then from units."""
    tables = Tables(spark, data_dir)
    out = output_folder(spark, out)
    edited = _with_edits_applied(tables)
    runs = (
        (tables, FIRST_BUILD_TIME, "holdings"),
        (edited, SECOND_BUILD_TIME, "superunits_nma"),
        (edited, SECOND_BUILD_TIME, "units"),
    )
    reports = []
    for run, (inputs, date, stage) in enumerate(runs, start=1):
        is_rebuilt = (
            F.col("layer")
            .isin(_run_and_list_published(inputs, out, date, first_stage=stage))
            .alias("rebuilt")
        )
        totals = published_totals(NightlyOutputs(spark, out).archives)
        reports.append(
            materialize(
                totals.select(
                    F.lit(run).alias("run"), "layer", is_rebuilt, "features", "acres"
                )
            )
        )
    return union_by_name(*reports)


def record_statistics(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    stats_date: datetime.datetime = FIRST_BUILD_TIME,
) -> DataFrame:
    """Build the layers without publishing them, and return the two rows appended to the history."""
    outputs = run_nightly(
        Tables(spark, data_dir), output_folder(spark, out), stats_date, publish=False
    )
    row_kind = "if(holding_count IS NULL, 'agencies', 'totals') AS row_kind"
    return outputs.history.last_appended().selectExpr(
        row_kind, "stats_date", *TOTAL_METRICS, *AGENCY_METRICS
    )


def record_acreage_breakdown(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    stats_date: datetime.datetime = FIRST_BUILD_TIME,
) -> DataFrame:
    """Append acreage by access type and agency level to the history, and return that row. Idempotent per date."""
    tables = Tables(spark, data_dir)
    history = NightlyOutputs(spark, output_folder(spark, out)).history.seed(
        tables.stats_history
    )
    view = materialize(
        aggregate_view_by_unit(tables.holding, tables.land_unit, tables.agency)
    )
    breakdown = acreage_breakdown(view, stats_date)
    append_history(history, breakdown, tag=f"{stats_date.isoformat()} breakdown")
    return breakdown


def publish_downloads(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run a build reporting on the top managers by unit count, publish downloads, and read them via the manifest."""
    tables, out = Tables(spark, data_dir), output_folder(spark, out)
    run_nightly(
        tables,
        out,
        FIRST_BUILD_TIME,
        publish=False,
        agencies=get_top_managers_by_unit_count(tables.land_unit, tables.agency),
    )
    downloads.publish_downloads(spark, out, f"{out}/downloads")
    agency_sum_expr = " + ".join(f"zeroifnull({column})" for column in AGENCY_METRICS)
    reports = []
    for product, files in downloads.read_manifest(spark, f"{out}/downloads").items():
        paths = [f"{out}/downloads/{file}" for file in files]
        if product == downloads.HISTORY_PRODUCT:
            df = read_history_csv(spark, paths)
            acres_column = "reported_acres"
            acres = F.expr(
                f"if(stats_date = TIMESTAMP_NTZ '{FIRST_BUILD_TIME}', {agency_sum_expr}, 0)"
            )
        else:
            df = import_shapefile_zip(spark, paths, LAND_UNIT[:1], geo.ALBERS_SRID)
            acres_column = "acres"
            acres = geo.area(GEOMETRY) / geo.SQUARE_METRES_PER_ACRE
        totals = df.agg(
            F.count("*").alias("records"),
            F.zeroifnull(F.sum(acres)).alias(acres_column),
        )
        reports.append(
            totals.withColumns({"product": F.lit(product), "files": F.lit(len(files))})
        )
    return union_by_name(*reports).select(
        "product", "files", "records", "acres", "reported_acres"
    )


def _run_and_list_published(
    tables: Tables, out: str, stats_date: datetime.datetime, **options: str | None
) -> list[str]:
    """Run a build and return the layers whose archives it replaced."""
    archives = NightlyOutputs(tables.spark, out).archives
    previous_versions = {stage: archives[stage].version() for stage in STAGES}
    run_nightly(tables, out, stats_date, **options)
    return [
        stage
        for stage in STAGES
        if archives[stage].version() != previous_versions[stage]
    ]


def _with_edits_applied(tables: Tables) -> Tables:
    return Tables(
        tables.spark,
        tables.folder,
        holding=materialize(apply_edits(tables.holding, tables.holding_edit)),
    )


def _row_count(df: DataFrame) -> Column:
    return F.lit(df.count()).cast("bigint")
