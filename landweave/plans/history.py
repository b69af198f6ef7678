"""The statistics history: a table with two sparse rows of metrics per build."""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.operators.layers import add_metric_size, add_vertex_count
from landweave.operators.relational import combine_scalars, union_by_name, sums_of
from landweave.plans.acreage import (
    REPORTED_AGENCIES,
    access_totals,
    agency_acres_pivot,
    level_totals,
)
from landweave.schemas import METRICS, STATS_HISTORY
from landweave.sources.scratch import materialize
from landweave.sources.store import StoredTable

# The columns of the published history, in order.
REPORT_COLUMNS = [
    "stats_date",
    "total_acres",
    "agency_count",
    "unit_count",
    "unit_verts",
    "cdpr_acres",
    "cdfw_acres",
    "slc_acres",
    "blm_acres",
    "usfws_acres",
    "usfs_acres",
    "nps_acres",
]
SUSPECT_CHANGE_RATIO = "0.1"


def total_acres(repaired_holdings: DataFrame) -> DataFrame:
    """Sum the area of all parcels, including overlaps and orphans, and round to whole acres."""
    return add_metric_size(repaired_holdings).agg(_total_acres(_square_metres()))


def _square_metres() -> Column:
    # Cast to decimal so the sum does not depend on aggregation order.
    return F.sum(F.col("metric_size.area").cast("decimal(22,6)"))


def _total_acres(square_metres: Column) -> Column:
    return (
        F.round(square_metres / geo.SQUARE_METRES_PER_ACRE)
        .cast("bigint")
        .alias("total_acres")
    )


def agency_count(units: DataFrame) -> DataFrame:
    """Count the distinct agencies that own a unit."""
    return units.agg(F.count_distinct("agncy_id").alias("agency_count"))


def layer_counts(view: DataFrame, units: DataFrame, superunits: DataFrame) -> DataFrame:
    """Count the rows in each layer without reading the geometry column."""
    layers = {"holding_count": view, "unit_count": units, "su_nma_count": superunits}
    return combine_scalars(
        *(layer.agg(F.count("*").alias(name)) for name, layer in layers.items())
    )


def vertex_totals(
    view: DataFrame, units: DataFrame, superunits: DataFrame
) -> DataFrame:
    """Count the vertices in each layer, using the precomputed counts of the dissolved layers."""
    layers = {
        "holding_verts": add_vertex_count(view),
        "unit_verts": units,
        "su_nma_verts": superunits,
    }
    return combine_scalars(
        *(layer.agg(F.sum("vertices").alias(name)) for name, layer in layers.items())
    )


def stats_snapshot(
    view: DataFrame,
    units: DataFrame,
    superunits: DataFrame,
    stats_date: datetime.datetime,
    agencies: Mapping[str, str] = REPORTED_AGENCIES,
) -> DataFrame:
    """Return one row of layer totals for a build and, if there are holdings, one of acreage per reported agency."""

    def count_columns(prefix: str, row_count: Column) -> list[Column]:
        return [
            F.zeroifnull(row_count).alias(f"{prefix}_count"),
            F.sum("vertices").alias(f"{prefix}_verts"),
        ]

    # Compute both rows in a single pass over the holdings.
    by_agency = (
        add_metric_size(view)
        .withColumn("vertices", F.col("metric_size.vertices"))
        .groupBy("agncy_name")
    )
    aggregates = [
        F.count("*").alias("holdings"),
        _square_metres().alias("m2"),
        *sums_of(["vertices", "gis_acres"]),
    ]
    agency_totals = materialize(by_agency.agg(*aggregates))
    totals = combine_scalars(
        agency_totals.agg(
            _total_acres(F.sum("m2")), *count_columns("holding", F.sum("holdings"))
        ),
        agency_count(units),
        units.agg(*count_columns("unit", F.count("*"))),
        superunits.agg(*count_columns("su_nma", F.count("*"))),
    )
    return _with_stats_date(
        union_by_name(totals, agency_acres_pivot(agency_totals, agencies)), stats_date
    )


def acreage_breakdown(view: DataFrame, stats_date: datetime.datetime) -> DataFrame:
    """Return a history row of acreage by access class and agency level. Builds leave these columns null."""
    return _with_stats_date(
        combine_scalars(access_totals(view), level_totals(view)), stats_date
    )


def _with_stats_date(df: DataFrame, stats_date: datetime.datetime) -> DataFrame:
    # Pass the wall-clock time as a string to avoid time zone conversion.
    return df.withColumn(
        "stats_date", F.lit(stats_date.isoformat()).cast("timestamp_ntz")
    )


def append_history(
    history: StoredTable, df: DataFrame, tag: str | None = None
) -> DataFrame:
    """Append sparse metric rows at most once per ``tag``, and return the full history."""
    return history.append(df.to(STATS_HISTORY), tag).read()


def report_rows(history: DataFrame) -> DataFrame:
    """Select the published columns, ordered by date with nulls last."""
    return history.select(REPORT_COLUMNS).orderBy(F.asc_nulls_last("stats_date"))


def daily_changes(history: DataFrame) -> DataFrame:
    """Return each metric's latest value per day and its change, flagging changes over 10% as ``suspect``."""
    unpivoted = history.unpivot("stats_date", METRICS, "figure", "value").dropna()
    daily = unpivoted.groupBy(F.to_date("stats_date").alias("day"), "figure").agg(
        F.max(F.struct("stats_date", "value"))["value"].alias("value")
    )
    # Each metric has one row per day here, so window partition size is bounded by the number of days.
    lagged = daily.withColumn(
        "before",
        F.expr("lag(struct(day, value)) OVER (PARTITION BY figure ORDER BY day)"),
    )
    return lagged.selectExpr(
        "day",
        "figure",
        "value",
        "before.day AS previous_day",
        "try_subtract(value, before.value) AS change",
        f"(abs(value * 1.0 - before.value) > abs(before.value * {SUSPECT_CHANGE_RATIO})) IS TRUE AS suspect",
    )
