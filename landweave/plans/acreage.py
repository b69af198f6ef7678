"""Gross acreage reports that sum parcels without dissolving them, so overlapping parcels each count in full.

Functions that take a ``view`` accept the holdings view, or any roll-up of it with the same columns.
"""

from collections.abc import Iterable, Mapping
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.operators.relational import combine_scalars
from landweave.operators.skew import join_lookup
from landweave.plans.holdings import acres_per_unit, join_unit, with_access_and_agency

OPEN_ACCESS = "Open Access"

# History column -> the exact access class, agency level or agency name that it reports.
ACCESS_CLASSES = {
    "open_access": OPEN_ACCESS,
    "restricted_access": "Restricted Access",
    "closed_access": "Closed Access",
}
AGENCY_LEVELS = {
    "federal_acres": "Federal",
    "state_acres": "State",
    "county_acres": "County",
    "city_acres": "City",
    "specialdistrict_acres": "Special District",
    "nonprofit_acres": "Nonprofit",
    "private_acres": "Private",
}
REPORTED_AGENCIES = {
    "usfs_acres": "Union Timberland Service",
    "blm_acres": "Union Rangeland Bureau",
    "nps_acres": "Union Wilderness Service",
    "cdpr_acres": "Calvera Parks Department",
    "cdfw_acres": "Calvera Fisheries Department",
    "slc_acres": "Calvera Tidelands Commission",
    "usfws_acres": "Union Refuge Service",
}


def aggregate_view_by_unit(
    holding: DataFrame, unit: DataFrame, agency: DataFrame
) -> DataFrame:
    """Aggregate the holdings view to one row per unit id, with a ``holdings`` count."""
    return with_access_and_agency(acres_per_unit(holding), unit, agency)


def get_top_managers_by_unit_count(
    unit: DataFrame, agency: DataFrame
) -> dict[str, str]:
    """Map history columns to the agency names managing the most units, as reported agencies for any register."""
    counts_by_id = (
        unit.groupBy(F.col("mng_ag_id").alias("agncy_id"))
        .count()
        .join(agency, "agncy_id")
    )
    counts_by_name = (
        counts_by_id.where("agncy_name IS NOT NULL")
        .groupBy("agncy_name")
        .agg(F.sum("count").alias("units"))
    )
    top_managers = (
        counts_by_name.orderBy(F.desc("units"), "agncy_name")
        .limit(len(REPORTED_AGENCIES))
        .collect()
    )
    return dict(
        zip_longest(REPORTED_AGENCIES, (row.agncy_name for row in top_managers))
    )


def rounded_acres_sum(acres: Column | str) -> Column:
    """Sum decimal acres and round half up to an integer; the result is null if there are no values."""
    return F.round(F.sum(acres)).cast("bigint")


def filter_agencies(view: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the rows whose agency name exactly matches one of ``names``."""
    return view.where(F.col("agncy_name").isin(*names))


def filter_access(view: DataFrame, access: str = OPEN_ACCESS) -> DataFrame:
    """Return the rows whose access class exactly matches ``access``."""
    return view.where(F.col("access_typ") == access)


def agency_totals(view: DataFrame) -> DataFrame:
    """Aggregate holdings and acres by agency id; holdings without a known agency form one null row."""
    holding_count = F.sum("holdings") if "holdings" in view.columns else F.count("*")
    per_agency = view.groupBy("agncy_id", "agncy_name")
    return per_agency.agg(
        holding_count.alias("holdings"), rounded_acres_sum("gis_acres").alias("acres")
    )


def agency_acres_array(
    view: DataFrame, agencies: Mapping[str, str] = REPORTED_AGENCIES
) -> DataFrame:
    """Return one row per ``position`` of the reported agencies in name order, matching legacy history rows.

    A missing agency, or a name with two ids, shifts later positions; ``agency_acres_pivot`` avoids this.
    """
    totals = agency_totals(filter_agencies(view, agencies.values())).orderBy(
        "agncy_name", "agncy_id"
    )
    entries = F.sort_array(F.collect_list(F.struct("agncy_name", "agncy_id", "acres")))
    collected = totals.limit(len(agencies)).agg(entries.alias("entries"))
    positions = collected.selectExpr(
        f"explode(sequence(1, {len(agencies)})) AS position", "entries"
    )
    return positions.selectExpr(
        "position", "try_element_at(entries, position) AS entry"
    ).select("position", "entry.*")


def agency_acres_pivot(
    view: DataFrame,
    agencies: Mapping[str, str] = REPORTED_AGENCIES,
    access: str | None = None,
) -> DataFrame:
    """Pivot acres by reported agency into one row, optionally for one access class; an empty view yields no rows."""
    reported = filter_agencies(
        view if access is None else filter_access(view, access), agencies.values()
    )
    totals = reported.agg(*_acres_by_value("agncy_name", agencies))
    return (
        combine_scalars(totals, view.agg(F.count("*").alias("rows")))
        .where("rows > 0")
        .drop("rows")
    )


def access_totals(
    view: DataFrame, classes: Mapping[str, str] = ACCESS_CLASSES
) -> DataFrame:
    """Pivot acres by access class into one row; all other values count as ``unknown_access``."""
    unknown_acres = F.when(F.col("access_typ").isin(*classes.values()), None).otherwise(
        F.col("gis_acres")
    )
    return view.agg(
        *_acres_by_value("access_typ", classes),
        rounded_acres_sum(unknown_acres).alias("unknown_access"),
    )


def level_totals(
    view: DataFrame, levels: Mapping[str, str] = AGENCY_LEVELS
) -> DataFrame:
    """Pivot acres by agency level into one row; unlisted levels are excluded."""
    return view.agg(*_acres_by_value("agncy_lev", levels))


def _acres_by_value(column: str, values: Mapping[str, str]) -> list[Column]:
    acres = F.col("gis_acres")
    return [
        rounded_acres_sum(F.when(F.col(column) == value, acres)).alias(name)
        for name, value in values.items()
    ]


def county_access_totals(holding: DataFrame, unit: DataFrame) -> DataFrame:
    """Roll up holdings, units, managers and acres by county and access class, by county, and overall."""
    units = join_unit(
        acres_per_unit(holding),
        unit,
        "county",
        "access_typ",
        "mng_ag_id",
        "true AS known",
    )
    totals = units.rollup("county", "access_typ").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'detail' WHEN 1 THEN 'county' ELSE 'total' END AS grain"
        ),
        F.sum("holdings").alias("holdings"),
        F.count("known").alias("units"),
        F.count_distinct("mng_ag_id").alias("managers"),
        F.sum("acres").alias("acres"),
    )
    return totals.select(
        "grain", "county", "access_typ", "holdings", "units", "managers", "acres"
    )


def owner_manager_totals(
    holding: DataFrame, unit: DataFrame, agency: DataFrame
) -> DataFrame:
    """Aggregate units and acres by owner and manager, with each pair's share of the owner's acreage."""
    units = join_unit(
        acres_per_unit(holding),
        unit,
        "agncy_id AS owner_id",
        "mng_ag_id AS manager_id",
        how="inner",
    )
    pairs = units.groupBy("owner_id", "manager_id").agg(
        F.count("*").alias("units"), F.sum("acres").alias("acres")
    )
    # An owner has one row per manager here, so each window partition is bounded by the number of agencies.
    pairs = pairs.withColumn(
        "owner_share",
        F.expr("try_divide(acres, sum(acres) OVER (PARTITION BY owner_id))"),
    )
    for role in ("owner", "manager"):
        names = agency.selectExpr(
            f"agncy_id AS {role}_id", f"agncy_name AS {role}_name"
        )
        pairs = join_lookup(pairs, names, [f"{role}_id"])
    return pairs.select(
        "owner_id",
        "manager_id",
        "owner_name",
        "manager_name",
        "units",
        "acres",
        "owner_share",
    )
