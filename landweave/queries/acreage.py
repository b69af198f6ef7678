"""Gross and net acreage reports."""

from pyspark.sql import DataFrame, SparkSession

from landweave.plans import acreage, coverage
from landweave.plans.holdings import acres_per_unit, join_unit
from landweave.sources.tables import Tables


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return acreage.aggregate_view_by_unit(
        tables.holding, tables.land_unit, tables.agency
    )


def acres_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcel counts and acreage by managing agency."""
    return acreage.agency_totals(_view(spark, data_dir))


def agency_acres_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven reported agencies' acreage by position in name order, matching legacy history rows."""
    return acreage.agency_acres_array(_view(spark, data_dir))


def agency_acres_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the acreage managed by each of the seven reported agencies into one row."""
    return acreage.agency_acres_pivot(_view(spark, data_dir))


def open_access_agency_acres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the open-access acreage managed by each of the seven reported agencies into one row."""
    return acreage.agency_acres_pivot(
        _view(spark, data_dir), access=acreage.OPEN_ACCESS
    )


def acres_by_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of acreage by access type: open, restricted, closed and unknown."""
    tables = Tables(spark, data_dir)
    return acreage.access_totals(
        join_unit(acres_per_unit(tables.holding), tables.land_unit, "access_typ")
    )


def acres_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of acreage by managing agency level, from federal to private."""
    return acreage.level_totals(_view(spark, data_dir))


def county_access_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up parcels, units, managers and acreage by county and access type, with county and grand totals."""
    tables = Tables(spark, data_dir)
    return acreage.county_access_totals(tables.holding, tables.land_unit)


def owner_manager_acres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acreage for each pair of owning and managing agencies."""
    tables = Tables(spark, data_dir)
    return acreage.owner_manager_totals(tables.holding, tables.land_unit, tables.agency)


def dissolve_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve parcels into one footprint per managing agency."""
    tables = Tables(spark, data_dir)
    return coverage.build_manager_footprints(tables.holding, tables.land_unit)


def manager_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contiguous tract of each managing agency, for footprints too large for a single row."""
    tables = Tables(spark, data_dir)
    return coverage.tracts_by_manager(tables.holding, tables.land_unit)


def net_protected_acres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return protected and open-access acreage by county and overall, counting overlaps once, plus the gross sum."""
    tables = Tables(spark, data_dir)
    return coverage.net_acres_by_county(tables.holding, tables.land_unit)


def grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acreage covered by parcels in each cell of a 0.01-degree grid."""
    return coverage.acres_by_cell(Tables(spark, data_dir).holding)


def acreage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total acreage with the unit layer, attributing differences to orphans, unknown owners and overlaps."""
    tables = Tables(spark, data_dir)
    return coverage.reconcile_acres(tables.holding, tables.land_unit, tables.agency)
