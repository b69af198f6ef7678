"""Spatial relationship queries for parcels and units."""

from pyspark.sql import DataFrame, SparkSession

from landweave.plans import adjacency
from landweave.plans.audits import find_sliver_holes
from landweave.sources.tables import Tables


def holding_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of overlapping parcels, whose shared area is double-counted in acreage totals."""
    return adjacency.find_overlapping_pairs(Tables(spark, data_dir).holding)


def unit_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of adjacent units and report whether they differ in name, manager or access type."""
    tables = Tables(spark, data_dir)
    return adjacency.find_adjacent_units(tables.holding, tables.land_unit)


def contiguous_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all parcels into contiguous blocks of protected land, regardless of unit, owner or name."""
    return adjacency.blocks(Tables(spark, data_dir).holding)


def hops_to_open_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops in the adjacency graph from each parcel to the nearest open-access parcel."""
    tables = Tables(spark, data_dir)
    return adjacency.compute_hops_to_open_access(tables.holding, tables.land_unit)


def unit_sliver_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units whose exact dissolve leaves sliver holes between parcels, so editors can fix them."""
    return find_sliver_holes(Tables(spark, data_dir).holding)


def suggest_orphan_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a unit for each orphan parcel the nightly build drops, based on the nearest parcels with a unit."""
    tables = Tables(spark, data_dir)
    return adjacency.suggest_units_for_orphans(tables.holding, tables.land_unit)
