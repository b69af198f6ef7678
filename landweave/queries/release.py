"""Entry points for the release job and its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.operators.edits import apply_edits
from landweave.operators.layers import repair_layer, restore_exact_acres
from landweave.operators.net_area import net_acres
from landweave.operators.registry import register_keys
from landweave.operators.relational import duplicate_keys
from landweave.operators.skew import join_lookup
from landweave.plans import release
from landweave.plans.publishing import published_totals
from landweave.plans.release import RELEASE_KEY
from landweave.queries import output_folder
from landweave.schemas import GEOMETRY, NATURAL_KEY
from landweave.sources.store import replace_table
from landweave.sources.tables import Tables


def build_release(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run a full release and return its stored super-units with unrounded acres."""
    result = release.run_release(Tables(spark, data_dir), output_folder(spark, out))
    return restore_exact_acres(result.superunits, "gis_acres")


def publish_release(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run a release, publish its units and final super-units as zipped Shapefiles, and read back their totals."""
    tables = Tables(spark, data_dir)
    out = output_folder(spark, out)
    return published_totals(
        release.publish_release(release.run_release(tables, out), tables, out)
    )


def stage_release_units(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the staging table with parcels dissolved by unit only, using placeholders for orphan parcels."""
    tables = Tables(spark, data_dir)
    staged = release.staged_units(tables.holding, tables.land_unit)
    return restore_exact_acres(
        replace_table(staged, f"{output_folder(spark, out)}/staged_units")
    )


def build_release_units(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the release's unit layer, including owners and labels, and return it with unrounded acres."""
    tables = Tables(spark, data_dir)
    layer = release.release_unit_layer(
        tables.holding, tables.land_unit, tables.agency, tables.park_label
    )
    return restore_exact_acres(
        replace_table(layer, f"{output_folder(spark, out)}/units")
    )


def fill_release_slivers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the release's geometries with sliver holes and narrow gaps filled and excess vertices removed."""
    tables = Tables(spark, data_dir)
    filled = release.fill_slivers(
        release.keyed_parcels(tables.holding, tables.land_unit)
    )
    return replace_table(
        filled, f"{output_folder(spark, out)}/filled_superunits"
    ).selectExpr(
        *RELEASE_KEY,
        "united_acres AS exact_acres",
        "closed_acres",
        GEOMETRY,
        "bigint(vertices) vertices",
        "gis_acres",
    )


def top_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release's top ten managing agencies by acreage."""
    tables = Tables(spark, data_dir)
    net_areas = net_acres(
        release.keyed_parcels(tables.holding, tables.land_unit),
        RELEASE_KEY,
        prepare=repair_layer,
    )
    superunits = net_areas.select(
        "manager_id", geo.round_published_acres(F.col("net_acres")).alias("gis_acres")
    )
    return release.rank_managers(
        join_lookup(superunits, release.manager_names(tables.agency), ["manager_id"])
    )


def release_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return natural keys shared by multiple super-units in a release, which result in non-unique ids."""
    tables = Tables(spark, data_dir)
    return duplicate_keys(
        release.release_keys(tables.holding, tables.land_unit), NATURAL_KEY
    )


def register_superunit_keys(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign sequential ids to new natural keys in a stored copy of the registry, and return all its rows."""
    tables = Tables(spark, data_dir)
    registry_table = release.stored_registry(tables, output_folder(spark, out))
    registry = register_keys(
        registry_table, release.release_keys(tables.holding, tables.land_unit)
    )
    max_existing_id = tables.registry.agg(F.max("suid_nma")).scalar()
    return registry.withColumn(
        "is_new", F.coalesce(F.col("suid_nma") > max_existing_id, F.lit(True))
    )


def compare_release_ids(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Register releases before and after the edits, and return the kept, added and dropped keys with their ids."""
    tables = Tables(spark, data_dir)
    registry = release.stored_registry(tables, output_folder(spark, out))
    baseline = release.register_release(registry, tables.holding, tables.land_unit)
    edited = apply_edits(tables.holding.drop(GEOMETRY), tables.holding_edit)
    return release.compare_releases(
        baseline, release.register_release(registry, edited, tables.land_unit)
    )
