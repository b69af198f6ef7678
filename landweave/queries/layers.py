"""Build and export the three nightly layers individually."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.operators.layers import add_bounds, restore_exact_acres
from landweave.plans.holdings import holdings_view
from landweave.plans.nightly import NightlyOutputs
from landweave.queries import output_folder
from landweave.schemas import GEOMETRY
from landweave.sources.scratch import scratch_scope
from landweave.sources.shapefiles import (
    export_shapefile,
    import_shapefile,
    import_shapefile_zip,
)
from landweave.sources.store import Publication
from landweave.sources.tables import Tables


def store_units(tables: Tables, out: str | None) -> NightlyOutputs:
    """Overwrite the unit layer in the output folder."""
    outputs = NightlyOutputs(tables.spark, output_folder(tables.spark, out))
    with scratch_scope():
        outputs.store_units(tables.holding, tables)
    return outputs


def refresh_holdings_view(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the holdings layer, which lists every parcel with its access type, manager and acreage."""
    tables = Tables(spark, data_dir)
    target = NightlyOutputs(spark, output_folder(spark, out)).layers["holdings"]
    return target.replace(
        holdings_view(tables.holding, tables.land_unit, tables.agency)
    ).read()


def build_units(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Dissolve parcels into units, write the layer, and return it with unrounded acreage."""
    return restore_exact_acres(
        store_units(Tables(spark, data_dir), out).layers["units"].read()
    )


def build_superunits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Dissolve units by name, manager and access type, closing narrow gaps, and write the super-unit layer."""
    return _store_superunits(Tables(spark, data_dir), out, quick=False).drop(
        "exact_acres", "vertices"
    )


def build_superunits_grown(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write super-units in quick mode (labels ignored, geometries left buffered); return them with unrounded acreage."""
    return restore_exact_acres(
        _store_superunits(Tables(spark, data_dir), out, quick=True)
    )


def _store_superunits(tables: Tables, out: str | None, quick: bool) -> DataFrame:
    outputs = store_units(tables, out)
    with scratch_scope():
        return outputs.store_superunits(tables, quick)


def publish_holdings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the stored holdings layer as Shapefiles in the equal-area projection, and read them back."""
    out = output_folder(spark, out)
    view = refresh_holdings_view(spark, data_dir, out)
    export = Publication(spark, f"{out}/shapefiles/holdings")
    export.replace(lambda folder: export_shapefile(view, folder, "holdings"))
    schema = view.drop(GEOMETRY).schema
    records = import_shapefile(spark, export.folder(), schema, geo.ALBERS_SRID).select(
        *schema.names,
        GEOMETRY,
        F.isnotnull(GEOMETRY).alias("has_shape"),
        geo.area(GEOMETRY).alias("shape_area"),
    )
    return add_bounds(records).drop(GEOMETRY)


def export_units_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the unit layer as ZIP archives of Shapefiles, and read its main attributes back."""
    outputs = store_units(Tables(spark, data_dir), out)
    columns = [
        "unit_id",
        "cff",
        "unit_name",
        "access_typ",
        "mng_ag_id",
        "park_url",
        "county",
    ]
    schema = (
        outputs.layers["units"]
        .read()
        .select(*columns, "agncy_id", "agncy_name", "label_name")
        .schema
    )
    return import_shapefile_zip(
        spark, outputs.publish("units").folder(), schema, geo.ALBERS_SRID
    ).select(
        *schema.names,
        F.isnotnull(GEOMETRY).alias("has_shape"),
        (geo.area(GEOMETRY) / geo.SQUARE_METRES_PER_ACRE).alias("shape_acres"),
        "archive",
    )
