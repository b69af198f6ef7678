"""Publish layers as zipped Shapefiles and compute totals from the published archives."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from landweave.functions import geometry as geo
from landweave.operators.relational import union_by_name
from landweave.plans.acreage import OPEN_ACCESS
from landweave.schemas import GEOMETRY, LAND_UNIT, MEASURES
from landweave.sources.shapefiles import export_shapefile_zip, import_shapefile_zip
from landweave.sources.store import Publication


def publish_archives(
    publication: Publication, layer: DataFrame, name: str, tag: str | None = None
) -> Publication:
    """Overwrite a publication with a layer exported as zipped Shapefiles in the equal-area projection."""
    return publication.replace(
        lambda folder: export_shapefile_zip(layer.drop(*MEASURES), folder, name), tag
    )


def published_totals(publications: Mapping[str, Publication]) -> DataFrame:
    """Read back the published archives and return one row of record counts and acreage per layer."""
    schema = StructType([LAND_UNIT["access_typ"]])
    acres = (geo.area(GEOMETRY) / geo.SQUARE_METRES_PER_ACRE).alias("acres")
    totals = [
        import_shapefile_zip(
            publication.spark, publication.folder(), schema, geo.ALBERS_SRID
        )
        .select("access_typ", acres)
        .selectExpr(
            f"'{name}' AS layer",
            "count(*) AS features",
            "count_if(acres IS NULL) AS null_shapes",
            "coalesce(sum(acres), 0) AS acres",
            f"coalesce(sum(acres) FILTER (WHERE access_typ = '{OPEN_ACCESS}'), 0) AS open_acres",
        )
        for name, publication in publications.items()
    ]
    return union_by_name(*totals)
