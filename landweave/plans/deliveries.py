"""Validate and import parcel Shapefiles delivered by agencies, and append them to the holdings."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.functions import tiles
from landweave.operators.copies import digest, deduplicate_shapes
from landweave.operators.layers import reproject_layer
from landweave.operators.net_area import sum_acres, unions_by_tile
from landweave.operators.numbering import get_max_id, add_row_numbers
from landweave.operators.proximity import near_join
from landweave.operators.relational import add_null_columns, union_by_name
from landweave.operators.skew import join_lookup
from landweave.schemas import DELIVERED_FIELDS, GEOMETRY, UNIT_KEY
from landweave.sources.files import write_files
from landweave.sources.scratch import materialize, scratch_scope
from landweave.sources.shapefiles import (
    decode_file_sets,
    decode_folder,
    features,
    file_reports,
)
from landweave.sources.store import StoredTable, replace_table

DELIVERY_SRID = geo.WEB_MERCATOR_SRID
RECORD_KEY = ["delivery_id", "record_no"]
# Provenance columns for appended holdings; content_id is a hash of the delivered bytes.
PROVENANCE_TYPES = {"delivery_id": "bigint", "record_no": "int", "content_id": "binary"}
DELIVERIES_PER_FOLDER = 10_000
MAX_FILE_NAME_LENGTH = 80
MIN_COVERAGE_ACRES = 0.001
# In degrees. Holdings are clipped to this margin around a delivered parcel to avoid shuffling large geometries.
SEARCH_MARGIN = 0.01


@dataclass(frozen=True)
class ImportResult:
    """The stored results of an import."""

    features: DataFrame
    rejected: DataFrame


def unpack_deliveries(deliveries: DataFrame, folder: str) -> None:
    """Write each delivery's files as ``<delivery id>_<name>`` into subfolders of a new folder."""
    # Sanitise the sender's file name so it is safe on any file system.
    safe_name = F.regexp_replace("file_name", "[^A-Za-z0-9]", "_").substr(
        1, MAX_FILE_NAME_LENGTH
    )
    stem = F.format_string(
        "%d/%d_%s",
        F.expr(f"delivery_id DIV {DELIVERIES_PER_FOLDER}"),
        "delivery_id",
        safe_name,
    )
    components = F.expr(
        "map('shp', shp, 'shx', shx, 'dbf', dbf, 'prj', binary(prj), 'cpg', binary('UTF-8'))"
    )
    files = deliveries.select(
        stem.alias("stem"), F.explode(components).alias("suffix", "content")
    ).dropna()

    def iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            yield from zip(*batch.to_pydict().values())

    write_files(
        files.selectExpr("concat(stem, '.', suffix) AS name", "content"),
        iter_files,
        folder,
    )


def import_folder(
    spark: SparkSession, folder: str, output_dir: str, srid: int = DELIVERY_SRID
) -> ImportResult:
    """Import a folder of unpacked deliveries, overwriting the features and rejected tables."""
    delivery_id = F.regexp_extract("source_path", "/(-?[0-9]+)_[^/]*$", 1).cast(
        "bigint"
    )
    with scratch_scope():
        records = decode_folder(spark, folder, DELIVERED_FIELDS)
        decoded = records.select(delivery_id.alias("delivery_id"), "*").drop(
            "source_path"
        )
        return ImportResult(
            replace_table(
                extract_features_with_srid(decoded, srid), f"{output_dir}/features"
            ),
            replace_table(
                file_reports(decoded).where("status <> 'ok'").drop("records"),
                f"{output_dir}/rejected",
            ),
        )


def extract_features_with_srid(
    decoded: DataFrame, srid: int = DELIVERY_SRID
) -> DataFrame:
    """Return the delivered parcels with their source ``srid``, without reprojecting them."""
    return features(decoded).select(
        *RECORD_KEY, *DELIVERED_FIELDS.names, F.lit(srid).alias("srid"), GEOMETRY
    )


def decode_deliveries(deliveries: DataFrame, *extra_columns: str) -> DataFrame:
    """Decode deliveries, keeping ``delivery_id`` and ``extra_columns``, which may include ``content_id``."""
    hashed = deliveries.withColumn(
        "content_id", digest(F.concat(digest("shp"), digest("dbf")))
    )
    return decode_file_sets(hashed, ["delivery_id", *extra_columns], DELIVERED_FIELDS)


def build_delivery_reports(deliveries: DataFrame) -> DataFrame:
    """Report each delivery's status, record count and the earliest valid delivery it duplicates (``repeat_of``)."""
    reports = materialize(
        file_reports(
            decode_deliveries(deliveries, "agncy_id", "file_name", "content_id")
        )
    )
    return join_lookup(
        reports, _first_deliveries(reports), ["content_id", "status"]
    ).selectExpr(
        "delivery_id",
        "agncy_id",
        "file_name",
        "status",
        "records",
        "nullif(first_id, delivery_id) AS repeat_of",
    )


def get_invalid_deliveries(deliveries: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the full rows and ``status`` of deliveries that cannot be loaded, for quarantine."""
    return deliveries.join(
        reports.where("status <> 'ok'").select("delivery_id", "status"), "delivery_id"
    )


def _first_deliveries(reports: DataFrame) -> DataFrame:
    return (
        reports.where("status = 'ok'")
        .groupBy("content_id", "status")
        .agg(F.min("delivery_id").alias("first_id"))
    )


def _parcels_in_degrees(decoded: DataFrame) -> DataFrame:
    return reproject_layer(
        features(decoded.where("shape_record IS NOT NULL")),
        DELIVERY_SRID,
        geo.WGS84_SRID,
    )


def init_provenance_columns(holding: DataFrame) -> DataFrame:
    """Add null provenance columns so the holdings can seed a table that deliveries are appended to."""
    return add_null_columns(holding, PROVENANCE_TYPES)


def append_parcels(table: StoredTable, deliveries: DataFrame) -> DataFrame:
    """Append the parcels of valid deliveries with new ids, and return all holdings.

    The load is idempotent: each row's content hash is stored in the same write, so neither a
    duplicate delivery nor a job rerun loads the same content again.
    """
    holdings = table.read()
    with scratch_scope():
        decoded = materialize(decode_deliveries(deliveries, "content_id"))
        loaded = holdings.select("content_id").distinct()
        pending = join_lookup(
            _first_deliveries(file_reports(decoded)),
            loaded,
            ["content_id"],
            "left_anti",
        )
        records = join_lookup(
            decoded,
            pending.selectExpr("first_id AS delivery_id"),
            ["delivery_id"],
            "left_semi",
        )
        parcels = _parcels_in_degrees(records).select(
            *PROVENANCE_TYPES, *UNIT_KEY, GEOMETRY
        )
        table.append(
            add_row_numbers(
                parcels, RECORD_KEY, "holding_id", get_max_id(holdings, "holding_id")
            )
        )
    return table.read()


def compute_holding_coverage(deliveries: DataFrame, holding: DataFrame) -> DataFrame:
    """Compute each delivered parcel's acreage, its acreage already covered, and the number of overlapping holdings."""

    def build_match(delivered: Column, existing: Column) -> Column:
        overlaps = (
            geo.acres(geo.intersection(delivered[GEOMETRY], existing[GEOMETRY]))
            >= MIN_COVERAGE_ACRES
        )
        return F.struct(
            delivered["shape_id"].alias("shape_id"),
            tiles.clip(
                existing[GEOMETRY], tiles.expand_box(delivered["box"], SEARCH_MARGIN)
            ).alias(GEOMETRY),
            F.when(overlaps, existing["copies"]).alias("holdings"),
        )

    parcels = _parcels_in_degrees(decode_deliveries(deliveries)).select(
        *RECORD_KEY, GEOMETRY
    )
    parcels = materialize(parcels.withColumn("shape_id", digest(GEOMETRY)))
    distinct_shapes = deduplicate_shapes(parcels)
    nearby = materialize(
        near_join(distinct_shapes, deduplicate_shapes(holding), 0, build_match).drop(
            "region"
        )
    )
    shapes = union_by_name(
        distinct_shapes.selectExpr("shape_id", GEOMETRY, "true AS is_new"), nearby
    )
    tiled = unions_by_tile(
        shapes,
        ["shape_id"],
        {"parcel": F.col("is_new"), "land": F.isnull("is_new")},
        ["holdings"],
    )
    geometries = {
        "acres": F.col("parcel"),
        "covered_acres": geo.intersection("parcel", "land"),
    }
    totals = sum_acres(tiled, ["shape_id"], geometries, ["holdings"]).fillna(
        {"holdings": 0}
    )
    thresholded = (
        f"if({name} >= {MIN_COVERAGE_ACRES}, {name}, 0) AS {name}"
        for name in ("acres", "covered_acres")
    )
    return join_lookup(parcels, totals, ["shape_id"]).selectExpr(
        *RECORD_KEY, *thresholded, "holdings"
    )
