"""Read and write polygon Shapefiles. Each task writes its own files and reads its own records."""

import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from tempfile import NamedTemporaryFile, TemporaryDirectory, TemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from landweave.functions import geometry as geo
from landweave.operators.relational import union_by_name
from landweave.operators.skew import join_lookup, estimate_task_count
from landweave.schemas import GEOMETRY
from landweave.session import register_pickle_by_value
from landweave.settings import SHAPEFILE_BYTES
from landweave.sources import shapefile_format
from landweave.sources.files import FileView, list_files, write_files
from landweave.sources.scratch import materialize
from landweave.sources.shapefile_format import (
    CHUNK_BYTES,
    MAX_FILE_BYTES,
    MAX_NAME_BYTES,
    MAX_TEXT_BYTES,
    STATUSES,
    Field,
    chunks_of,
    decode,
    encode,
)

register_pickle_by_value(__name__)
register_pickle_by_value(shapefile_format.__name__)

COMPONENT_EXTENSIONS = ("shp", "shx", "dbf")
ROWS_PER_BATCH = 10_000
# A file's report row populates the first two columns; its record rows populate the rest.
DECODED_SCHEMA = (
    StructType()
    .add("status", "string")
    .add("records", "integer")
    .add("record_no", "integer")
    .add("shape_record", "binary")
)

# The .prj WKT for each supported coordinate system.
_DEGREE = 'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]'
_WGS84 = f'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],{_DEGREE}]'
_NAD83 = (
    'GEOGCS["GCS_North_American_1983",'
    f'DATUM["D_North_American_1983",SPHEROID["GRS_1980",6378137.0,298.257222101]],{_DEGREE}]'
)
PROJECTION_TEXT = {
    geo.WGS84_SRID: _WGS84,
    geo.NAD83_SRID: _NAD83,
    geo.ALBERS_SRID: (
        f'PROJCS["NAD_1983_California_Teale_Albers",{_NAD83},PROJECTION["Albers"],'
        'PARAMETER["False_Easting",0.0],PARAMETER["False_Northing",-4000000.0],'
        'PARAMETER["Central_Meridian",-120.0],PARAMETER["Standard_Parallel_1",34.0],'
        'PARAMETER["Standard_Parallel_2",40.5],PARAMETER["Latitude_Of_Origin",0.0],UNIT["Meter",1.0]]'
    ),
    geo.WEB_MERCATOR_SRID: (
        f'PROJCS["WGS_1984_Web_Mercator_Auxiliary_Sphere",{_WGS84},PROJECTION["Mercator_Auxiliary_Sphere"],'
        'PARAMETER["False_Easting",0.0],PARAMETER["False_Northing",0.0],PARAMETER["Central_Meridian",0.0],'
        'PARAMETER["Standard_Parallel_1",0.0],PARAMETER["Auxiliary_Sphere_Type",0.0],UNIT["Meter",1.0]]'
    ),
}


def export_shapefile(
    layer: DataFrame,
    folder: str,
    name: str,
    source_srid: int = geo.WGS84_SRID,
    target_srid: int = geo.ALBERS_SRID,
    zipped: bool = False,
) -> None:
    """Write a layer to a new folder as UTF-8 Shapefiles named ``<name>_<task>_<part>``, without a shuffle.

    Text is truncated to the 254-byte field limit, and empty geometries become null shapes. With
    ``zipped``, each Shapefile is written as a flat ZIP archive. An empty layer produces one empty Shapefile.
    """
    attributes = [
        _to_dbf_field(column) for column in layer.schema if column.name != GEOMETRY
    ]
    fields = [field for field, _ in attributes]
    if len({field.name.lower() for field in fields}) < len(fields):
        raise ValueError(
            f"Column names must differ in their first {MAX_NAME_BYTES} characters"
        )
    shape = geo.as_shape_record(geo.transform(GEOMETRY, source_srid, target_srid))
    dbf_columns = [text.cast("binary").alias(field.name) for field, text in attributes]
    records = layer.select(shape.alias(GEOMETRY), *dbf_columns)
    sidecars = {"prj": [PROJECTION_TEXT[target_srid].encode()], "cpg": [b"UTF-8"]}
    limit = min(SHAPEFILE_BYTES.of(layer.sparkSession), MAX_FILE_BYTES // 2)

    def encode_files(
        stem: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[str, Iterable[bytes]]]:
        with TemporaryFile() as spool:
            contents = encode(batches, fields, spool) | sidecars
            parts = {
                f"{stem}.{suffix}": content for suffix, content in contents.items()
            }
            yield from [(f"{stem}.zip", _zip(parts))] if zipped else parts.items()

    def encode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Iterable[bytes]]]:
        for part, group in groupby(_split_into_files(batches, limit), itemgetter(0)):
            yield from encode_files(
                f"{name}_{TaskContext.get().partitionId():05d}_{part:03d}",
                map(itemgetter(1), group),
            )

    if not write_files(records, encode_partition, folder):
        write_files(
            layer.sparkSession.range(1, numPartitions=1),
            lambda _: encode_files(name, []),
            folder,
        )


def export_shapefile_zip(
    layer: DataFrame, folder: str, name: str, target_srid: int = geo.ALBERS_SRID
) -> None:
    """Export a WGS84 layer to a new folder as ZIP archives containing one Shapefile each."""
    export_shapefile(layer, folder, name, target_srid=target_srid, zipped=True)


def _to_dbf_field(column: StructField) -> tuple[Field, Column]:
    """Return a column's dBase field definition and an expression that formats its values as text."""
    name = column.name[:MAX_NAME_BYTES]
    data_type = column.dataType
    value = F.col(column.name)
    if isinstance(data_type, DateType):
        return Field(name, "D", 8), F.date_format(value, "yyyyMMdd")
    if isinstance(data_type, BooleanType):
        return Field(name, "L"), F.when(value, "T").when(~value, "F")
    if isinstance(data_type, DecimalType):
        return Field(name, "N", data_type.precision + 2, data_type.scale), value.cast(
            "string"
        )
    if isinstance(data_type, IntegralType):
        return Field(
            name, "N", 18 if isinstance(data_type, LongType) else 9
        ), value.cast("string")
    if isinstance(data_type, FractionalType):
        return Field(name, "N", 24, 15), value.cast("string")
    if isinstance(data_type, StringType | TimestampType | TimestampNTZType):
        return Field(name, "C"), value.cast("string")
    raise ValueError(
        f"A Shapefile cannot hold column {column.name} of type {data_type.simpleString()}"
    )


def _split_into_files(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition into numbered files of about ``limit`` bytes, assuming maximum width for every field."""
    part, size = 0, 0
    for batch in filter(len, batches):
        shape_bytes = (
            pc.binary_length(batch[0]).fill_null(0).to_numpy().astype(np.int64)
        )
        end_offsets = size + np.cumsum(shape_bytes + MAX_TEXT_BYTES * batch.num_columns)
        while len(end_offsets) and end_offsets[-1] >= limit:
            n_rows = int(np.searchsorted(end_offsets, limit)) + 1
            yield part, batch.slice(0, n_rows)
            part = part + 1
            batch = batch.slice(n_rows)
            end_offsets = end_offsets[n_rows:] - end_offsets[n_rows - 1]
        size = end_offsets[-1] if len(end_offsets) else 0
        if size:
            yield part, batch


def _zip(parts: dict[str, Iterable[bytes]]) -> Iterator[bytes]:
    with TemporaryFile() as archive_file:
        with zipfile.ZipFile(
            archive_file, "w", zipfile.ZIP_DEFLATED, compresslevel=1
        ) as archive:
            for name, content in parts.items():
                with NamedTemporaryFile() as member:
                    member.writelines(content)
                    member.flush()
                    archive.write(member.name, name)
        yield from chunks_of(archive_file)


def decode_folder(spark: SparkSession, folder: str, fields: StructType) -> DataFrame:
    """Decode the Shapefiles under a folder as in ``decode_file_sets``; ``source_path`` omits the file extension.

    Only paths and sizes are shuffled. Tasks read the file contents directly, and large Shapefiles are
    split across tasks by record range.
    """
    files = list_files(spark, folder).where(r"uri RLIKE '(?i)\\.(shp|shx|dbf|cpg)$'")
    files = files.selectExpr(
        "*",
        "left(uri, length(uri) - 4) AS source_path",
        "lower(right(uri, 3)) AS suffix",
    )
    uri_columns = [
        F.expr(f"max(if(suffix = '{ext}', uri, NULL)) AS {ext}")
        for ext in COMPONENT_EXTENSIONS
    ]
    file_sets = materialize(
        files.groupBy("source_path").agg(*uri_columns, F.sum("length").alias("length"))
    )
    split_counts = file_sets.withColumn(
        "shares", F.expr(f"length DIV {SHAPEFILE_BYTES.of(spark)} + 1")
    )
    splits = split_counts.selectExpr(
        "source_path",
        "explode(sequence(0, shares - 1)) AS share",
        "shares",
        *COMPONENT_EXTENSIONS,
    )
    num_tasks = estimate_task_count(
        spark, file_sets.agg(F.sum("length")).first()[0] or 0
    )
    splits = splits.repartition(num_tasks, "source_path", "share")
    decoded = materialize(_decode(splits, ["source_path"], fields, _read_range))

    severity_rank = F.array_position(F.lit(STATUSES), F.col("status"))
    worst_report = F.min_by(F.struct("status", "records"), severity_rank).alias("worst")
    reports = (
        file_reports(decoded)
        .groupBy("source_path")
        .agg(worst_report)
        .select("source_path", "worst.*")
    )
    invalid = reports.where("status <> 'ok'")
    return union_by_name(
        reports,
        join_lookup(
            decoded.where("status IS NULL"), invalid, ["source_path"], "left_anti"
        ),
    )


def _read_range(fields: pa.Schema, *values: pa.Scalar) -> Iterator[tuple]:
    split_index, num_splits, *uris = (value.as_py() for value in values)
    return _decode_in_chunks(
        [None if uri is None else FileView(uri) for uri in uris],
        fields,
        split_index,
        num_splits,
    )


def decode_file_sets(
    file_sets: DataFrame, passthrough_cols: Sequence[str], fields: StructType
) -> DataFrame:
    """Validate and decode rows of ``shp``, ``shx`` and ``dbf`` bytes; see ``file_reports`` and ``features``.

    ``passthrough_cols`` are copied to the output. ``fields`` are matched by name, regardless of position or
    width in each file, and are null if missing. Invalid files are reported without failing the job.
    """
    return _decode(
        file_sets.select(*passthrough_cols, *COMPONENT_EXTENSIONS),
        passthrough_cols,
        fields,
        _read_whole,
    )


def _read_whole(fields: pa.Schema, *parts: pa.Scalar) -> Iterator[tuple]:
    yield decode(*(part.as_py() for part in parts), fields)


def file_reports(decoded: DataFrame) -> DataFrame:
    """Return one row per Shapefile with its ``status`` and ``records`` count, including deleted records."""
    return decoded.where("status IS NOT NULL").select(
        *_passthrough_columns(decoded), "status", "records"
    )


def features(decoded: DataFrame) -> DataFrame:
    """Return one row per non-deleted record, with its ``record_no``, fields and MultiPolygon."""
    shape = geo.from_shape_record("shape_record").alias(GEOMETRY)
    return decoded.where("status IS NULL").select(
        *_passthrough_columns(decoded), "record_no", "fields.*", shape
    )


def _passthrough_columns(decoded: DataFrame) -> list[str]:
    return [
        name
        for name in decoded.columns
        if name not in (*DECODED_SCHEMA.names, "fields")
    ]


def import_shapefile(
    spark: SparkSession, folder: str, fields: StructType, srid: int
) -> DataFrame:
    """Read features from the Shapefiles under a folder, tagging them with ``srid`` without reprojecting.

    Raises ``ValueError`` on an invalid file; use ``decode_folder`` to load valid files and report the rest.
    """
    decoded = decode_folder(spark, folder, fields)
    if invalid := file_reports(decoded).where("status <> 'ok'").first():
        raise ValueError(f"Cannot import {invalid.source_path}: {invalid.status}")
    return features(decoded).withColumn("srid", F.lit(srid))


def import_shapefile_zip(
    spark: SparkSession, paths: str | list[str], fields: StructType, srid: int
) -> DataFrame:
    """Read a folder or list of ZIP archives as in ``import_shapefile``; ``archive`` is each feature's source file."""
    files = spark.read.load(
        paths, "binaryFile", pathGlobFilter="*.{zip,ZIP}", recursiveFileLookup=True
    )
    archives = files.selectExpr("_metadata.file_name AS archive", "content")
    return features(_decode(archives, ["archive"], fields, _unzip)).withColumn(
        "srid", F.lit(srid)
    )


def _unzip(fields: pa.Schema, content: pa.BinaryScalar) -> Iterator[tuple]:
    with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
        members = {name.lower(): name for name in archive.namelist()}
        for stem in sorted(name[:-3] for name in members if name.endswith(".shp")):
            with TemporaryDirectory() as temp_dir:
                names = (members.get(stem + ext) for ext in COMPONENT_EXTENSIONS)
                files = [
                    None if name is None else FileView(archive.extract(name, temp_dir))
                    for name in names
                ]
                for status, count, columns in _decode_in_chunks(files, fields):
                    if status != "ok":
                        raise ValueError(
                            f"Cannot import the archived {stem}shp: {status}"
                        )
                    yield status, count, columns


def _decode_in_chunks(
    files: Sequence[FileView | None],
    fields: pa.Schema,
    split_index: int = 0,
    num_splits: int = 1,
) -> Iterator[tuple]:
    """Decode one split of a Shapefile in chunks of records."""
    num_chunks = (
        sum(len(file) for file in files if file is not None)
        // (num_splits * CHUNK_BYTES)
        + 1
    )
    for chunk_index in range(split_index * num_chunks, (split_index + 1) * num_chunks):
        yield decode(*files, fields, chunk_index, num_splits * num_chunks)


def _decode(
    df: DataFrame, passthrough_cols: Sequence[str], fields: StructType, reader: Callable
) -> DataFrame:
    """Decode each row's non-passthrough values with ``reader``, emitting a report row followed by one row per record."""
    if not fields.names:
        raise ValueError(
            "Name at least one field to read; one that a file lacks is simply null"
        )
    passthrough_fields = [df.schema[name] for name in passthrough_cols]
    schema = StructType(
        [*passthrough_fields, *DECODED_SCHEMA, StructField("fields", fields)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    arrow_fields = to_arrow_schema(fields.toNullable())

    def build_batch(
        columns: dict, passthrough_values: dict, n_rows: int
    ) -> pa.RecordBatch:
        columns = columns | {
            name: pa.repeat(value, n_rows) for name, value in passthrough_values.items()
        }
        return pa.record_batch(
            [columns.get(f.name, pa.nulls(n_rows, f.type)) for f in arrow_schema],
            arrow_schema,
        )

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                passthrough_values = {
                    name: batch[name][index] for name in passthrough_cols
                }
                values = (
                    column[index] for column in batch.columns[len(passthrough_cols) :]
                )
                for status, count, columns in reader(arrow_fields, *values):
                    yield build_batch(
                        {"status": [status], "records": [count]}, passthrough_values, 1
                    )
                    yield build_batch(
                        columns, passthrough_values, len(columns.get("record_no", ()))
                    )

    return df.mapInArrow(lambda batches: _rebatch(decode_files(batches)), schema)


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small record batches and split large ones."""
    pending, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        pending.append(batch)
        n_rows = n_rows + batch.num_rows
        n_bytes = n_bytes + batch.get_total_buffer_size()
        if n_rows >= ROWS_PER_BATCH or n_bytes >= CHUNK_BYTES:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches(
                ROWS_PER_BATCH
            )
            pending, n_rows, n_bytes = [], 0, 0
    if n_rows:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
