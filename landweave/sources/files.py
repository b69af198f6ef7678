"""Executor-side file I/O for formats that Spark does not support natively."""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from landweave.session import register_pickle_by_value
from landweave.sources.folders import Folder
from landweave.sources.scratch import materialize, scratch_scope

register_pickle_by_value(__name__)

Encoder = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[str, bytes | Iterable[bytes]]]
]


def write_files(df: DataFrame, encode: Encoder, path: str) -> int:
    """Write the (name, content) pairs that ``encode`` yields for each partition to a new folder.

    Tasks write staging files and return a manifest. Spark keeps the manifest of one attempt per task,
    and only those files are committed, so failed or speculative attempts leave no output. Returns the
    number of files. Chunked content is streamed rather than buffered in memory.
    """
    folder = Folder(df.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    uri = folder.uri()
    staging_dir = folder.new_name("_drafts")

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open(uri)
        attempt_dir = f"{root}/{staging_dir}/{uuid.uuid4().hex}"
        filesystem.create_dir(attempt_dir)
        paths = []
        for name, content in encode(batches):
            with filesystem.open_output_stream(f"{attempt_dir}/{len(paths)}") as stream:
                for chunk in (
                    [content] if isinstance(content, bytes | bytearray) else content
                ):
                    stream.write(chunk)
            paths.append(f"{root}/{name}")
        if paths:
            yield pa.record_batch(
                {
                    "draft": [f"{attempt_dir}/{index}" for index in range(len(paths))],
                    "final": paths,
                }
            )

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _open(uri)
        for batch in batches:
            for staged_path, final_path in zip(*batch.to_pydict().values()):
                if filesystem.get_file_info(final_path).type == fs.FileType.NotFound:
                    filesystem.create_dir(posixpath.dirname(final_path))
                    filesystem.move(staged_path, final_path)
            yield batch

    folder.create()
    with scratch_scope():
        manifest = materialize(df.mapInArrow(stage_files, "draft string, final string"))
        count = manifest.mapInArrow(commit_files, manifest.schema).count()
    folder.discard(staging_dir)
    return count


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``uri``, relative path (``file``) and ``length`` of each non-hidden file under a folder.

    One task lists the folder, then parallel tasks list its subfolders, so no listing is collected on the driver.
    """
    root = Folder(spark, folder)
    if not root.has():
        raise FileNotFoundError(folder)
    schema = "uri string, file string, length long"
    root_entry = spark.range(1, numPartitions=1).selectExpr(
        "'' AS uri", "'' AS file", "bigint(NULL) AS length"
    )
    entries = root_entry.mapInArrow(partial(_expand_folders, root.uri(), False), schema)
    repartitioned = entries.repartition(spark.sparkContext.defaultParallelism, "file")
    return repartitioned.mapInArrow(
        partial(_expand_folders, root.uri(), True), schema
    ).where("length IS NOT NULL")


def _expand_folders(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry, identified by a null length, with its contents."""
    filesystem, root = _open(uri)
    for batch in batches:
        yield batch.drop_null()
        for folder in batch.filter(batch["length"].is_null())["file"].to_pylist():
            entries = filesystem.get_file_info(
                fs.FileSelector(posixpath.join(root, folder), recursive=recursive)
            )
            sizes = {
                posixpath.relpath(entry.path, root): entry.size for entry in entries
            }
            names = [
                name
                for name in sizes
                if "/." not in f"/{name}" and "/_" not in f"/{name}"
            ]
            uris = [f"{uri}/{quote(name)}" for name in names]
            yield pa.record_batch(
                [uris, names, [sizes[name] for name in names]], batch.schema
            )


class FileView:
    """A sliceable view of a file that reads only the requested byte range."""

    def __init__(self, uri: str):
        filesystem, path = _open(uri)
        self._file = filesystem.open_input_file(path)

    def __len__(self) -> int:
        return self._file.size()

    def __getitem__(self, wanted: slice) -> bytes:
        start, stop, _ = wanted.indices(len(self))
        return self._file.read_at(max(0, stop - start), start)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI. The URI formats differ only in the S3 scheme."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
