"""Reads and writes WARC web archives (ISO 28500). The reader resumes after corrupt byte ranges."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landweave.llm.arrays import to_utf8_bytes, slice_batches
from landweave.operators.skew import estimate_task_count
from landweave.session import register_pickle_by_value
from landweave.sources.files import FileView, list_files, write_files
from landweave.sources.scratch import materialize

register_pickle_by_value(__name__)

GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
READ_AHEAD_BYTES = 4 << 20
STEP_BYTES = 8 << 10
MAX_HEADER_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sound": pa.bool_(),
        "type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class Segment:
    """A byte range of an archive: either one record, or unparseable bytes with empty ``headers``."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes = b""

    def is_sound(self) -> bool:
        """Return whether this is a valid record, verifying its block digest if it has one in a supported algorithm."""
        algorithm, _, expected = (
            self.headers.get("warc-block-digest", "").lower().partition(":")
        )
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            return bool(self.headers)
        digest = hashlib.new(algorithm, self.block).digest()
        return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
            digest
        ).decode().lower().rstrip("=")

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP headers if it is a captured HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class Archive:
    """A WARC file, uncompressed or with one gzip member per record. Only a read-ahead buffer is held in memory."""

    def __init__(self, content: FileView | bytes, compressed: bool):
        self._content = content
        self._compressed = compressed
        self._size = len(content)
        self._window_start, self._window = 0, b""

    def segments(self) -> Iterator[Segment]:
        """Yield segments that cover the whole file in order. An empty file yields one zero-length segment."""
        last_end = offset = 0
        while offset < self._size:
            record = (
                self._gzipped_record(offset)
                if self._compressed
                else self._plain_record(offset)
            )
            if record is None:
                offset = self._find(
                    GZIP_MAGIC if self._compressed else WARC_MAGIC,
                    offset + 1,
                    self._size,
                )
                continue
            if last_end < offset:
                yield Segment(last_end, offset - last_end, {})
            yield record
            last_end = offset = offset + record.length
        if last_end < self._size or not self._size:
            yield Segment(last_end, self._size - last_end, {})

    def chunks(self, segment: Segment) -> Iterator[bytes]:
        """Yield the raw bytes of a segment in chunks, without decompressing them."""
        end = segment.offset + segment.length
        for start in range(segment.offset, end, READ_AHEAD_BYTES):
            yield self._read(start, min(READ_AHEAD_BYTES, end - start))

    def _read(self, start: int, length: int) -> bytes:
        if start < self._window_start or min(
            start + length, self._size
        ) > self._window_start + len(self._window):
            self._window_start, self._window = (
                start,
                self._content[start : start + max(length, READ_AHEAD_BYTES)],
            )
        return self._window[
            start - self._window_start : start - self._window_start + length
        ]

    def _find(self, marker: bytes, start: int, stop: int) -> int:
        for offset in range(start, min(stop, self._size), STEP_BYTES):
            if (
                index := self._read(offset, STEP_BYTES + len(marker)).find(marker)
            ) >= 0:
                return offset + index
        return stop

    def _gzipped_record(self, offset: int) -> Segment | None:
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        end = offset
        while not decompressor.eof and end < self._size:
            try:
                chunks.append(decompressor.decompress(self._read(end, STEP_BYTES)))
            except zlib.error:
                return None
            end = min(end + STEP_BYTES, self._size)
        decompressed = b"".join(chunks)
        record = (
            Archive(decompressed, compressed=False)._plain_record(0)
            if decompressor.eof
            else None
        )
        if record is None or record.length != len(decompressed):
            return None
        return Segment(
            offset,
            end - len(decompressor.unused_data) - offset,
            record.headers,
            record.block,
        )

    def _plain_record(self, offset: int) -> Segment | None:
        if self._read(offset, len(WARC_MAGIC)) != WARC_MAGIC:
            return None
        block_start = self._find(BLANK_LINE, offset, offset + MAX_HEADER_BYTES) + len(
            BLANK_LINE
        )
        header_text = re.sub(
            r"\r\n[ \t]+",
            " ",
            self._read(offset, block_start - offset).decode(errors="replace"),
        )
        fields = (line.partition(":") for line in header_text.split("\r\n")[1:-2])
        headers = {name.lower(): value.strip() for name, _, value in fields}
        if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
            return None
        end = block_start + int(headers["content-length"]) + len(BLANK_LINE)
        if end > self._size or not (
            body := self._read(block_start, end - block_start)
        ).endswith(BLANK_LINE):
            return None
        return Segment(offset, end - offset, headers, body[: -len(BLANK_LINE)])


def write_warc(
    pages: DataFrame, path: str, captured_at: datetime, file_bytes: int = 32 << 20
) -> int:
    """Write ``pages`` (page_id, url, html) to a new directory as gzipped resource records and return the file count.

    Each row becomes one record dated ``captured_at`` (UTC). Null HTML is written as empty, a null URL as ``about:blank``.
    """
    records_df = pages.select(
        *(F.col(name).cast("string") for name in ("page_id", "url", "html"))
    )
    return write_files(
        records_df,
        partial(_encode_files, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}", file_bytes),
        path,
    )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``uri`` and relative path (``file``) of each archive under a directory, repartitioned across tasks."""
    files_df = materialize(
        list_files(spark, directory).where(F.col("file").rlike(r"\.warc(\.gz)?$"))
    )
    return files_df.repartition(
        estimate_task_count(spark, files_df.agg(F.sum("length")).first()[0] or 0)
    )


def open_archives(listing: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Archive]]:
    """Yield the relative path and ``Archive`` of each file from ``list_archives``. Runs inside a Spark task."""
    for batch in listing:
        for uri, file in zip(batch["uri"].to_pylist(), batch["file"].to_pylist()):
            yield file, Archive(FileView(uri), compressed=file.endswith(".gz"))


def batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group segment rows into record batches, flushing when their total ``length`` reaches ``BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        if (buffered_bytes := buffered_bytes + row["length"]) >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read one row per record under a directory, plus one with ``sound`` set to false per corrupt byte range."""
    return list_archives(spark, directory).mapInArrow(
        _read_records, from_arrow_schema(RECORD_SCHEMA)
    )


def _read_records(listing: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "file": file,
            "offset": segment.offset,
            "length": segment.length,
            "sound": segment.is_sound(),
            "type": segment.headers.get("warc-type"),
            "record_id": segment.headers.get("warc-record-id"),
            "url": segment.headers.get("warc-target-uri"),
            "payload": segment.payload(),
        }
        for file, archive in open_archives(listing)
        for segment in archive.segments()
    )
    return batch_rows(rows, RECORD_SCHEMA)


def _encode_record(record_key: str, url: str | None, html: bytes, date: str) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(html).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{field}: {value}" for field, value in headers.items())]
    )
    return gzip.compress(
        header_text.encode() + BLANK_LINE + html + BLANK_LINE, compresslevel=5, mtime=0
    )


def _encode_files(
    date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, bytes]]:
    filenames = (
        f"pages-{TaskContext.get().partitionId():06d}-{file_idx:04d}.warc.gz"
        for file_idx in count()
    )
    filename, content = next(filenames), bytearray()
    for batch in slice_batches(batches, "html"):
        for page_id, url, html in zip(
            batch["page_id"].to_pylist(),
            batch["url"].to_pylist(),
            to_utf8_bytes(batch["html"]),
        ):
            content += _encode_record(
                f"{date}/{filename}/{len(content)}/{page_id}", url, html, date
            )
            if len(content) >= file_bytes:
                yield filename, content
                filename, content = next(filenames), bytearray()
    if content:
        yield filename, content
