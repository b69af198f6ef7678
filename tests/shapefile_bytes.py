"""Encode and parse Shapefiles according to the format specification, independently of the library under test."""

import datetime
import struct
from collections.abc import Sequence

import numpy as np

from tests import planar

FIELDS = [
    ("UNIT_ID", "N", 10),
    ("CFF", "N", 2),
    ("PARK_NAME", "C", 40),
    ("ACQ_DATE", "D", 8),
]


def build_shapefile(
    records: Sequence[tuple],
    fields: Sequence[tuple] = FIELDS,
    deleted: Sequence[int] = (),
) -> dict:
    """Encode records as shp, shx and dbf bytes. Each is a list of open rings (or None) followed by string values."""
    shp_body = shx_body = b""
    for record_no, (rings, *_) in enumerate(records, start=1):
        content = struct.pack("<i", 0)
        if rings is not None:
            closed_rings = [np.array([*ring, ring[0]], "<f8") for ring in rings]
            part_offsets = np.cumsum([0, *map(len, closed_rings)], dtype="<i4")
            content = struct.pack(
                "<i4d2i",
                5,
                *planar.bounds([closed_rings]),
                len(rings),
                part_offsets[-1]
            )
            content += part_offsets[:-1].tobytes() + np.vstack(closed_rings).tobytes()
        shx_body += struct.pack(">2i", 50 + len(shp_body) // 2, len(content) // 2)
        shp_body += struct.pack(">2i", record_no, len(content) // 2) + content

    def prepend_header(body: bytes) -> bytes:
        return (
            struct.pack(">i20xi", 9994, 50 + len(body) // 2)
            + struct.pack("<2i64x", 1000, 5)
            + body
        )

    sizes = (
        len(records),
        33 + 32 * len(fields),
        1 + sum(width for _, _, width in fields),
    )
    dbf = struct.pack("<B3xIHH20x", 3, *sizes)
    dbf += b"".join(
        struct.pack("<11sc4xB15x", name.encode(), field_type.encode(), width)
        for name, field_type, width in fields
    )
    dbf += b"\r"
    for record_no, (_, *values) in enumerate(records, start=1):
        dbf += b"*" if record_no in deleted else b" "
        dbf += b"".join(
            value.encode().ljust(width) for value, (_, _, width) in zip(values, fields)
        )
    return {
        "shp": prepend_header(shp_body),
        "shx": prepend_header(shx_body),
        "dbf": dbf + b"\x1a",
    }


def status(shp: bytes | None, shx: bytes | None, dbf: bytes | None) -> str:
    if None in (shp, shx, dbf):
        return "missing_file"
    if len(dbf) < 32 or any(
        len(file) < 100 or file[:4] != b"\0\0\x27\x0a" or file[32] != 5
        for file in (shp, shx)
    ):
        return "bad_header"
    record_count, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    if len(dbf) < header_size + record_count * record_size or any(
        len(file) < 2 * int.from_bytes(file[24:28]) for file in (shp, shx)
    ):
        return "truncated"
    if len(shx) != 100 + 8 * record_count:
        return "count_mismatch"
    entries = enumerate(struct.iter_unpack(">2I", shx[100:]), start=1)
    is_index_valid = all(
        shp[2 * offset :][:8] == struct.pack(">2I", record_no, length)
        for record_no, (offset, length) in entries
    )
    return "ok" if is_index_valid else "unreadable"


def parse_dbf_fields(dbf: bytes) -> list[tuple]:
    """Return the name, type, width and decimal count of each DBF field."""
    descriptors = struct.iter_unpack(
        "<11sc4xBB14x", dbf[32 : struct.unpack_from("<H", dbf, 8)[0] - 1]
    )
    return [
        (name.rstrip(b"\0").decode(), field_type.decode(), width, decimals)
        for name, field_type, width, decimals in descriptors
    ]


def records(shp: bytes, shx: bytes, dbf: bytes) -> list[dict]:
    """Parse every record listed in the shx index, returning its ``rings`` and its fields keyed by lowercase name."""
    _, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    parsed_records = []
    for index, (offset, length) in enumerate(struct.iter_unpack(">2i", shx[100:])):
        assert struct.unpack_from(">2i", shp, 2 * offset) == (index + 1, length)
        content = shp[2 * offset + 8 :][: 2 * length]
        row = dbf[header_size + index * record_size :][:record_size]
        record = {"record_no": index + 1, "deleted": row[:1] == b"*", "rings": None}
        if content[0]:
            (part_count,) = struct.unpack_from("<i", content, 36)
            points = np.frombuffer(content, "<f8", offset=44 + 4 * part_count).reshape(
                -1, 2
            )
            record["rings"] = np.split(
                points, np.frombuffer(content, "<i4", part_count, 44)[1:]
            )
        row = row[1:]
        for name, field_type, width, decimals in parse_dbf_fields(dbf):
            text = row[:width].decode().rstrip(" ")
            row = row[width:]
            convert = {
                "C": str,
                "L": str,
                "D": datetime.date.fromisoformat,
                "N": float if decimals else int,
            }[field_type]
            record[name.lower()] = (
                convert(text)
                if text and (field_type == "C" or "*" not in text)
                else None
            )
        parsed_records.append(record)
    return parsed_records


def rings_to_shape(rings: list | None) -> list:
    """Build polygons for area calculations only: clockwise rings become shells, the rest holes in the first shell."""
    shells = [[ring] for ring in rings or () if planar.signed_area(ring) <= 0]
    holes = [ring for ring in rings or () if planar.signed_area(ring) > 0]
    return [shells[0] + holes, *shells[1:]] if shells else []
