"""Tests that WARC archives round-trip and that the fixity audit reports only the deliberately corrupted records."""

import gzip
import shutil
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landweave.llm.fixity import MerkleTree, audit_merkle_trees, audit_replicas
from landweave.llm.warc import Archive, read_warc, write_warc
from tests.llm.corpus import to_multiset, prose, table, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (n, f"https://example.org/{n}", f"<p>{prose(n, 2000)}\r\n\r\nWARC/1.1")
    for n in range(120)
]
EDGE_CASE_PAGES = [
    (None, None, None),
    (7, "https://example.org/a b\r\nX: y", ""),
    *[(8, "u:long", prose(1, 200_000))] * 2,
]
DATE = datetime(2025, 1, 1)


def make_warc_record(block: bytes, url: str = "u:plain") -> bytes:
    folded_content_type = "Content-Type: application/http;\r\n msgtype=response"
    header = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: {url}\r\n{folded_content_type}"
    return (
        f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.fixture(scope="module")
def primary(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archives") / "primary copy+1"
    assert (
        write_warc(
            with_clashing_columns(table(spark, PAGES + EDGE_CASE_PAGES, SCHEMA)),
            str(archive_dir),
            DATE,
            100_000,
        )
        > 4
    )
    return archive_dir


@pytest.fixture(scope="module")
def tree(spark, primary) -> MerkleTree:
    return MerkleTree(spark, str(primary.with_name("tree"))).build(str(primary))


def test_pages_round_trip(spark, primary):
    expected_edge_cases = [
        ("about:blank", ""),
        ("https://example.org/a%20b%0D%0AX:%20y", ""),
        *[page[1:] for page in EDGE_CASE_PAGES[2:]],
    ]
    records_df = read_warc(spark, str(primary))
    assert to_multiset(records_df.selectExpr("url", "string(payload)")) == Counter(
        [page[1:] for page in PAGES] + expected_edge_cases
    )
    assert records_df.where("sound").select("record_id").distinct().count() == len(
        PAGES + EDGE_CASE_PAGES
    )
    assert gzip.decompress(min(primary.glob("*.gz")).read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
    )


def test_audit_short_circuits_when_roots_match(
    spark, primary, tree, tmp_path, monkeypatch
):
    replica_tree = MerkleTree(spark, str(tmp_path / "tree")).build(
        str(shutil.copytree(primary, tmp_path / "copy"))
    )
    assert replica_tree.root() == tree.root()
    levels_read, original_nodes = [], MerkleTree.nodes
    monkeypatch.setattr(
        MerkleTree,
        "nodes",
        lambda self, level: levels_read.append(level) or original_nodes(self, level),
    )
    assert audit_merkle_trees({"a": tree, "b": replica_tree}).isEmpty() and set(
        levels_read
    ) == {"root"}


def test_audit_locates_each_type_of_corruption(spark, primary, tree, tmp_path):
    mirror = shutil.copytree(primary, tmp_path / "mirror")
    records_by_file = {}
    for row in read_warc(spark, str(primary)).orderBy("file", "offset").collect():
        records_by_file.setdefault(row.file, []).append(row)
    corrupted, truncated, emptied, altered = [
        records for records in records_by_file.values() if len(records) > 8
    ][:4]
    replacement_record = gzip.compress(make_warc_record(b"other"))

    def rewrite_file(records: list, transform) -> None:
        (mirror / records[0].file).write_bytes(
            transform((mirror / records[0].file).read_bytes())
        )

    rewrite_file(
        corrupted,
        lambda data: data[: corrupted[5].offset + 99]
        + b"rot"
        + data[corrupted[5].offset + 102 :],
    )
    rewrite_file(truncated, lambda data: data[: truncated[-2].offset + 50])
    rewrite_file(emptied, lambda data: b"")
    rewrite_file(altered, lambda data: data[: altered[-1].offset] + replacement_record)
    (mirror / "stray.warc").write_bytes(make_warc_record(b"stray"))
    damaged_records = [
        (corrupted[5], "corrupt"),
        (truncated[-2], "corrupt"),
        (truncated[-1], "missing"),
        (altered[-1], "altered"),
    ]
    damaged_records += [
        (emptied[0], "corrupt"),
        *((record, "missing") for record in emptied[1:]),
    ]
    expected = {
        (record.file, record.offset, record.url, finding, "a")
        for record, finding in damaged_records
    }

    mirror_tree = MerkleTree(spark, str(tmp_path / "tree")).build(str(mirror))
    findings_df = audit_merkle_trees(
        {"a": tree, "b": tree, "mirror": mirror_tree}
    ).drop("length")
    assert set(to_multiset(findings_df)) == {
        ("mirror", *row)
        for row in expected | {("stray.warc", 0, "u:plain", "extra", None)}
    }
    disputed_df = audit_merkle_trees({"a": tree, "mirror": mirror_tree}).where(
        "finding = 'disputed'"
    )
    assert set(to_multiset(disputed_df.select("replica", "offset"))) == {
        (replica, altered[-1].offset) for replica in ("a", "mirror")
    }


def test_empty_archives_have_no_findings(spark, tmp_path):
    assert write_warc(table(spark, [], SCHEMA), str(tmp_path), DATE) == 0
    assert audit_replicas(spark, {"a": str(tmp_path), "b": str(tmp_path)}).isEmpty()


@settings(deadline=None)
@given(
    compressed=st.booleans(),
    at=st.integers(0, 300),
    removed=st.integers(0, 40),
    inserted=st.binary(max_size=20),
)
def test_segments_cover_every_byte_and_resume_after_corruption(
    compressed, at, removed, inserted
):
    records = [
        make_warc_record(b"HTTP/1.1 200 OK\r\n\r\nbody", f"u:{i}") for i in range(5)
    ]
    original = b"".join(map(gzip.compress, records) if compressed else records)
    corrupted = original[:at] + inserted + original[at + removed :]
    archive = Archive(corrupted, compressed)
    segments = list(archive.segments())
    assert (
        b"".join(chunk for segment in segments for chunk in archive.chunks(segment))
        == corrupted
    )
    assert (segments[-1].headers["warc-target-uri"], segments[-1].payload()) == (
        "u:4",
        b"body",
    )


def test_block_digest_mismatch_fails_validation():
    empty_digest_header = (
        b"WARC-Block-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n"
    )
    record = make_warc_record(b"").replace(
        b"WARC-Type", empty_digest_header + b"WARC-Type"
    )
    archive = Archive(record + record.replace(b"3I42", b"AAAA"), compressed=False)
    assert [segment.is_sound() for segment in archive.segments()] == [True, False]
