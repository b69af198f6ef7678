"""Tests for line deduplication against a full recomputation, including after index upserts and deletes."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from landweave.llm import line_dedup
from landweave.llm.cuckoo import CuckooFilter
from landweave.llm.line_dedup import KEYS_PER_SHARD, LineIndex, dedup_lines
from landweave.settings import BROADCAST_ROWS
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    prose,
    table,
    with_clashing_columns,
)

NOTICE = "All rights reserved by the owner"


def brute_force(rows: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    result = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


@pytest.mark.parametrize(
    "large", [False, True], ids=["broadcast", "copied shards and shuffles"]
)
def test_dedup_matches_brute_force(spark, configure, large):
    if large:
        configure(KEYS_PER_SHARD, 2000)
        configure(BROADCAST_ROWS, 0)
    rows = [
        (
            1,
            f"{NOTICE}\nown\n\n{NOTICE}\n{'é' * 19}\n{'é' * 20}\nonly in two documents, this one",
        ),
        (
            2,
            f" \t{NOTICE.upper()}\r\n{'é' * 19}\n{'é' * 20}\n{'É' * 20}\nonly in two documents, this one",
        ),
        (2, "only in two documents, this one"),
        (3, f"{'é' * 19}\n{'é' * 20}\n {NOTICE}"),
        (4, NOTICE),
        (4, NOTICE),
        (None, f"{NOTICE}\nno id"),
        (5, f"{NOTICE}\nkept\n" * 20_000),
        (6, f"{NOTICE}\n{NOTICE}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    deduped_df = dedup_lines(with_clashing_columns(table(spark, rows)))
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]
    assert deduped_df.first()["lines"] == "own lines"
    assert to_multiset(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == brute_force(rows)


def test_index_reflects_upserts_and_deletes(spark, tmp_path, configure, monkeypatch):
    monkeypatch.setattr(line_dedup, "FEWEST_SHARDS", 2)
    configure(KEYS_PER_SHARD, 60)
    rng, corpus = random.Random(1), {}

    def assert_matches_brute_force(index: LineIndex) -> None:
        rows = list(corpus.items())
        assert to_multiset(index.dedup(table(spark, rows))) == brute_force(rows)

    def upsert_documents(doc_ids: range, num_distinct_lines: int) -> LineIndex:
        rows = [
            (
                doc_id,
                "\n".join(
                    prose(rng.randrange(num_distinct_lines), 12) for _ in range(8)
                ),
            )
            for doc_id in doc_ids
        ]
        corpus.update(rows)
        return LineIndex(spark, str(tmp_path)).insert(table(spark, rows))

    upsert_documents(range(10), 12)
    # This batch overflows the cuckoo filters, which were sized for 12 keys. The next one requires more shards.
    assert_matches_brute_force(upsert_documents(range(5, 90), 100))
    index = upsert_documents(range(90, 250), 260)
    delete_keys = [(doc_id,) for doc_id in range(40, 300) if doc_id % 4]
    corpus = {
        doc_id: text for doc_id, text in corpus.items() if (doc_id,) not in delete_keys
    }
    assert_matches_brute_force(
        index.delete(table(spark, delete_keys * 2, "doc_id long"))
    )
    assert_matches_brute_force(index.compact())
    assert index.delete(table(spark, list(corpus.items()))).counts().isEmpty()
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path), min_chars=5)


def test_empty_table_and_empty_index(spark, tmp_path):
    assert dedup_lines(table(spark, [])).isEmpty()
    assert to_multiset(
        LineIndex(spark, str(tmp_path)).dedup(table(spark, [(1, NOTICE)]))
    ) == {(1, NOTICE, 1, 0): 1}


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletes():
    keys = np.random.default_rng(0).integers(2**64, size=60_000, dtype=np.uint64)
    members = keys[:30_000]
    non_members = keys[30_000:]
    cuckoo_filter = CuckooFilter.holding(members[:18_000])
    assert (
        cuckoo_filter.insert(members[18_000:]) and cuckoo_filter.contains(members).all()
    )
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    cuckoo_filter.delete(members[::2])
    assert cuckoo_filter.contains(members[1::2]).all()
    assert (
        cuckoo_filter.contains(np.concatenate([members[::2], non_members])).mean()
        < 0.001
    )
    assert not cuckoo_filter.insert(non_members)


def test_cuckoo_filter_delete_preserves_colliding_key():
    colliding_keys = np.array([7 << 48 | 5, 7 << 48 | 1 << 40 | 5], np.uint64)
    cuckoo_filter = CuckooFilter.holding(colliding_keys)
    cuckoo_filter.delete(colliding_keys[:1])
    assert cuckoo_filter.contains(colliding_keys[1:]).all()
    cuckoo_filter.delete(colliding_keys[1:])
    with pytest.raises(KeyError):
        cuckoo_filter.delete(colliding_keys[1:])
