"""Test the prefix-filtered join against a brute-force comparison of every window with every passage."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from landweave.llm.decontamination import (
    MAX_BLOOM_CELLS,
    MatchConfig,
    build_contamination_report,
    decontaminate,
    find_overlaps,
)
from landweave.settings import BROADCAST_ROWS
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    prose,
    table,
    with_clashing_columns,
    words,
)

ITEM_SCHEMA = "item_id long, text string"
LONG_ITEM_WORDS = words(1, 30)
ITEMS = [
    (1, " ".join(LONG_ITEM_WORDS)),
    (10, " ".join(LONG_ITEM_WORDS[5:20])),
    (2, "Quick, brown FOX!"),
    (2, "Quick, brown FOX!"),
    (3, "solitary"),
    (4, "la " * 12),
    (5, "one two three four five six seven"),
    (6, ""),
    (7, None),
    (None, "nameless item"),
]
DOCUMENTS = [
    (1, f"{prose(11, 20)} {' '.join(LONG_ITEM_WORDS)} {prose(12, 5)}"),
    (2, ", ".join(LONG_ITEM_WORDS[3:13]).replace("a", "A")),
    (3, " ".join(LONG_ITEM_WORDS[3:12])),
    (4, " ".join(LONG_ITEM_WORDS[:9] + ["other"] + LONG_ITEM_WORDS[10:19])),
    (5, "the quick brown fox, a solitary fox; quick brown"),
    (6, "la " * 25),
    (7, "la " * 9),
    (8, "one two three four five"),
    (9, "six seven"),
    (10, "a nameless item: one two three four five six seven"),
    (11, f"{prose(13, 50_000)} {' '.join(LONG_ITEM_WORDS[20:])}"),
    (907, "solitary"),
    *EDGE_CASE_DOCUMENTS,
]


def split(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_report(doc_id: int | None, text: str | None) -> tuple:
    passages = defaultdict(set)
    doc_tokens = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, split(item_text)) for item_id, item_text in ITEMS if split(item_text)
    ):
        for start in range(max(len(item_tokens) - 9, 1)):
            passages[tuple(item_tokens[start : start + 10])].add(item_id)
    for window_size in set(map(len, passages)):
        for start in range(len(doc_tokens) - window_size + 1):
            if item_ids := passages.get(tuple(doc_tokens[start : start + window_size])):
                matched_positions.update(range(start, start + window_size))
                matched_ids |= item_ids
    return (
        doc_id,
        len(doc_tokens),
        len(matched_positions),
        tuple(sorted(matched_ids - {None})),
    )


@pytest.mark.parametrize(
    "large", [False, True], ids=["broadcast", "full sieve and shuffles"]
)
def test_report_matches_brute_force(spark, configure, large):
    rows = (
        [row for row in DOCUMENTS if len(row[1] or "") < 5000] if large else DOCUMENTS
    )
    if large:
        configure(MAX_BLOOM_CELLS, 1)
        configure(BROADCAST_ROWS, 0)
    report = build_contamination_report(
        with_clashing_columns(table(spark, rows)), table(spark, ITEMS, ITEM_SCHEMA)
    )
    assert to_multiset(report) == Counter(brute_force_report(*row) for row in rows)


def test_partial_containment_matches_brute_force(spark):
    rng = random.Random(3)
    items = [
        (item_id, " ".join(rng.choices("abcde", k=rng.randint(4, 14))))
        for item_id in range(12)
    ]
    documents = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randint(0, 60))))
        for doc_id in range(40)
    ]
    expected = set()
    for doc_id, text in documents:
        doc_shingles = list(zip(split(text), split(text)[1:]))
        for item_id, item_text in items:
            item_shingles = list(zip(split(item_text), split(item_text)[1:]))
            for start in (
                start
                for start, shingle in enumerate(doc_shingles)
                if shingle in item_shingles
            ):
                overlap = len(
                    set(item_shingles)
                    & set(doc_shingles[start : start + len(item_shingles)])
                )
                if overlap >= math.ceil(0.75 * len(set(item_shingles))):
                    expected.add(
                        (doc_id, item_id, start, overlap / len(set(item_shingles)))
                    )
    config = MatchConfig(
        passage_words=None, shingle_words=2, containment=0.75, verbatim=False
    )
    actual = find_overlaps(
        table(spark, documents), table(spark, items, ITEM_SCHEMA), config
    )
    assert len(expected) > 10 and set(to_multiset(actual.drop("end"))) == expected


def test_removes_only_contaminated_rows_and_preserves_columns(spark):
    documents = with_clashing_columns(table(spark, DOCUMENTS))
    clean_df = decontaminate(documents, table(spark, ITEMS, ITEM_SCHEMA))
    assert clean_df.columns == documents.columns
    assert to_multiset(clean_df) == Counter(
        {
            row: n
            for row, n in to_multiset(documents).items()
            if not brute_force_report(*row[:2])[2]
        }
    )


def test_empty_tables(spark):
    assert build_contamination_report(
        table(spark, []), table(spark, ITEMS, ITEM_SCHEMA)
    ).isEmpty()
    assert to_multiset(
        build_contamination_report(
            table(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
        )
    ) == {(1, 2, 0, ()): 1}


def test_rejects_conflicting_options():
    with pytest.raises(ValueError, match="verbatim"):
        MatchConfig(containment=0.8)
