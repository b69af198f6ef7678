"""Tests for fuzzy name matching and registry keys against brute-force pairwise comparisons."""

import random
from itertools import product

import pytest

from landweave.operators.registry import register_keys, unregistered_keys
from landweave.operators.similar_names import find_similar_names
from landweave.queries.keys import renamed_park_candidates
from landweave.schemas import NATURAL_KEY, REGISTRY
from landweave.settings import BLOCK_NAMES
from landweave.sources.store import StoredTable
from tests.register import assert_rows, frame, group_rows

KEY_SCHEMA = "park_name string, manager_id long, access_typ string"


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def test_finds_all_similar_pairs_in_oversized_blocks(spark, configure):
    configure(BLOCK_NAMES, 4)
    rng = random.Random(8)

    def generate_names() -> set[str]:
        words = ("".join(rng.choices("abé🌲 ", k=rng.randrange(7))) for _ in range(150))
        return {rng.choice(["{}", "{} Park", "Old {}"]).format(word) for word in words}

    left, right = generate_names(), generate_names()
    expected = [
        {"name": a, "other": b, "distance": d}
        for a in left
        for b in right
        if (d := levenshtein(a, b)) <= 2
    ]
    null_rows = [(1, None), (None, "a")]
    input_dfs = (
        frame(spark, [*null_rows, *product([1], names)], "block_no int, name string")
        for names in (left, right)
    )
    assert_rows(
        find_similar_names(*input_dfs, ["block_no"], 2), expected, "name", "other"
    )


def test_renamed_park_candidates(spark, data_dir, register):
    units = group_rows(
        register.tables["land_unit"], "sub_name", "mng_ag_id", "access_typ"
    )
    entries = group_rows(register.tables["registry"], *NATURAL_KEY)
    unused_keys = (key for key in entries.keys() - units.keys() if None not in key)
    unused = [(key, row["suid_nma"]) for key in unused_keys for row in entries[key]]
    expected = []
    for key in (key for key in units.keys() - entries.keys() if None not in key):
        candidates = sorted(
            (levenshtein(key[0], old[0]), suid, old[0])
            for old, suid in unused
            if old[1:] == key[1:]
        )
        if matches := [candidate for candidate in candidates if candidate[0] <= 2]:
            columns = [*NATURAL_KEY, "distance", "suid_nma", "old_name", "candidates"]
            expected.append(dict(zip(columns, [*key, *matches[0], len(matches)])))
    assert expected
    assert_rows(renamed_park_candidates(spark, data_dir), expected, *NATURAL_KEY)


@pytest.mark.parametrize(
    "entries",
    [
        [],
        [(None, None, None)],
        [("A", 1, "x"), ("B", None, "x")],
        [(None, 2, None), ("", 1, None), ("A", 1, "y"), ("A", 1, "y")],
    ],
)
def test_unregistered_keys_treats_null_as_wildcard(spark, entries):
    def keys_differ(key: tuple, entry: tuple) -> bool:
        return any(None not in (a, b) and a != b for a, b in zip(key, entry))

    candidates = list(product(["A", "B", "", None], [1, 2, None], ["x", "y", None]))
    expected = {
        key for key in candidates if all(keys_differ(key, entry) for entry in entries)
    }
    actual = unregistered_keys(
        frame(spark, candidates, KEY_SCHEMA), frame(spark, entries, KEY_SCHEMA)
    ).collect()
    assert (set(map(tuple, actual)), len(actual)) == (expected, len(expected))


def test_ids_are_assigned_once_in_code_point_order(spark, tmp_path):
    keys = [
        ("Z", 2, "x"),
        ("Z", 10, "x"),
        ("a", 1, "x"),
        ("Ａ", 1, "x"),
        ("🌲", 1, "x"),
        (None, 7, "x"),
    ]
    registry = StoredTable(spark, str(tmp_path)).seed(frame(spark, [], REGISTRY))
    for _ in range(2):
        rows = register_keys(
            registry, frame(spark, keys[::-1] * 2, KEY_SCHEMA)
        ).collect()
        assert sorted(map(tuple, rows)) == [
            (suid, *key, None) for suid, key in enumerate(keys, start=1)
        ]


def test_registry_is_never_broadcast(spark, capsys):
    registry_df = frame(
        spark, [("Old", 1, "Open Access"), (None, 2, "Open Access")], KEY_SCHEMA
    )
    candidates_df = frame(
        spark, product(["Old", "New"], [1, 2], ["Open Access"]), KEY_SCHEMA
    )
    unregistered_df = unregistered_keys(candidates_df, registry_df)
    assert unregistered_df.collect() == [("New", 1, "Open Access")]
    unregistered_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
