"""Tests for tokenization, shingle hashing and Arrow batching against pure-Python references."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landweave.llm.arrays import slice_batches, rebatch_by_group
from landweave.llm.words import (
    LOWER_ALPHANUMERIC,
    NON_SPACE,
    TokenizedTexts,
    build_translation_table,
    hash_padded_shingles,
)

TEXTS = st.lists(
    st.none() | st.text("aaabA1 \n\x0b\x1c.\x00éÉ🙂 ", max_size=60),
    min_size=1,
    max_size=6,
)


def same_partition(keys: list, hashes: np.ndarray) -> bool:
    return len(keys) == len(hashes) and len(set(keys)) == len(set(hashes)) == len(
        set(zip(keys, hashes))
    )


@pytest.mark.parametrize("pattern", [NON_SPACE, LOWER_ALPHANUMERIC])
@settings(deadline=None)
@given(texts=TEXTS)
def test_tokens_and_shingles_are_equal_iff_hashes_match(pattern, texts):
    expected = [
        re.findall(pattern, (text or "").encode().lower().decode()) for text in texts
    ]
    tokenized = TokenizedTexts(
        pa.array(texts, pa.string()), build_translation_table(pattern, lower=True)
    )
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert [tokenized.phrase(i, 1) for i in range(len(tokenized.starts))] == sum(
        expected, []
    )
    assert same_partition(sum(expected, []), tokenized.hashes())
    shingles = [
        tuple(tokens[start : start + 3])
        for tokens in expected
        for start in range(max(len(tokens) - 2, 1))
    ]
    assert same_partition(shingles, hash_padded_shingles(tokenized, 3)[0])


def test_long_token_hashes_depend_on_every_position():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    assert len(
        set(
            TokenizedTexts(
                pa.array([" ".join(variants)]),
                build_translation_table(NON_SPACE, False),
            ).hashes()
        )
    ) == len(variants)


def test_slice_batches_yields_each_row_exactly_once():
    batch = pa.record_batch({"text": [None, "", "x" * 5000, *["y" * 300] * 20]})
    slices = list(slice_batches([batch.slice(0, 0), batch], size=1000))
    assert pa.concat_batches(slices) == batch and max(map(len, slices)) <= 3


def test_rebatch_merges_groups_split_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3, 4], [4])
    ]
    rebatched = rebatch_by_group(batches, ["key"])
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, bounds in rebatched
        for start, stop in pairwise(bounds)
    ]
    assert groups == [[1, 1], [2, 2, 2], [3], [4, 4]]
