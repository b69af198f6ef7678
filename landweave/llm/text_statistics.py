"""Language-agnostic count and ratio statistics for text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.llm.arrays import mix64, parent_indices, find_run_bounds, slice_batches
from landweave.llm.frames import DOCUMENT_KEY, select_key_and_text
from landweave.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    build_translation_table,
    shingles,
)
from landweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

REPEAT_WINDOW = 8
TRANSLATION_TABLE = build_translation_table(NON_SPACE, lower=False)

# The byte class behind each count. Multi-byte code points are counted once, by their leading byte.
CHAR_COUNT_PATTERNS = {
    "word_chars": r"[^\x20\x09-\x0D\x80-\xBF]",
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"[A-Z]",
    "n_digits": r"[0-9]",
    "n_stops": r"[.!?]",
}
CHAR_CLASS_MASKS = np.array(
    [
        list(build_translation_table(pattern, lower=False))
        for pattern in CHAR_COUNT_PATTERNS.values()
    ]
) != ord(" ")
COUNT_COLUMNS = [
    "n_words",
    *CHAR_COUNT_PATTERNS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    "n_distinct_words",
    "n_top_word",
]
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
}


def text_statistics(documents: DataFrame) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` for each row; all are 0 for a text with no words.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts duplicates of an
    earlier line, ``n_repeat_words`` counts words covered by a repeated 8-gram, ``n_echo_words`` counts words
    equal to the previous word, and ``n_top_word`` is the frequency of the most common word.
    """
    counts_df = select_key_and_text(documents).mapInArrow(
        _count, ", ".join(f"{name} long" for name in [*DOCUMENT_KEY, *COUNT_COLUMNS])
    )
    ratios = {
        name: F.expr(f"{numerator} / greatest({denominator}, 1)")
        for name, (numerator, denominator) in RATIO_COLUMNS.items()
    }
    return counts_df.withColumns(ratios)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], TRANSLATION_TABLE)
        byte_counts = np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in words.texts
            ]
        )
        lines_by_text = [
            list(filter(bytes.strip, text.split(b"\n"))) for text in words.texts
        ]
        columns = [
            words.counts,
            *(CHAR_CLASS_MASKS @ byte_counts.T),
            [len(lines) for lines in lines_by_text],
            [len(lines) - len(set(lines)) for lines in lines_by_text],
            *_count_repetition(words),
        ]
        yield pa.record_batch(
            [*batch.select(DOCUMENT_KEY).columns, *columns],
            [*DOCUMENT_KEY, *COUNT_COLUMNS],
        )


def _count_repetition(words: TokenizedTexts) -> list[np.ndarray]:
    n_texts = len(words.counts)
    text_idx = parent_indices(words.counts)
    # Pack the text index into the high bits so that a single sort groups equal words within each text.
    index_bits = np.uint64(n_texts.bit_length())
    hashes = (words.hashes() >> index_bits) | (
        text_idx.view(np.uint64) << (np.uint64(64) - index_bits)
    )

    shingle_hashes, starts, _ = shingles(mix64(hashes), words.counts, REPEAT_WINDOW)
    order = np.argsort(shingle_hashes)
    dup_idx = np.flatnonzero(np.diff(shingle_hashes[order]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts[order[dup_idx]] + offset] = is_repeated[
            starts[order[dup_idx + 1]] + offset
        ] = True

    run_bounds = find_run_bounds(np.sort(hashes))
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, text_idx[run_bounds[:-1]], np.diff(run_bounds))
    text_idx_by_metric = (
        text_idx[is_repeated],
        text_idx[1:][hashes[1:] == hashes[:-1]],
        text_idx[run_bounds[:-1]],
    )
    return [
        *(np.bincount(indices, minlength=n_texts) for indices in text_idx_by_metric),
        top_word_counts,
    ]
