"""Vectorized tokenization and hashing of words and word shingles, with no per-word Python loop."""

import re
from functools import reduce

import numpy as np
import pyarrow as pa

from landweave.llm.arrays import to_utf8_bytes, mix64, sizes_to_offsets, concat_ranges
from landweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Word patterns. All delimiters are ASCII, so the patterns also work on UTF-8 bytes.
NON_SPACE = r"[^\x20\x09-\x0D]+"
LOWER_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SPACE = ord(" ")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def build_translation_table(word_pattern: str, lower: bool) -> bytes:
    """Build a byte translation table that optionally lowercases A-Z, then maps non-word bytes to spaces."""
    all_bytes = bytes(range(256)).lower() if lower else bytes(range(256))
    return bytes(
        byte if re.match(word_pattern, chr(byte)) else SPACE for byte in all_bytes
    )


class TokenizedTexts:
    """The words of a text column, stored as byte ranges in a single buffer.

    Text ``i`` starts at byte ``text_starts[i]`` and has ``counts[i]`` words, starting at word index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.texts = to_utf8_bytes(texts)
        self.data = b" ".join([b"", *self.texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in self.texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        hashes = self._hash_eight(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        if len(long_word_idx):
            n_tail_chunks = (lengths[long_word_idx] - 1) // 8
            word_idx = np.repeat(long_word_idx, n_tail_chunks)
            offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
            tail_hashes = mix64(
                self._hash_eight(
                    self.starts[word_idx] + offsets, lengths[word_idx] - offsets
                )
            )
            hashes[long_word_idx] += np.add.reduceat(
                tail_hashes, sizes_to_offsets(n_tail_chunks)[:-1]
            )
        return hashes

    def phrase(self, first_idx: int, n_words: int) -> str:
        """Return ``n_words`` consecutive words starting at ``first_idx``, joined by single spaces."""
        last_idx = first_idx + n_words - 1
        span = self.data[
            self.starts[first_idx] : self.starts[last_idx] + self.lengths[last_idx]
        ]
        return b" ".join(span.split()).decode(errors="replace")

    def _hash_eight(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        sliding_windows = np.ndarray(
            (len(self.data) - 7,), "<u8", self.data, strides=(1,)
        )
        chunks = (
            sliding_windows[starts] & BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * HASH_MULTIPLIER)


def shingles(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every window of ``width`` consecutive words within each text.

    Returns the shingle hashes, the index of each shingle's first word, and the shingle count per text.
    """
    sizes = np.maximum(word_counts - width + 1, 0)
    starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], sizes)
    n_windows = max(len(hashes) - width + 1, 0)
    shifted = (hashes[offset : offset + n_windows] for offset in range(width))
    return (
        mix64(
            reduce(lambda acc, word_hash: acc * HASH_MULTIPLIER + word_hash, shifted)[
                starts
            ]
        ),
        starts,
        sizes,
    )


def hash_padded_shingles(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and the shingle count per text, padding short or empty texts to one shingle."""
    pad_counts = np.maximum(width - words.counts, 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_counts), 1)
    hashes, _, sizes = shingles(padded, words.counts + pad_counts, width)
    return hashes, sizes
