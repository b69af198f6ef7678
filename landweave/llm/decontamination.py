"""Find benchmark passages in documents with a prefix-filtered set join (Xiao, Wang, Lin and Yu, 2008).

If a match requires ``needed`` of a passage's ``m`` distinct shingles, it must include one of the
``m - needed + 1`` rarest. Only those are joined with the documents. Length and positional filters
prune the candidate pairs, and the rest are verified against the shingle text in passage-length windows.

The corpus is read once and its text is never shuffled: a bounded-size Bloom filter keeps only
document chunks that contain enough benchmark shingles. The benchmark may be of any size;
a saturated filter passes more chunks to the join but does not change the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landweave.llm.arrays import (
    to_list_array,
    parent_indices,
    find_run_bounds,
    slice_batches,
    to_uint64,
)
from landweave.llm.frames import (
    DOCUMENT_KEY,
    select_key_and_text,
    materialize_result,
    text_column,
    exclude_documents,
)
from landweave.llm.words import (
    LOWER_ALPHANUMERIC,
    TokenizedTexts,
    build_translation_table,
    shingles,
)
from landweave.operators.skew import broadcast_if_small, join_lookup
from landweave.session import register_pickle_by_value
from landweave.settings import Limit
from landweave.sources.scratch import materialize

register_pickle_by_value(__name__)

# Maximum number of 64-bit cells in the Bloom filter sent to every task.
MAX_BLOOM_CELLS = Limit("spark.landweave.llm.sieveCells", 1 << 22)
# A shingle sets one bit of its cell for each of these six-bit fields of its hash.
BLOOM_HASH_SHIFTS = (0, 6, 12, 18)
BLOOM_CELL_SHIFT = 24

TRANSLATION_TABLE = build_translation_table(LOWER_ALPHANUMERIC, lower=True)
CHUNK_TYPE = pa.struct(
    {
        "width": pa.int32(),
        "n_starts": pa.int32(),
        "positions": pa.list_(pa.int32()),
        "shingles": pa.list_(pa.string()),
    }
)
SCAN_SCHEMA = """doc_id long, text_hash long, n_words long,
    stretches array<struct<width: int, n_starts: int, positions: array<int>, shingles: array<string>>>"""


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for a benchmark match. Words are runs of digits, letters and non-ASCII, with A-Z lowercased.

    Every ``passage_words`` consecutive words of an item form a passage; if it is None or the item is shorter,
    the whole item is one passage. A passage-length window of the document must contain at least the fraction
    ``containment`` of the passage's shingles and, if ``verbatim``, all of them in order.
    """

    passage_words: int | None = 10
    shingle_words: int = 5
    containment: float = 1.0
    verbatim: bool = True

    def __post_init__(self):
        if not 0 < self.containment <= 1 or (self.verbatim and self.containment < 1):
            raise ValueError(
                "containment must be in (0, 1], and 1 for verbatim matching"
            )
        if self.shingle_words < 1 or (
            self.passage_words is not None and self.passage_words < 1
        ):
            raise ValueError("Passages and shingles need at least one word")


def find_overlaps(
    documents: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the distinct matches of ``items`` (item_id, text) as doc_id, item_id, start, end and containment.

    ``start`` and ``end`` are zero-based word offsets, with ``end`` exclusive. Items without words never match.
    """
    scanned, overlaps = _match_documents(documents, items, matching)
    doc_overlaps = overlaps.join(scanned.select("row", "doc_id"), "row")
    return doc_overlaps.groupBy("doc_id", "item_id", "start", "end").agg(
        F.max("containment").alias("containment")
    )


def build_contamination_report(
    documents: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, n_words, n_hit (words covered by matches) and sorted item_ids for every row of ``documents``.

    Item IDs are deduplicated. An item with a null ID counts toward n_hit but is not listed.
    """
    scanned, overlaps = _match_documents(documents, items, matching)
    covered_words_expr = """aggregate(array_sort(collect_set(struct(start, end))), struct(0L AS words, 0 AS reach),
        (sofar, span) -> struct(sofar.words + greatest(0, span.end - greatest(span.start, sofar.reach)) AS words,
                                greatest(sofar.reach, span.end) AS reach)).words"""
    hits = overlaps.groupBy("row").agg(
        F.expr(covered_words_expr).alias("n_hit"),
        F.collect_set("item_id").alias("item_ids"),
    )
    report = scanned.select("row", "doc_id", "n_words").join(hits, "row", "left")
    return report.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "array_sort(coalesce(item_ids, array())) AS item_ids",
    )


def decontaminate(
    documents: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that do not match any benchmark item."""

    def find_contaminated_keys() -> DataFrame:
        scanned, overlaps = _match_documents(documents, items, matching)
        return scanned.join(overlaps.select("row").distinct(), "row").select(
            DOCUMENT_KEY
        )

    return exclude_documents(
        documents, materialize_result(documents.sparkSession, find_contaminated_keys)
    )


def _match_documents(
    documents: DataFrame, items: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents and their matches, both keyed by ``row``."""
    texts = items.select("item_id", text_column().alias("text"))
    schema = f"item_id {texts.dtypes[0][1]}, width int, wanted array<string>, hashes array<long>"
    item_passages = materialize(
        texts.mapInArrow(partial(_split_passages, matching), schema)
    )
    # Items often share text, so deduplicate passages to search for each only once.
    passages = materialize(
        item_passages.select("width", "wanted")
        .distinct()
        .withColumn("passage", F.monotonically_increasing_id())
        .withColumn("n_wanted", F.size(F.array_distinct("wanted")))
        .withColumn(
            "needed", F.expr(f"ceil(n_wanted * {matching.containment}BD)").cast("int")
        )
    )
    width_stats = (
        passages.groupBy("width")
        .agg(F.max(F.size("wanted")), F.min("needed"), F.sum("n_wanted"))
        .collect()
    )
    n_shingles = sum(stats[3] for stats in width_stats)
    scan = partial(
        _scan,
        _build_bloom_filter(item_passages, n_shingles),
        [stats[:3] for stats in width_stats],
    )
    scanned = (
        select_key_and_text(documents)
        .mapInArrow(scan, SCAN_SCHEMA)
        .withColumn("row", F.monotonically_increasing_id())
    )
    scanned = materialize(scanned)

    chunks = scanned.select("row", F.posexplode("stretches").alias("stretch", "found"))
    chunks = chunks.select("row", "stretch", "found.*")
    pairs = join_lookup(
        _find_candidate_pairs(chunks, passages, n_shingles),
        passages.drop("width"),
        ["passage"],
        "inner",
    )
    matches = _verify_candidates(pairs.join(chunks, ["row", "stretch"]), matching)
    item_lookup = (
        join_lookup(item_passages, passages, ["wanted"], "inner")
        .select("passage", "item_id")
        .distinct()
    )
    return scanned, join_lookup(matches, item_lookup, ["passage"], "inner")


def _find_candidate_pairs(
    chunks: DataFrame, passages: DataFrame, n_shingles: int
) -> DataFrame:
    """Return the (chunk, passage) pairs that pass the prefix, length and positional filters."""
    chunk_tokens = chunks.select(
        "row", "stretch", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    chunk_tokens = chunk_tokens.select(
        "row", "stretch", F.xxhash64("shingle").alias("token")
    )
    passage_tokens = passages.select(
        "passage", "needed", F.explode(F.array_distinct("wanted")).alias("shingle")
    )
    passage_tokens = passage_tokens.select(
        "passage", "needed", F.xxhash64("shingle").alias("token")
    )
    frequencies = (
        chunk_tokens.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .join(passage_tokens, "token", "left_semi")
    )
    frequencies = broadcast_if_small(materialize(frequencies), n_shingles)

    def rank_tokens(tokens: DataFrame, *partition_cols: str) -> DataFrame:
        """Add ``rest``, each token's rank in its group by descending frequency. Drop tokens missing from either side."""
        frequency_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("frequency"), "token"
        )
        return join_lookup(tokens, frequencies, ["token"], "inner").withColumn(
            "rest", F.row_number().over(frequency_window)
        )

    prefixes = (
        rank_tokens(passage_tokens, "passage")
        .where("rest >= needed")
        .select("token", "passage", "needed")
    )
    pairs = join_lookup(
        rank_tokens(chunk_tokens, "row", "stretch"),
        broadcast_if_small(prefixes, n_shingles),
        ["token"],
        "inner",
    )
    # Positional filter: the chunk must have enough tokens remaining from the rarest shared token onward.
    return pairs.where("rest >= needed").select("row", "stretch", "passage").distinct()


def _verify_candidates(pairs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Compare each passage with the equal-length windows that start with one of its shingles."""
    starts_expr = (
        "filter(sequence(0, n_starts - 1), at -> array_contains(wanted, shingles[at]))"
    )
    window_size_expr = "size(filter(positions, position -> position < positions[at] + size(wanted))) - at"
    last_shared_expr = "array_max(transform(window, (shingle, step) -> if(array_contains(wanted, shingle), step, 0)))"
    windows = (
        pairs.withColumn("at", F.explode(F.expr(starts_expr)))
        .withColumn("window", F.expr(f"slice(shingles, at + 1, {window_size_expr})"))
        .withColumn("shared", F.size(F.array_intersect("window", "wanted")))
        .where("window = wanted" if matching.verbatim else "shared >= needed")
    )
    return windows.selectExpr(
        "row",
        "passage",
        "positions[at] AS start",
        f"positions[at + {last_shared_expr}] + width AS end",
        "shared / n_wanted AS containment",
    )


def _split_passages(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's passages as shingle sequences. An item shorter than a shingle becomes one shorter shingle."""
    for batch in slice_batches(batches, size=64 << 10):
        words = TokenizedTexts(batch["text"], TRANSLATION_TABLE)
        hashes, passages = words.hashes(), []
        for item_idx in np.flatnonzero(words.counts):
            start, n_words = words.bounds[item_idx], words.counts[item_idx]
            length = min(n_words, matching.passage_words or n_words)
            width = min(length, matching.shingle_words)
            tokens = shingles(
                hashes[start : start + n_words], np.array([n_words]), width
            )[0].view(np.int64)
            phrases = [
                words.phrase(start + offset, width) for offset in range(len(tokens))
            ]
            for offset in range(n_words - length + 1):
                window = slice(offset, offset + length - width + 1)
                passages.append((item_idx, width, phrases[window], tokens[window]))
        if passages:
            item_idx, width, passage_shingles, tokens = map(list, zip(*passages))
            columns = {
                "width": pa.array(width, pa.int32()),
                "wanted": passage_shingles,
                "hashes": tokens,
            }
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(item_idx), **columns}
            )


def _build_bloom_filter(passages: DataFrame, n_shingles: int) -> np.ndarray:
    """Build a Bloom filter of the passages' shingles, with one cell per shingle up to ``MAX_BLOOM_CELLS``."""
    bloom_filter = np.zeros(
        min(n_shingles + 1, MAX_BLOOM_CELLS.of(passages.sparkSession)), np.uint64
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
        for shift in BLOOM_HASH_SHIFTS
    )
    cell = F.expr(
        f"shiftrightunsigned(hash, {BLOOM_CELL_SHIFT}) % {len(bloom_filter)} AS cell"
    )
    cells = (
        passages.select(F.explode("hashes").alias("hash"))
        .groupBy(cell)
        .agg(F.expr(f"bit_or({mask_expr}) AS bits"))
    )
    cell_table = cells.toArrow()
    bloom_filter[cell_table["cell"].to_numpy()] = to_uint64(cell_table["bits"])
    return bloom_filter


def _probe_bloom_filter(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hit_indices = np.arange(len(hashes))
    cells = sieve[
        ((hashes >> np.uint64(BLOOM_CELL_SHIFT)) % np.uint64(len(sieve))).view(np.int64)
    ]
    for shift in BLOOM_HASH_SHIFTS:
        bit_hits = np.flatnonzero(
            (cells >> ((hashes >> np.uint64(shift)) & np.uint64(63))) & np.uint64(1)
        )
        hit_indices = hit_indices[bit_hits]
        cells = cells[bit_hits]
        hashes = hashes[bit_hits]
    return hit_indices


def _scan(
    sieve: np.ndarray, shapes: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], TRANSLATION_TABLE)
        hashes = words.hashes()
        doc_chunks = [
            entry
            for shape in shapes
            for entry in _chunk_shingles(words, hashes, sieve, *shape)
        ]
        doc_chunks.sort(key=lambda entry: entry[0])
        chunk_counts = np.bincount(
            np.array([doc_idx for doc_idx, _ in doc_chunks], int), minlength=len(batch)
        )
        chunks = to_list_array(
            pa.array([chunk for _, chunk in doc_chunks], CHUNK_TYPE), chunk_counts
        )
        yield batch.select(DOCUMENT_KEY).append_column(
            "n_words", pa.array(words.counts)
        ).append_column("stretches", chunks)


def _chunk_shingles(
    words: TokenizedTexts,
    hashes: np.ndarray,
    sieve: np.ndarray,
    width: int,
    max_span: int,
    min_overlap: int,
) -> Iterator[tuple[int, tuple]]:
    """Group each document's Bloom filter hits into overlapping chunks so that every window fits in one chunk.

    ``max_span`` is the longest passage length and ``min_overlap`` the smallest required overlap, both in shingles.
    A window may start at any of the first ``n_starts`` shingles of a chunk.
    """
    tokens, word_offsets, sizes = shingles(hashes, words.counts, width)
    hit_indices = _probe_bloom_filter(sieve, tokens)
    doc_indices, word_offsets = (
        parent_indices(sizes)[hit_indices],
        word_offsets[hit_indices],
    )
    positions = word_offsets - words.bounds[doc_indices]
    padded_offsets = word_offsets + doc_indices * max_span
    window_ends = np.searchsorted(padded_offsets, padded_offsets + max_span)
    # Length filter: a window with too few benchmark shingles cannot match any passage.
    starts = np.flatnonzero(window_ends - np.arange(len(window_ends)) >= min_overlap)
    for begin, end in pairwise(
        find_run_bounds(doc_indices[starts], positions[starts] // max_span)
    ):
        first, last = starts[begin], starts[end - 1]
        phrases = [
            words.phrase(offset, width)
            for offset in word_offsets[first : window_ends[last]].tolist()
        ]
        yield doc_indices[first], (
            width,
            last - first + 1,
            positions[first : window_ends[last]].tolist(),
            phrases,
        )
