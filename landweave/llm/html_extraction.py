"""Extract article text from web pages by labelling blocks with a recurrent network (Leonhardt et al., 2020).

Each leaf block is encoded as a feature vector of its tag path, hashed words and position in the page
layout. A bidirectional LSTM classifies each block in the context of the whole page, so it can keep a
one-word paragraph inside the article and drop a long user comment that follows it.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.llm.arrays import to_utf8_bytes, parent_indices, slice_batches
from landweave.llm.frames import bounded_sample, text_column
from landweave.llm.html_blocks import (
    NUM_PATH_BITS,
    ROLE_BITS,
    TAG_BITS,
    Box,
    Page,
    parse_page,
)
from landweave.llm.html_layouts import BOILERPLATE_PHRASES, generate_random_page
from landweave.llm.lstm import BiLstm
from landweave.llm.words import (
    LOWER_ALPHANUMERIC,
    TokenizedTexts,
    build_translation_table,
)
from landweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

TRANSLATION_TABLE = build_translation_table(LOWER_ALPHANUMERIC, lower=True)
WORD_BUCKETS = 64
NUM_LAYOUT_FEATURES = 18
NUM_FEATURES = 2 * NUM_PATH_BITS + WORD_BUCKETS + NUM_LAYOUT_FEATURES
BOILERPLATE_ROLE_MASK = sum(
    bit for role, bit in ROLE_BITS.items() if role not in ("content", "header")
)
BOILERPLATE_TAG_MASK = sum(
    TAG_BITS[tag] for tag in ("nav", "aside", "footer", "dialog")
)
# Together with the sample size, this caps the training data volume. Extraction has no page size limit.
TRAINING_PAGE_BYTES = 64 << 10
PARAGRAPH_CHARS = 2000
PAGES_PER_STEP = 16


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network that classifies blocks as article content or boilerplate."""

    network: BiLstm

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return page_id, url, text, n_blocks and n_kept for each row of ``pages`` (page_id, url, html).

        ``text`` contains the article blocks in document order, joined by newlines. It is empty if there are
        none, e.g. for null HTML. A line break ends a block. Scripts, styles and hidden elements are excluded.
        """
        html = text_column("html").alias("html")
        input_df = pages.select(
            F.col("page_id").cast("long"), F.col("url").cast("string"), html
        )
        return input_df.mapInArrow(
            self._extract,
            "page_id long, url string, text string, n_blocks long, n_kept long",
        )

    def articles(self, pages: Sequence[Page]) -> list[list[str]]:
        """Return the text of the blocks classified as article content for each parsed page."""
        predictions = iter(self.network.predict(*extract_block_features(pages)) >= 0.5)
        return [
            [block.text for block in page.blocks if next(predictions)] for page in pages
        ]

    def _extract(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html", 1 << 20):
            pages = [
                parse_page(html.decode(errors="replace"))
                for html in to_utf8_bytes(batch["html"])
            ]
            articles = self.articles(pages)
            extracted = {
                "text": ["\n".join(block_texts) for block_texts in articles],
                "n_blocks": [len(page.blocks) for page in pages],
                "n_kept": [len(block_texts) for block_texts in articles],
            }
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], **extracted}
            )


def fit_block_labeller(
    pages: DataFrame,
    sample_pages: int = 300,
    layouts: int = 2000,
    steps: int = 600,
    seed: int = 0,
) -> BlockLabeller:
    """Train on up to ``sample_pages`` markup-labelled pages plus ``layouts`` synthetic pages built from their text."""
    html = pages.select(
        text_column("html").alias("html"),
        F.xxhash64(F.lit(seed), "page_id", "url").alias("lot"),
    )
    eligible_pages = html.where(F.octet_length("html").between(1, TRAINING_PAGE_BYTES))
    sampled_rows = bounded_sample(eligible_pages, "lot", sample_pages).collect()
    parsed_pages = [
        parse_page(html) for html in dict.fromkeys(row["html"] for row in sampled_rows)
    ]
    blocks = (block for page in parsed_pages for block in page.blocks)
    paragraphs = [
        block.text
        for block in blocks
        if 2 * block.link_chars < len(block.text) <= PARAGRAPH_CHARS
    ]
    boilerplate = [
        phrase for phrases in BOILERPLATE_PHRASES.values() for phrase in phrases
    ]
    paragraphs += [" ".join(boilerplate[start:]) for start in range(len(boilerplate))]
    rng = Random(seed)
    examples = [
        (page, labels_from_markup(page)) for page in parsed_pages if page.blocks
    ]
    return train_block_labeller(
        examples + [generate_random_page(rng, paragraphs) for _ in range(layouts)],
        steps,
        seed,
    )


def train_block_labeller(
    examples: Sequence[tuple[Page, Sequence[float]]], steps: int = 600, seed: int = 0
) -> BlockLabeller:
    """Train on parsed pages with one label per block: 1 for article content, 0 for boilerplate, NaN if unknown."""
    features, lengths = extract_block_features([page for page, _ in examples])
    page_features = np.split(features, np.cumsum(lengths))
    rng = np.random.default_rng(seed)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while True:
            # Batch pages of similar length, because the longest page determines the cost of a step.
            length_order = np.argsort(lengths * rng.uniform(0.6, 1.4, len(lengths)))
            for start in rng.permutation(range(0, len(lengths), PAGES_PER_STEP)):
                batch_indices = length_order[start : start + PAGES_PER_STEP]
                labels = np.concatenate([examples[i][1] for i in batch_indices]).astype(
                    np.float32
                )
                yield np.concatenate(
                    [page_features[i] for i in batch_indices]
                ), lengths[batch_indices], labels

    return BlockLabeller(
        BiLstm(NUM_FEATURES, seed=seed).train(generate_batches(), steps)
    )


def labels_from_markup(page: Page) -> list[float]:
    """Infer block labels from markup: 1 for article content, 0 for boilerplate, NaN if ambiguous."""
    main_box = _find_main_container(page)

    def label_block(block) -> float:
        element = block.element
        if element.path & BOILERPLATE_TAG_MASK or (
            element.role & BOILERPLATE_ROLE_MASK and element.box is not main_box
        ):
            return 0.0
        in_article = (
            element.path & TAG_BITS["article"]
            and not element.path & BOILERPLATE_ROLE_MASK
        )
        return (
            1.0
            if in_article
            and element.box is main_box
            and 2 * block.link_chars < len(block.text)
            else math.nan
        )

    return [label_block(block) for block in page.blocks]


def extract_block_features(pages: Sequence[Page]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block, and the block count of each page."""
    blocks = [block for page in pages for block in page.blocks]
    masks = [
        (block.element.path, block.element.role | TAG_BITS[block.element.block_tag])
        for block in blocks
    ]
    path_features = (
        np.array(masks, np.int64).reshape(-1, 2, 1) >> np.arange(NUM_PATH_BITS) & 1
    ).reshape(-1, 2 * NUM_PATH_BITS)
    words = TokenizedTexts(
        pa.array([block.text for block in blocks], pa.large_string()), TRANSLATION_TABLE
    )
    flat_indices = parent_indices(words.counts) * WORD_BUCKETS + (
        words.hashes() % np.uint64(WORD_BUCKETS)
    ).view(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    layout_features = np.array(
        [row for page in pages if page.blocks for row in _extract_layout_features(page)]
    ).reshape(-1, NUM_LAYOUT_FEATURES)
    features = np.hstack(
        [path_features, bucket_counts / (words.counts[:, None] + 3), layout_features],
        dtype=np.float32,
        casting="unsafe",
    )
    return features, np.array([len(page.blocks) for page in pages], np.int64)


def _find_main_container(page: Page) -> Box | None:
    """Return the container with the most non-link text. Children are weighted 0.33, or 0.8 if they span one block."""
    scores = Counter()
    for box, role in {
        block.element.box: block.element.role for block in page.blocks
    }.items():
        weighted_chars = box.plain_chars * (0.1 if role & BOILERPLATE_ROLE_MASK else 1)
        scores[box] += weighted_chars
        if box.parent:
            scores[box.parent] += weighted_chars * (
                0.8 if box.last - box.first == 1 else 0.33
            )
    return max(scores, key=scores.get, default=None)


def _extract_layout_features(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield features for each block's size and its position relative to the headline and the main container."""
    blocks = page.blocks
    main_box = _find_main_container(page)
    total_plain_chars = sum(len(block.text) - block.link_chars for block in blocks) + 1
    title_overlaps = [
        len(block.text) / len(page.title) if block.text in page.title else 0
        for block in blocks
    ]
    heading_scores = [
        {"h1": 1, "h2": 0.3}.get(block.element.block_tag, -1)
        - (block.link_chars > 0) / 2
        for block in blocks
    ]
    best_score, headline_idx = max(
        (score + overlap, -i)
        for i, (score, overlap) in enumerate(zip(heading_scores, title_overlaps))
    )
    headline_idx, headline_box = (
        (-headline_idx, blocks[-headline_idx].element.box)
        if best_score > 0.5
        else (len(blocks), Box(None, 0, last=0))
    )
    # If the headline is the only block in its wrapper, use the enclosing container.
    while headline_box.parent and headline_box.last - headline_box.first < 2:
        headline_box = headline_box.parent
    prev_depth, prev_box = 0, Box(None, 0)
    for i, block in enumerate(blocks):
        text, box = block.text, block.element.box
        n_opened = block.element.depth - prev_depth + block.closed
        prev_depth = block.element.depth
        is_same_class_sibling = box is not prev_box and (box.parent, box.style) == (
            prev_box.parent,
            prev_box.style,
        )
        prev_box = box
        yield (
            min(math.log(len(text)), 7) / 4 - 1,
            block.link_chars / len(text),
            text[-1] in ".!?",
            "©" in text,
            title_overlaps[i],
            block.closed > 0,
            min(block.closed, 4) / 2,
            min(n_opened, 4) / 2,
            box.plain_chars / total_plain_chars,
            min(math.log(box.n_blocks), 2.5) / 2,
            is_same_class_sibling,
            box.last - box.first == 1,
            box is main_box,
            main_box.first <= i < main_box.last,
            box is headline_box,
            headline_box.first <= i < headline_box.last,
            i == headline_idx,
            i > headline_idx,
        )
