"""Toxicity scoring with weak supervision.

1. Labelling functions (lexicons and regex patterns) vote on every document. If labels are provided, more
   lexicons are mined from them, which extends coverage to languages that the existing lexicons miss.
2. A label model estimates the accuracies and correlations of the labelling functions from the votes on
   the whole corpus, and converts each document's votes into the probability that it is toxic.
3. A logistic regression on term frequencies is trained on those probabilities. It also learns unlisted
   terms that co-occur with the listed ones, and is the only model used for scoring.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.llm.arrays import (
    to_list_array,
    flatten_list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    find_run_bounds,
    slice_batches,
    to_uint64,
)
from landweave.llm.frames import (
    DOCUMENT_KEY,
    bounded_sample,
    select_key_and_text,
    exclude_documents,
)
from landweave.llm.label_model import LabelModel, fit_label_model
from landweave.llm.voters import (
    DEFAULT_LABELLING_FUNCTIONS,
    TERM_FORMS,
    TRANSLATION_TABLE,
    Lexicon,
    LabellingFunctionSet,
    HashedTerms,
    LabellingFunction,
)
from landweave.llm.words import TokenizedTexts, hash_padded_shingles
from landweave.operators.relational import sums_of
from landweave.operators.skew import broadcast_if_small, join_lookup
from landweave.session import register_pickle_by_value
from landweave.sources.scratch import materialize, scratch_scope

register_pickle_by_value(__name__)

# Minimum log-likelihood ratios for a term to get a weight, and to be considered unlikely to be due to chance.
SOME_EVIDENCE, STRONG_EVIDENCE = 5.5, 10.0
# A term must also occur mostly in toxic texts, and in about three or more of them.
MIN_PRECISION = 0.6
MIN_TERM_SUPPORT = 2.5
# Number of MinHash keys per text. Sampled texts that share any key are treated as near-duplicates.
NUM_DEDUP_KEYS = 4
# L2 regularisation is much stronger for per-term weights than for the weight shared by a whole lexicon.
TERM_DECAY, SHARED_DECAY = 1.0, 0.05
TRAINING_STEPS = 300

# Maps each text's terms and label (NaN if unlabelled) to the probability that it is toxic.
TargetFn = Callable[[HashedTerms, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier, with the estimated accuracies and correlations of its labelling functions."""

    readers: LabellingFunctionSet
    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]
    correlated: list[tuple[str, str]]

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's doc_id, text_hash and a ``score`` from 0 to 1 that depends only on its text."""
        score_fn = partial(_score_batches, self.readers, self.weights, self.bias)
        return select_key_and_text(documents).mapInArrow(
            score_fn, "doc_id long, text_hash long, score double"
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below the threshold."""
        return exclude_documents(
            documents,
            materialize(self.score(documents).where(F.col("score") >= threshold)),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    labelling_functions: Sequence[LabellingFunction] = DEFAULT_LABELLING_FUNCTIONS,
    sample_rows: int = 20_000,
) -> ToxicityModel:
    """Train a classifier on ``documents`` and optional ``labels`` (doc_id, toxic).

    The label model is fitted on the votes for all documents. Lexicon mining and the classifier use at most
    ``sample_rows`` labelled documents and about as many unlabelled ones. Every discriminative term in that
    sample gets a weight, so the sample also bounds the model size. Null and conflicting labels are ignored.
    If the training data shows no sign of toxicity, every text scores low.
    """
    with scratch_scope():
        texts_df = select_key_and_text(documents)
        sample_df = _build_training_sample(texts_df, labels, sample_rows)
        labelled_df = sample_df.where("label IS NOT NULL")
        voting_lfs = LabellingFunctionSet(
            _add_summary_labelling_functions(
                [
                    *labelling_functions,
                    *_mine_lexicons(
                        "mined", labelled_df, lambda _, gold_labels: gold_labels
                    ),
                ]
            )
        )
        label_model, accuracies = _fit_label_model_on_votes(
            voting_lfs, texts_df, labelled_df
        )
        posterior_fn = partial(_compute_posterior, voting_lfs, label_model)
        feature_lfs = LabellingFunctionSet(
            [
                *(lf for lf in labelling_functions if lf.toxic),
                *_mine_lexicons("learned", sample_df, posterior_fn),
            ]
        )
        schema = (
            "text_hash long, target double, features array<int>, values array<float>"
        )
        training_table = (
            sample_df.mapInArrow(
                partial(_encode_training_rows, feature_lfs, posterior_fn), schema
            )
            .toArrow()
            .sort_by("text_hash")
        )
    l2_penalties = np.repeat(
        [TERM_DECAY, SHARED_DECAY],
        [len(feature_lfs.vocabulary.terms), len(feature_lfs.voters)],
    )
    weights, bias = _fit_logistic_regression(training_table, l2_penalties)
    names = [lf.name for lf in voting_lfs.voters]
    correlated = [
        (names[parent], name)
        for name, parents in zip(names, label_model.parents)
        for parent in parents
    ]
    return ToxicityModel(
        feature_lfs, weights, bias, dict(zip(names, accuracies.tolist())), correlated
    )


def _build_training_sample(
    texts_df: DataFrame, labels: DataFrame | None, size: int
) -> DataFrame:
    """Sample texts with a nullable ``label``. Drop near-duplicates, which would inflate the evidence for their terms."""
    if labels is None:
        labels = texts_df.sparkSession.createDataFrame([], "doc_id long, toxic int")
    gold_df = labels.groupBy("doc_id").agg(
        F.avg((F.col("toxic").cast("int") != 0).cast("int")).alias("label")
    )
    gold_df = gold_df.where("label IN (0, 1)").withColumn("lot", F.xxhash64("doc_id"))
    gold_df = bounded_sample(gold_df, "lot", size).drop("lot")
    is_sampled = F.expr(
        f"label IS NOT NULL OR pmod(xxhash64(doc_id, text_hash), {max(texts_df.count(), 1)}) < {size}"
    )
    sample_df = (
        join_lookup(texts_df, broadcast_if_small(gold_df, size), ["doc_id"])
        .where(is_sampled)
        .drop("doc_id")
    )
    sample_df = sample_df.mapInArrow(
        _add_dedup_keys, "text_hash long, text string, label double, keys array<long>"
    )
    sample_df = materialize(
        sample_df.withColumn("row", F.monotonically_increasing_id())
    )
    precedence = F.struct(F.isnull("label"), "text_hash", "label", "row")
    keys_df = sample_df.select(F.explode("keys").alias("key"), precedence.alias("by"))
    canonical_df = (
        keys_df.groupBy("key")
        .agg(F.min("by")["row"].alias("row"))
        .groupBy("row")
        .count()
    )
    canonical_df = materialize(canonical_df.where(F.col("count") == NUM_DEDUP_KEYS))
    deduplicated_df = sample_df.join(
        broadcast_if_small(canonical_df, canonical_df.count()), "row", "left_semi"
    )
    return deduplicated_df.select("text_hash", "text", "label")


def _mine_lexicons(
    prefix: str, sample_df: DataFrame, target: TargetFn
) -> list[Lexicon]:
    terms, evidence = _find_discriminative_terms(sample_df, target)
    strict_lexicon = Lexicon(
        f"{prefix}_terms",
        tuple(terms[evidence >= STRONG_EVIDENCE].tolist()),
        min_rate=0.3,
    )
    broad_lexicon = Lexicon(
        f"{prefix}_hints", tuple(terms.tolist()), min_hits=2, min_rate=1.0
    )
    return [lexicon for lexicon in (strict_lexicon, broad_lexicon) if lexicon.terms]


def _add_summary_labelling_functions(
    labelling_functions: list[LabellingFunction],
) -> list[LabellingFunction]:
    """Add two labelling functions: one for a high rate of toxic lexicon terms, and one for a rate near zero."""
    lexicons = [
        lf
        for lf in labelling_functions
        if isinstance(lf, Lexicon) and lf.toxic and lf.min_hits == 1
    ]
    terms = tuple(term for lexicon in lexicons for term in lexicon.terms)
    high_rate = Lexicon("many_terms", terms, 2, 0.6)
    low_rate = Lexicon("no_terms", terms, 1, 0.2, toxic=False, inverted=True)
    return [*labelling_functions, high_rate, low_rate]


def _fit_label_model_on_votes(
    panel: LabellingFunctionSet, texts_df: DataFrame, labelled_df: DataFrame
) -> tuple[LabelModel, np.ndarray]:
    """Fit the label model on distinct vote vectors, whose number depends on the labelling functions, not corpus size."""
    combined_df = texts_df.select("text").unionByName(
        labelled_df.select("text", "label"), allowMissingColumns=True
    )
    votes_df = combined_df.mapInArrow(
        partial(_compute_votes, panel), "votes binary, label double"
    )
    vote_counts = (
        votes_df.groupBy("votes", "label")
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("label", "ascending")])
    )
    vote_matrix = np.frombuffer(
        b"".join(vote_counts["votes"].to_pylist()), bool
    ).reshape(-1, len(panel.voters))
    labels = vote_counts["label"].to_numpy()
    counts = vote_counts["count"].to_numpy().astype(float)
    polarities = np.array([lf.toxic for lf in panel.voters])
    is_unlabelled = np.isnan(labels)
    if not is_unlabelled.all():
        # Give unlabelled rows the same total weight as labelled ones, so a large corpus cannot dominate the fit.
        counts[is_unlabelled] *= (
            counts[~is_unlabelled].sum() / counts[is_unlabelled].sum()
        )
    model = fit_label_model(vote_matrix, counts, polarities, labels)
    return model, model.accuracies(
        vote_matrix[is_unlabelled], counts[is_unlabelled], polarities
    )


def _find_discriminative_terms(
    sample_df: DataFrame, target: TargetFn
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms associated with toxic texts, and their log-likelihood ratios.

    Words are deduplicated within each text before terms are counted, so repeating a word adds no evidence.
    """
    count_columns = ["uses", "toxic_uses", "toxic_texts"]
    counts_df = sample_df.mapInArrow(
        partial(_count_term_occurrences, target),
        "term long, " + ", ".join(f"{c} double" for c in count_columns),
    )
    counts_df = materialize(counts_df.groupBy("term").agg(*sums_of(count_columns)))
    base_rate = (
        counts_df.agg(F.expr("(sum(toxic_uses) + 1) / (sum(uses) + 2)")).first()[0]
        or 0.5
    )
    total = F.col("uses")
    toxic = F.col("toxic_uses")
    clean = F.col("uses") - F.col("toxic_uses")
    llr = toxic * F.log(toxic / total / base_rate) + F.zeroifnull(
        clean * F.log(clean / total / (1 - base_rate))
    )
    candidates_df = counts_df.where(
        (toxic > total * max(MIN_PRECISION, base_rate))
        & (F.col("toxic_texts") >= MIN_TERM_SUPPORT)
    )
    significant_df = candidates_df.select(
        "term", F.round(llr, 6).alias("evidence")
    ).where(F.col("evidence") >= SOME_EVIDENCE)
    ranked_terms = significant_df.orderBy(F.desc("evidence"), "term").toArrow()
    return to_uint64(ranked_terms["term"]), ranked_terms["evidence"].to_numpy()


def _fit_logistic_regression(
    training_table: pa.Table, l2_penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft targets with Adam. All features indicate toxicity, so weights are non-negative."""
    (features, offsets), (values, _) = (
        flatten_list_array(training_table[name].combine_chunks())
        for name in ("features", "values")
    )
    # Append an empty negative example to keep scores low when there is no training signal.
    text_idx = parent_indices(np.diff(offsets))
    targets = np.append(training_table["target"].to_numpy(), 0)
    weights, first_moment, second_moment = np.zeros((3, len(l2_penalties) + 1))
    for step in range(1, TRAINING_STEPS + 1):
        errors = (
            _sigmoid(
                weights[-1]
                + np.bincount(text_idx, values * weights[features], len(targets))
            )
            - targets
        )
        gradient = (
            np.bincount(features, values * errors[text_idx], len(l2_penalties))
            + l2_penalties * weights[:-1]
        )
        gradient = np.append(gradient, errors.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            0.3
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights[:-1], float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _extract_features(
    readers: LabellingFunctionSet, found: HashedTerms
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features sorted by text: hits per 100 words, capped at 2, for each term, lexicon and pattern."""
    (word_idx, term_idx), n_terms = readers.vocabulary.find(found), len(
        readers.vocabulary.terms
    )
    pair_keys, counts = np.unique(
        found.holders[word_idx] * n_terms + term_idx, return_counts=True
    )
    hits = readers.hits(found)
    hit_text_idx, lf_idx = np.nonzero(hits)
    text_idx = np.append(pair_keys // n_terms, hit_text_idx)
    feature_idx = np.append(pair_keys % n_terms, n_terms + lf_idx)
    values = np.minimum(
        np.append(counts, hits[hit_text_idx, lf_idx]) / found.hundreds[text_idx], 2
    )
    order = np.argsort(text_idx, kind="stable")
    return text_idx[order], feature_idx[order], values[order]


def _compute_posterior(
    panel: LabellingFunctionSet,
    model: LabelModel,
    found: HashedTerms,
    labels: np.ndarray,
) -> np.ndarray:
    return model.posterior(panel.votes(found), labels)


def _get_labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch["label"].to_numpy(zero_copy_only=False)


def _add_dedup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        hashes, sizes = hash_padded_shingles(
            TokenizedTexts(batch["text"], TRANSLATION_TABLE), 5
        )
        minhashes = [
            np.minimum.reduceat(
                mix64(hashes + np.uint64(seed)), sizes_to_offsets(sizes)[:-1]
            )
            for seed in range(NUM_DEDUP_KEYS)
        ]
        keys = np.column_stack(minhashes).ravel().view(np.int64)
        yield batch.append_column(
            "keys", to_list_array(keys, [NUM_DEDUP_KEYS] * len(batch))
        )


def _compute_votes(
    panel: LabellingFunctionSet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        votes = [row.tobytes() for row in panel.votes(HashedTerms(batch["text"]))]
        yield pa.record_batch({"votes": votes, "label": batch["label"]})


def _count_term_occurrences(
    target: TargetFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=2 << 20):
        hashed_terms = HashedTerms(batch["text"])
        form_hashes = hashed_terms.hashes.reshape(len(TERM_FORMS), -1)
        distinct_idx = np.sort(
            np.unique(
                mix64(form_hashes[0] + hashed_terms.holders.view(np.uint64)),
                return_index=True,
            )[1]
        )
        order = np.argsort(form_hashes[:, distinct_idx].ravel(), kind="stable")
        terms = form_hashes[:, distinct_idx].ravel()[order]
        text_idx = np.tile(hashed_terms.holders[distinct_idx], len(TERM_FORMS))[order]
        run_bounds = find_run_bounds(terms)
        first_occurrences = find_run_bounds(terms, text_idx)[:-1]
        toxic_probs = target(hashed_terms, _get_labels(batch))[text_idx]
        term_idx = parent_indices(np.diff(run_bounds))
        toxic_texts = np.bincount(
            term_idx[first_occurrences], toxic_probs[first_occurrences]
        )
        counts = np.array(
            [np.diff(run_bounds), np.bincount(term_idx, toxic_probs), toxic_texts],
            float,
        )
        yield pa.record_batch(
            [terms[run_bounds[:-1]].view(np.int64), *counts],
            ["term", "uses", "toxic_uses", "toxic_texts"],
        )


def _encode_training_rows(
    readers: LabellingFunctionSet, target: TargetFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        hashed_terms = HashedTerms(batch["text"])
        text_idx, feature_idx, values = _extract_features(readers, hashed_terms)
        sizes = np.bincount(text_idx, minlength=len(batch))
        sparse_columns = {
            "features": to_list_array(feature_idx.astype(np.int32), sizes),
            "values": to_list_array(values.astype(np.float32), sizes),
        }
        yield pa.record_batch(
            {
                "text_hash": batch["text_hash"],
                "target": target(hashed_terms, _get_labels(batch)),
                **sparse_columns,
            }
        )


def _score_batches(
    readers: LabellingFunctionSet,
    weights: np.ndarray,
    bias: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        text_idx, feature_idx, values = _extract_features(
            readers, HashedTerms(batch["text"])
        )
        logits = bias + np.bincount(
            text_idx, values * weights[feature_idx], minlength=len(batch)
        )
        yield batch.select(DOCUMENT_KEY).append_column(
            "score", pa.array(_sigmoid(logits))
        )
