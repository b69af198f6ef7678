"""Learns interpretable rules that reject low-quality documents, using sequential covering (Cohen, 1995).

Each rule is grown one threshold at a time on two thirds of the labelled rows and pruned on the remaining
third. The rows it covers are removed and the next rule is learned on the rest. The rules compile to
one ordered CASE expression, which runs without a Python UDF and reports the rule that fired.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.llm.frames import (
    DOCUMENT_KEY,
    bounded_sample,
    materialize_result,
    exclude_documents,
)
from landweave.llm.text_statistics import RATIO_COLUMNS, text_statistics
from landweave.operators.skew import join_lookup
from landweave.sources.scratch import materialize

FEATURES = ["n_words", *RATIO_COLUMNS]
# Base filter: reject texts that are too short or too repetitive, regardless of the labels.
BASE_FAILURE_EXPR = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
MIN_RULE_COVERAGE = 2
MAX_CONSECUTIVE_FAILURES = 3


@dataclass(frozen=True)
class Threshold:
    """A predicate on one feature: ``feature > value`` if ``above``, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value!r}"

    def holds(self, rows: np.ndarray) -> np.ndarray:
        """Evaluate the predicate on a structured array with one field per feature."""
        return (rows[self.feature] > self.value) == self.above


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of thresholds. The first match rejects a row; unmatched rows are kept."""

    rules: tuple[tuple[Threshold, ...], ...] = ()

    def sql(self) -> str:
        """Build a SQL expression that returns the text of the first matching rule, or null if none matches."""
        conditions = (" AND ".join(map(str, rule)) for rule in self.rules)
        branches = "".join(
            f"\n  WHEN {condition} THEN '{condition}'" for condition in conditions
        )
        return f"CASE{branches}\nEND" if self.rules else "CAST(NULL AS STRING)"

    def rejected_by(self) -> Column:
        """Return the ``sql`` expression as a Column."""
        return F.expr(self.sql())


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 100_000
) -> DataFrame:
    """Compute text statistics for every row, learn rules from ``labels`` and add the ``apply_rules`` columns."""
    statistics = materialize(text_statistics(documents))
    return apply_rules(
        statistics,
        learn_rules(
            statistics.where(f"NOT ({BASE_FAILURE_EXPR})"), labels, sample_rows
        ),
    )


def apply_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` and ``kept`` to the result of ``text_statistics``."""
    evaluated = statistics.withColumns(
        {"base_failed": F.expr(BASE_FAILURE_EXPR), "rejected_by": rules.rejected_by()}
    )
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND rejected_by IS NULL")
    )


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the documents that pass the base filter and are not rejected by any rule."""
    rejected = (
        apply_rules(text_statistics(documents), rules)
        .where("NOT kept")
        .select(DOCUMENT_KEY)
    )
    return exclude_documents(
        documents, materialize_result(documents.sparkSession, lambda: rejected)
    )


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    sample_rows: int = 100_000,
    features: Sequence[str] = FEATURES,
) -> DecisionList:
    """Learn rules that reject rows whose ``quality`` in ``labels`` is 0, from at most ``sample_rows`` distinct texts.

    Null labels and texts with conflicting labels are excluded. Returns an empty decision list if there are no labels.
    """
    targets = labels.where("quality IS NOT NULL").select(
        "doc_id", (F.col("quality").cast("int") == 0).alias("poor")
    )
    labelled = join_lookup(
        statistics.select(*DOCUMENT_KEY, *features),
        targets.distinct(),
        ["doc_id"],
        "inner",
    )
    label_aggs = F.bool_and("poor").alias("poor"), F.bool_or("poor").alias("any")
    texts = labelled.groupBy("text_hash", *features).agg(*label_aggs)
    sample = bounded_sample(
        texts.where("poor = any"), "text_hash", sample_rows
    ).toArrow()
    rows = np.rec.fromarrays(
        [sample[name].to_numpy().astype(float) for name in features],
        names=list(features),
    )
    return fit_sequential_covering(rows, sample["poor"].to_numpy().astype(bool))


def fit_sequential_covering(
    rows: np.ndarray, low_quality: np.ndarray, seed: int = 0
) -> DecisionList:
    """Learn rules until all ``low_quality`` rows are covered or too many consecutive candidate rules are discarded."""
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    while low_quality.any() and failures < MAX_CONSECUTIVE_FAILURES:
        shuffled = np.lexsort([rng.random(len(rows)), ~low_quality])
        prune_idx = shuffled[2::3]
        grow_idx = np.delete(shuffled, slice(2, None, 3))
        rule = _prune_rule(
            _grow_rule(rows[grow_idx], low_quality[grow_idx]),
            rows[prune_idx],
            low_quality[prune_idx],
        )
        covered = _coverage_mask(rule, rows)
        # Require over 50% precision on the pruning set, or a single threshold with no false positives.
        # The minimum coverage scales with rule length.
        validated = (
            2 * (covered & low_quality)[prune_idx].sum() > covered[prune_idx].sum()
        )
        is_pure_stump = len(rule) == 1 and low_quality[covered].all()
        if (
            rule
            and (validated or is_pure_stump)
            and (covered & low_quality).sum() >= MIN_RULE_COVERAGE * len(rule)
        ):
            rules.append(rule)
            rows = rows[~covered]
            low_quality = low_quality[~covered]
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _coverage_mask(rule: Sequence[Threshold], rows: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [np.ones(len(rows), bool), *(threshold.holds(rows) for threshold in rule)]
    )


def _grow_rule(rows: np.ndarray, low_quality: np.ndarray) -> list[Threshold]:
    """Greedily add thresholds by information gain until only low-quality rows are covered or no gain remains."""
    rule = []
    while not low_quality.all():
        candidates = [
            _find_best_threshold(name, rows[name], low_quality, above)
            for name in rows.dtype.names
            for above in (True, False)
        ]
        (gain, _), threshold = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule.append(threshold)
        rows, low_quality = (
            rows[threshold.holds(rows)],
            low_quality[threshold.holds(rows)],
        )
    return rule


def _find_best_threshold(
    feature: str, values: np.ndarray, low_quality: np.ndarray, above: bool
) -> tuple[tuple, Threshold | None]:
    """Return ((FOIL gain, normalized gap width), threshold) for a feature's best split. The gap width breaks ties."""
    order = np.argsort(-values if above else values)
    values, splits = values[order], np.flatnonzero(np.diff(values[order]))
    if not len(splits):
        return (0.0, 0.0), None
    true_positives = np.cumsum(low_quality[order])[splits]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (splits + 1) / low_quality.mean()
    )
    low, high = sorted(values[splits[gains.argmax()] :][:2])
    # Use the fewest significant digits that stay in the middle half of the gap: the same split, but more readable.
    rounded = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    value = next(
        (value for value in rounded if abs(2 * value - low - high) < (high - low) / 2),
        float(low),
    )
    return (round(gains.max(), 9), (high - low) / values.std()), Threshold(
        feature, above, value
    )


def _prune_rule(
    rule: list[Threshold], rows: np.ndarray, low_quality: np.ndarray
) -> tuple[Threshold, ...]:
    """Return the shortest prefix of the rule with the best score on the pruning set."""

    def score_prefix(length: int) -> int:
        covered_labels = low_quality[_coverage_mask(rule[:length], rows)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return tuple(rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)])
