"""Mixes corpus sources to target weights, using capped water-filling and seeded resampling.

Sizes are word counts, split on ASCII whitespace. If a source's target is 1.4 times its size, every
document is emitted once, and a seeded sample covering 40% of its words is emitted again. Sampling uses
per-hash-bucket totals; only the boundary bucket, where the quota is reached, is resolved per document.
Every source therefore ends within half a document of its target, without being fully sorted or collected.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landweave.llm.frames import text_column
from landweave.llm.words import NON_SPACE
from landweave.operators.numbering import add_row_numbers
from landweave.operators.skew import broadcast_if_small, join_lookup
from landweave.session import register_pickle_by_value
from landweave.sources.scratch import materialize

register_pickle_by_value(__name__)

# Adds a ``weight`` column to a materialized table of per-``source`` totals (``size`` and ``documents``).
Weighting = Callable[[DataFrame], DataFrame]


def weights_from_table(weights: DataFrame) -> Weighting:
    """Look up weights in a (source, weight) table. Duplicates are summed, and unlisted sources get no weight."""
    totals = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    return lambda sources: join_lookup(sources, totals, ["source"], nulls_match=True)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    weight_col = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    return lambda sources: add_row_numbers(
        sources, [F.asc_nulls_last("source")], "rank"
    ).withColumn("weight", weight_col)


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its share of ``budget`` by ``weight``, capped at ``max_epochs`` times its ``size``.

    The excess from capped sources is redistributed to the others by weight until none exceeds its cap.
    If every source is capped, the remaining budget is left unallocated. Null and negative weights count as 0.
    """
    cap = F.col("size") * float(max_epochs)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        n_capped, allocated, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, (budget - (allocated or 0)) / uncapped_weight)
        prev_n_capped = n_capped


@dataclass(frozen=True)
class Mixture:
    """A sampling plan of per-document repeat counts. Deterministic for given rows and seed, under any partitioning."""

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    picks: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return doc_id, source, size, source_size, target and repeats for every input row."""
        return self._with_repeats(self.sizes).select(
            "doc_id", "source", "size", "source_size", "target", "repeats"
        )

    def rows(self) -> DataFrame:
        """Return the resampled corpus: one row per repeat of each document, with a 1-based ``epoch``."""
        df = self._with_repeats(
            self.documents.select(
                F.struct("*").alias("document"), *_sampling_keys(self.seed)
            )
        )
        exploded = df.where("repeats > 0").select(
            "document", F.explode(F.sequence(F.lit(1), "repeats")).alias("epoch")
        )
        return exploded.select(
            F.col("document").withField("epoch", F.col("epoch")).alias("taken")
        ).select("taken.*")

    def _with_repeats(self, df: DataFrame) -> DataFrame:
        plans = self.sources.select(
            "source_key", "size", "target", "epochs", "buckets", "last_bucket"
        )
        plans = plans.withColumnRenamed("size", "source_size")
        selected = broadcast_if_small(
            self.picks.withColumn("picked", F.lit(True)), self.picks.count()
        )
        df = join_lookup(
            df, broadcast_if_small(plans, plans.count()), ["source_key"], "inner"
        )
        df = join_lookup(df, selected, ["source_key", "lot"])
        return df.withColumn(
            "repeats",
            F.expr("epochs + int(pmod(lot, buckets) < last_bucket OR picked IS TRUE)"),
        )


def plan_mixture(
    documents: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_epochs: float = 4,
    seed: int = 0,
) -> Mixture:
    """Allocate a budget of ``volume`` times the corpus size across the ``source`` values of ``documents``.

    Null is treated as its own source. Rows with the same id, source and text get the same repeat count,
    and sources with no words are never sampled.
    """
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs cannot be negative")
    size = F.regexp_count(text_column(), F.lit(NON_SPACE)).cast("long").alias("size")
    sizes = materialize(
        documents.select(
            "doc_id", F.col("source").cast("string"), size, *_sampling_keys(seed)
        )
    )
    totals = sizes.groupBy("source", "source_key").agg(
        F.sum("size").alias("size"), F.count("*").alias("documents")
    )
    weighted = materialize(weighting(materialize(totals)))
    n_sources, n_words = weighted.agg(F.count("*"), F.sum("size")).first()
    sources = water_fill(weighted, volume * (n_words or 0), max_epochs).withColumns(
        {
            "epochs": F.expr("floor(target / greatest(size, 1))"),
            "buckets": F.expr("ceil(sqrt(documents) / 8)"),
        }
    )

    quotas = sources.selectExpr(
        "source_key", "buckets", "target - epochs * size AS quota"
    ).where("quota > 0")
    candidates = join_lookup(
        sizes, broadcast_if_small(quotas, n_sources), ["source_key"], "inner"
    )
    candidates = candidates.withColumn("bucket", F.expr("pmod(lot, buckets)"))
    buckets = candidates.groupBy("source_key", "quota", "bucket").agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source_key").orderBy("bucket")
    ) - F.col("size")
    boundary_buckets = buckets.withColumn(
        "room", F.col("quota") - preceding_size
    ).where("room >= 0 AND room < size")
    boundary_buckets = materialize(
        boundary_buckets.select("source_key", "bucket", "room")
    )

    boundary_docs = join_lookup(
        candidates,
        broadcast_if_small(boundary_buckets, n_sources),
        ["source_key", "bucket"],
        "inner",
    )
    sizes_by_hash = boundary_docs.groupBy("source_key", "room", "lot").agg(
        F.sum("size").alias("size")
    )
    selected = materialize(
        sizes_by_hash.groupBy("source_key").applyInArrow(
            _select_to_quota, "source_key binary, lot long"
        )
    )
    sources = sources.join(
        boundary_buckets.selectExpr("source_key", "bucket AS last_bucket"),
        "source_key",
        "left",
    )
    return Mixture(
        documents,
        sizes,
        materialize(sources.fillna({"last_bucket": 0})),
        selected,
        seed,
    )


def _sampling_keys(seed: int) -> list[Column]:
    """Return a fixed-width surrogate key for the source, and the document's seeded sampling hash (``lot``)."""
    source = F.col("source").cast("string")
    source_key = F.unhex(F.md5(F.concat_ws(":", F.lit("source"), source)))
    return [
        source_key.alias("source_key"),
        F.xxhash64(F.lit(seed), source, "doc_id", text_column()).alias("lot"),
    ]


def _select_to_quota(lots: pa.Table) -> pa.Table:
    """Select sampling hashes by first-fit inclusion or first-fit exclusion, whichever is closer to the quota."""
    lots = lots.sort_by("lot")
    sizes = lots["size"].to_numpy()
    quota = lots["room"][0].as_py()
    masks = (
        _first_fit(sizes, quota),
        ~_first_fit(sizes[::-1], sizes.sum() - quota)[::-1],
    )
    return lots.select(["source_key", "lot"]).filter(
        min(masks, key=lambda mask: abs(sizes[mask].sum() - quota))
    )


def _first_fit(sizes: np.ndarray, capacity: float) -> np.ndarray:
    """Return a first-fit selection mask, adding the smallest skipped item if that gets closer to ``capacity``."""
    selected = np.cumsum(sizes) <= capacity
    capacity -= sizes[selected].sum()
    for index in np.flatnonzero(~selected & (sizes <= capacity)):
        if sizes[index] <= capacity:
            selected[index], capacity = True, capacity - sizes[index]
    smallest = np.where(selected, np.inf, sizes).argmin()
    selected[smallest] |= sizes[smallest] < 2 * capacity
    return selected
