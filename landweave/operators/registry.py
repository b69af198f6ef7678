"""The id registry, which maps each natural key to a surrogate id that is stable across releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.operators.numbering import get_max_id, add_row_numbers
from landweave.operators.relational import distinct_keys
from landweave.operators.skew import join_lookup
from landweave.schemas import NATURAL_KEY
from landweave.sources.scratch import materialize
from landweave.sources.store import StoredTable


def select_unit_keys(unit: DataFrame) -> DataFrame:
    """Rename the unit table's name and manager columns to match the registry schema."""
    return unit.withColumnsRenamed({"sub_name": "park_name", "mng_ag_id": "manager_id"})


def count_units_per_key(unit: DataFrame) -> DataFrame:
    """Count the ``units`` for each natural key. Nulls are grouped together."""
    return select_unit_keys(unit).groupBy(NATURAL_KEY).agg(F.count("*").alias("units"))


def unregistered_keys(
    candidates: DataFrame, registry: DataFrame, keys: Sequence[str] = NATURAL_KEY
) -> DataFrame:
    """Return the distinct candidate rows whose key is not in the registry, using SQL ``NOT IN`` semantics.

    A null on either side matches any value, for which Spark would compare all pairs. Instead, each
    row is masked with every null pattern found on the other side, reducing the comparison to an
    equi-join. This expands both sides, so neither is broadcast.
    """
    # A null mask has one bit set for each key column that is null.
    null_mask = " + ".join(
        f"if({key} IS NULL, {1 << bit}, 0)" for bit, key in enumerate(keys)
    )
    masked_keys = [
        f"if(_pattern & {1 << bit} = 0, {key}, NULL) AS _key_{bit}"
        for bit, key in enumerate(keys)
    ]
    join_keys = [
        "_candidate_nulls",
        "_registry_nulls",
        *(f"_key_{bit}" for bit in range(len(keys))),
    ]

    def collect_null_masks(df: DataFrame) -> list[int]:
        return sorted(
            row[0] for row in df.selectExpr(null_mask).distinct().collect()
        ) or [0]

    def apply_null_masks(
        df: DataFrame, own_col: str, other_col: str, masks: Sequence[int]
    ) -> DataFrame:
        exploded = df.withColumn("_pattern", F.explode(F.lit(masks)))
        return exploded.selectExpr(
            *df.columns,
            f"{null_mask} AS {own_col}",
            f"_pattern AS {other_col}",
            *masked_keys,
        )

    # Most candidates match exactly, so remove those before the null-aware comparison.
    unmatched = join_lookup(
        candidates, registry.select(*keys).hint("merge"), keys, "left_anti"
    )
    masked_candidates = apply_null_masks(
        unmatched, "_candidate_nulls", "_registry_nulls", collect_null_masks(registry)
    )
    masked_registry = apply_null_masks(
        registry, "_registry_nulls", "_candidate_nulls", collect_null_masks(candidates)
    )
    wildcard_keys = (
        masked_registry.where("_candidate_nulls + _registry_nulls > 0")
        .select(join_keys)
        .distinct()
    )
    wildcard_keys = wildcard_keys.withColumn("_blocked", F.lit(True)).hint("merge")
    grouped = join_lookup(
        masked_candidates, wildcard_keys, join_keys, nulls_match=True
    ).groupBy(candidates.columns)
    return (
        grouped.agg(F.count("_blocked").alias("_blockers"))
        .where("_blockers = 0")
        .drop("_blockers")
    )


def new_registry_rows(
    registry: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str] = NATURAL_KEY,
    last_id: int | None = None,
) -> DataFrame:
    """Assign the next available ``suid_nma`` to each unregistered key, in key order with nulls last.

    If ``last_id`` (the highest id in use) is given, ``registry`` only needs the rows that could match a candidate.
    """
    new_keys = materialize(
        unregistered_keys(distinct_keys(candidates, keys), registry, keys)
    )
    last_id = get_max_id(registry, "suid_nma") if last_id is None else last_id
    return add_row_numbers(
        new_keys, [F.asc_nulls_last(key) for key in keys], "suid_nma", last_id
    )


def register_keys(
    registry: StoredTable, candidates: DataFrame, keys: Sequence[str] = NATURAL_KEY
) -> DataFrame:
    """Append new keys to a stored registry and return all its rows. This operation is idempotent."""
    return registry.append(new_registry_rows(registry.read(), candidates, keys)).read()


def get_min_id_per_key(registry: DataFrame, output_col: str) -> DataFrame:
    """Return the minimum id for each natural key as ``output_col``."""
    return registry.groupBy(NATURAL_KEY).agg(F.min("suid_nma").alias(output_col))
