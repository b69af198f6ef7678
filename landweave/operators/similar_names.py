"""An exact Levenshtein similarity join that uses blocking to avoid comparing all pairs.

If two names are at most d edits apart and one is split into d + 1 segments, the other contains one of
them unchanged at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011), and their
remainders are again at most d edits apart. A block that is oversized on both sides is therefore split by
segment, and split again on the remainder if a common segment such as "Memorial Park" leaves it oversized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.operators.relational import union_by_name
from landweave.operators.skew import broadcast_if_small, join_lookup
from landweave.settings import BLOCK_NAMES
from landweave.sources.scratch import materialize


def find_similar_names(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Return distinct name pairs within ``max_distance`` as ``name`` (left), ``other`` (right) and ``distance``.

    Only rows with equal, non-null ``keys`` are matched.
    """
    max_block_size = BLOCK_NAMES.of(left.sparkSession)
    sides = [
        side.select(*keys, "name", F.lit(is_left).alias("is_left")).dropna()
        for side, is_left in ((left, True), (right, False))
    ]
    df = (
        union_by_name(*sides)
        .distinct()
        .withColumns({"block": F.xxhash64(F.lit(0), *keys), "rest": F.col("name")})
    )
    matches = []
    while True:
        df = materialize(df)
        oversized = materialize(
            _find_oversized_blocks(df, max_block_size, max_distance)
        )
        oversized_count = oversized.count()
        oversized = broadcast_if_small(oversized, oversized_count)
        matches.append(
            _match_by_edit_distance(
                df.join(oversized, "block", "left_anti"), keys, max_distance
            )
        )
        if not oversized_count:
            return union_by_name(*matches).distinct()
        df = _split_by_segment(df.join(oversized, "block", "left_semi"), max_distance)


def _find_oversized_blocks(
    df: DataFrame, max_block_size: int, max_distance: int
) -> DataFrame:
    """Return blocks exceeding ``max_block_size`` on both sides, unless their remainders are too short to split."""
    is_oversized = (
        f"least(count_if(is_left), count_if(NOT is_left)) > {max_block_size}"
        f" AND max(length(rest)) FILTER (WHERE NOT is_left) > {max_distance}"
    )
    return (
        df.groupBy("block")
        .agg(F.expr(is_oversized).alias("crowded"))
        .where("crowded")
        .select("block")
    )


def _match_by_edit_distance(
    df: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    left_names = df.where("is_left").select(*keys, "block", "name")
    right_names = df.where("NOT is_left").selectExpr(*keys, "block", "name AS other")
    distance = F.levenshtein("name", "other", max_distance).alias("distance")
    candidates = join_lookup(left_names, right_names, [*keys, "block"], "inner")
    return candidates.select(*keys, "name", "other", distance).where("distance >= 0")


def _split_by_segment(df: DataFrame, max_distance: int) -> DataFrame:
    """Assign right rows to one sub-block per segment, and left rows to every sub-block they could match."""
    num_segments = max_distance + 1
    offsets = range(-max_distance, num_segments)
    index_specs = [(0, segment, 0) for segment in range(num_segments)]
    # Some unchanged segment has at most `segment` edits before it and the rest of the edit budget after it.
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(num_segments)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    index_sql, probe_sql = (
        ", ".join(f"struct{spec}" for spec in specs)
        for specs in (index_specs, probe_specs)
    )
    segment_specs = F.expr(f"if(is_left, array({probe_sql}), array({index_sql}))")
    segments = (
        df.select("*", F.inline(segment_specs).alias("longer_by", "part", "shift"))
        .selectExpr("*", "length(rest) - longer_by AS size")
        .selectExpr(
            "*",
            f"int(part * size DIV {num_segments}) + shift AS start",
            f"int((part + 1) * size DIV {num_segments} - part * size DIV {num_segments}) AS width",
        )
        .where("size >= 0 AND start >= 0 AND start + width <= length(rest)")
    )
    sub_block_columns = {
        "block": F.expr(
            "xxhash64(block, size, part, substring(rest, start + 1, width))"
        ),
        "rest": F.expr("concat(left(rest, start), substring(rest, start + width + 1))"),
    }
    return segments.withColumns(sub_block_columns).select(df.columns).distinct()
