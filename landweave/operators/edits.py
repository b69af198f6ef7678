"""Apply the parcel edit log. The latest edit for each parcel takes precedence, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_edits(edits: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest edit per holding and ``extra_keys``, ordered by ``edited_at`` and then ``edit_id``."""
    keys = ["holding_id", *extra_keys]
    values = F.struct(*(name for name in edits.columns if name not in keys))
    latest = edits.groupBy(keys).agg(
        F.max_by(values, F.struct("edited_at", "edit_id")).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def get_upserted_rows(edits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` for holdings whose latest edit is not a delete. Unused columns are not read or shuffled."""
    required_cols = dict.fromkeys(
        ["holding_id", "edit_id", "edited_at", "op", *columns]
    )
    return (
        get_latest_edits(edits.select(*required_cols))
        .where("op <> 'delete'")
        .select(*columns)
    )


def apply_edits(holding: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply all edits to the holdings: a delete removes the holding and any other edit upserts the full row."""
    unedited = holding.join(get_edited_ids(edits), "holding_id", "left_anti")
    return unedited.unionByName(get_upserted_rows(edits, holding.columns))


def get_affected_groups(
    holding: DataFrame, edits: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct group keys of edited holdings, both before and after applying all edits."""
    original_groups = holding.join(
        get_edited_ids(edits), "holding_id", "left_semi"
    ).select(*keys)
    return original_groups.unionByName(get_upserted_rows(edits, keys)).distinct()


def get_edited_ids(edits: DataFrame) -> DataFrame:
    """Return the distinct ``holding_id`` values in the edit log."""
    return edits.select("holding_id").distinct()
