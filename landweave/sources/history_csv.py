"""Read and write the statistics history as CSV, with a header, empty fields for nulls and slash-separated dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landweave.operators.numbering import add_row_numbers
from landweave.schemas import STATS_HISTORY
from landweave.sources.scratch import materialize

CSV_OPTIONS = {"header": True, "timestampNTZFormat": "yyyy/MM/dd HH:mm:ss"}


def export_history_csv(history: DataFrame, folder: str) -> None:
    """Write history rows to a new folder. Sort order is preserved when the files are read in name order."""
    history.write.options(**CSV_OPTIONS).csv(folder)


def read_history_csv(
    spark: SparkSession,
    paths: str | list[str],
    columns: Sequence[str] = STATS_HISTORY.names,
) -> DataFrame:
    """Read a folder or list of CSV files with the given columns, failing on a header mismatch or malformed value."""
    schema = StructType([STATS_HISTORY[name] for name in columns])
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
        .csv(paths)
    )


def with_line_numbers(scan: DataFrame) -> DataFrame:
    """Prepend a ``line_no`` column to a CSV scan, numbering data rows across files in name order."""
    with_position = scan.selectExpr(
        "*",
        "struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id()) AS _place",
    )
    return add_row_numbers(materialize(with_position), ["_place"], "line_no").select(
        "line_no", *scan.columns
    )
