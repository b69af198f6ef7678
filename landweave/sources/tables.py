"""The register's input tables, read from Parquet with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landweave.schemas import TABLES
from landweave.session import attach


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema, skipping schema inference."""
    return spark.read.schema(schema).parquet(location)


def check_schema(
    name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise if an expected column is missing or has the wrong type; Spark would read missing columns as null."""
    actual_types = {
        column.name.lower(): column.dataType.simpleString() for column in actual_schema
    }
    mismatches = [
        f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'missing')}"
        for column in expected_schema
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"Table {name}: {'; '.join(mismatches)}")


class Tables:
    """Exposes each ``<folder>/<name>.parquet`` table as an attribute: ``tables.holding``, ``tables.agency``, ...

    A DataFrame passed by keyword overrides the table of that name, for example holdings with edits applied.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        self.spark = attach(spark)
        self.folder = folder
        self._given = overrides

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(f"The register has no table {name}")
        if name in self._given:
            return self._given[name]
        return read_table(self.spark, self._location(name), TABLES[name])

    def check(self, *names: str) -> "Tables":
        """Validate the schemas of the named tables, raising on a missing column or type mismatch."""
        for name in names:
            df = (
                self._given[name]
                if name in self._given
                else self.spark.read.parquet(self._location(name))
            )
            check_schema(name, df.schema, TABLES[name])
        return self

    def _location(self, name: str) -> str:
        if self.folder is None:
            raise ValueError(
                f"Neither an input folder nor a frame was given for table {name}"
            )
        return f"{self.folder}/{name}.parquet"
