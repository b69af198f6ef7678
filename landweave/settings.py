"""Size limits that bound the work per task. They affect partitioning, not results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer limit that can be overridden in the Spark session's configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum WKB bytes per overlay or R-tree; larger groups are split into tiles.
TILE_BYTES = Limit("spark.landweave.tileBytes", 4 << 20)
# Maximum geometry size per row; a larger geometry fails the job with an error identifying it.
ROW_BYTES = Limit("spark.landweave.rowBytes", 2_000_000_000)
# Target WKB bytes per task in stages dominated by geometry operations.
TASK_BYTES = Limit("spark.landweave.taskBytes", 128 << 20)
# Maximum row count for broadcasting a DataFrame of fixed-width rows whose count is known.
BROADCAST_ROWS = Limit("spark.landweave.broadcastRows", 1_000_000)
# Maximum number of graph edges that one task holds in memory.
TASK_EDGES = Limit("spark.landweave.taskEdges", 250_000)
# Maximum number of names on one side of a block for an all-pairs comparison.
BLOCK_NAMES = Limit("spark.landweave.blockNames", 64)
# Target size of each exported Shapefile, and the split size for reading larger ones.
SHAPEFILE_BYTES = Limit("spark.landweave.shapefileBytes", 128 << 20)
