"""Create a Spark session for the library's jobs, or set up an existing one."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from landweave.functions.jvm import register_functions

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Joins on a hot key (unit, name or manager) rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "landweave", master: str | None = None, options: dict | None = None
) -> SparkSession:
    """Build a session with the geometry functions registered. Without ``master``, spark-submit chooses the cluster."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return attach((builder.master(master) if master else builder).getOrCreate())


def attach(spark: SparkSession) -> SparkSession:
    """Register the library's functions on an existing session. This is idempotent."""
    return register_functions(spark)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
