"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from landweave.sources.folders import Folder

_global_scope: list[tuple[Folder, str]] = []
_scope: ContextVar[list[tuple[Folder, str]]] = ContextVar(
    "scratch_scope", default=_global_scope
)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landweave-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a new path that is deleted when the enclosing ``scratch_scope`` exits, or otherwise at process exit."""
    root = Folder(spark, checkpoint_root(spark))
    name = root.new_name("landweave")
    _scope.get().append((root, name))
    return f"{root.path}/{name}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet and truncate its lineage.

    Unlike a checkpoint, Parquet allows column and partition pruning in later reads.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. Results must be written elsewhere before then."""
    created_paths: list[tuple[Folder, str]] = []
    token = _scope.set(created_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_scratch_paths(created_paths)


def _delete_scratch_paths(made: list[tuple[Folder, str]]) -> None:
    # Cleanup is best-effort: errors, e.g. after JVM shutdown, must not fail a completed job.
    with suppress(Py4JError, OSError):
        for root, name in made:
            root.discard(name)


atexit.register(_delete_scratch_paths, _global_scope)
