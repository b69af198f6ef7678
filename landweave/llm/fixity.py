"""Audit web archive replicas with Merkle trees.

Each replica is hashed once, in place, into a persisted tree: records, 64 KiB and 16 MiB ranges,
files, hash buckets of files (``shelf``), and a root. An audit reads only the trees. It compares the
roots, then only the children of mismatched nodes at each level, down to the damaged records.
"""

import hashlib
import struct
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landweave.llm.warc import (
    Archive,
    Segment,
    batch_rows,
    list_archives,
    open_archives,
)
from landweave.operators.relational import union_by_name
from landweave.operators.skew import broadcast_if_small
from landweave.session import register_pickle_by_value
from landweave.sources.scratch import materialize, scratch_path
from landweave.sources.store import Publication

register_pickle_by_value(__name__)

# A node is keyed by the columns from the root down to its level. A record belongs to the range it starts in.
LEVEL_KEY_EXPRS = {
    "root": "0",
    "shelf": "pmod(xxhash64(file), 4096)",
    "file": "file",
    "region": "offset div (16 << 20)",
    "stripe": "offset div (64 << 10)",
    "offset": "offset",
}
TREE_LEVELS = list(LEVEL_KEY_EXPRS)
LEAF_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sound": pa.bool_(),
        "url": pa.string(),
        "digest": pa.binary(),
    }
)


class MerkleTree:
    """The persisted hash tree of one replica. An earlier snapshot can be audited like any other replica."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._stored = Publication(spark, location)

    def build(self, replica_path: str) -> "MerkleTree":
        """Build the tree from every byte of the archives under ``replica_path``. An empty file is an invalid archive."""

        def write_levels(path: str) -> None:
            leaves = list_archives(self.spark, replica_path).mapInArrow(
                _hash_segments, from_arrow_schema(LEAF_SCHEMA)
            )
            nodes = leaves.withColumns(
                {level: F.expr(key_expr) for level, key_expr in LEVEL_KEY_EXPRS.items()}
            )
            for level in reversed(TREE_LEVELS):
                nodes.write.parquet(f"{path}/{level}")
                nodes = _hash_parent_nodes(
                    self.spark.read.schema(nodes.schema).parquet(f"{path}/{level}"),
                    level,
                )

        self._stored.replace(write_levels)
        return self

    def nodes(self, level: str) -> DataFrame:
        """Return the key and digest of every node at one of the ``TREE_LEVELS``."""
        return self.spark.read.parquet(f"{self._stored.folder()}/{level}")

    def root(self) -> str | None:
        """Return the hex digest of the whole replica, or None if it has no archives."""
        node = self.nodes("root").first()
        return node and node["digest"].hex()


def audit_replicas(spark: SparkSession, replica_paths: Mapping[str, str]) -> DataFrame:
    """Build a temporary tree for each named replica and compare them with ``audit_merkle_trees``."""
    return audit_merkle_trees(
        {
            name: MerkleTree(spark, scratch_path(spark)).build(path)
            for name, path in replica_paths.items()
        }
    )


def audit_merkle_trees(trees: Mapping[str, MerkleTree]) -> DataFrame:
    """Return mismatches between the named replicas: replica, file, offset, length, url, finding and repair_from.

    At each offset, the trusted version is the valid record held by the most replicas. A replica that
    differs from it is ``corrupt`` (invalid record), ``altered`` (different valid record) or ``missing``.
    A record is ``extra`` if more replicas lack it than hold it, and ``disputed`` if valid versions tie.
    Identical replicas produce no rows; corruption shared by all of them is reported by ``read_warc`` instead.
    """
    if len(trees) < 2:
        raise ValueError("An audit needs at least two replicas")
    mismatches, shelf_ids = None, None
    for depth, level in enumerate(TREE_LEVELS, start=1):
        nodes = union_by_name(
            *(
                tree.nodes(level).withColumn("replica", F.lit(name))
                for name, tree in trees.items()
            )
        )
        if shelf_ids is not None:
            # There are few enough shelf IDs for predicate pushdown, which lets the scan skip healthy files.
            nodes = nodes.where(F.col("shelf").isin(shelf_ids)).join(
                mismatches, TREE_LEVELS[: depth - 1], "left_semi"
            )
        is_consistent = (F.count("*") == len(trees)) & (
            F.min("digest") == F.max("digest")
        )
        if level == TREE_LEVELS[-1]:
            versions = F.sort_array(
                F.collect_list(F.struct("replica", "digest", "sound", "length", "url"))
            )
            records = nodes.groupBy("file", "offset").agg(
                is_consistent.alias("agreed"), versions.alias("held")
            )
            return _build_findings(records.where("NOT agreed"), list(trees))
        mismatches = materialize(
            nodes.groupBy(TREE_LEVELS[:depth])
            .agg(is_consistent.alias("agreed"))
            .where("NOT agreed")
        )
        if not (n_mismatches := mismatches.count()):
            return _empty_findings(mismatches.sparkSession)
        if level == "shelf":
            shelf_ids = [node["shelf"] for node in mismatches.collect()]
        # A file name is roughly the size of eight fixed-width rows.
        mismatches = broadcast_if_small(mismatches, 8 * n_mismatches)


def _hash_parent_nodes(children: DataFrame, level: str) -> DataFrame:
    """Hash each node's children in order, including their keys so that moving a child also changes the digest."""
    sorted_expr = f"sort_array(collect_list(struct({level} AS place, digest)))"
    serialized_expr = f"transform({sorted_expr}, child -> concat(child.place, ':', hex(child.digest)))"
    digest = F.expr(f"unhex(sha2(concat_ws(',', '{level}', {serialized_expr}), 256))")
    return children.groupBy(TREE_LEVELS[: TREE_LEVELS.index(level)]).agg(
        digest.alias("digest")
    )


def _build_findings(mismatches: DataFrame, replicas: list[str]) -> DataFrame:
    votes_expr = "transform(held, one -> size(filter(held, other -> other.sound AND other.digest = one.digest)))"
    top_voted_expr = (
        "filter(held, (one, at) -> one.sound AND votes[at] = array_max(votes))"
    )
    comparisons = (
        mismatches.withColumn("votes", F.expr(votes_expr))
        .withColumn("leading", F.expr(top_voted_expr))
        .withColumn("outvoted", F.expr(f"{len(replicas)} - size(held) > size(held)"))
        .withColumn(
            "trusted",
            F.expr(
                "if(size(leading) = array_max(votes) AND NOT outvoted, get(leading, 0), NULL)"
            ),
        )
        .withColumn("replica", F.explode(F.lit(replicas)))
        .withColumn("own", F.expr("get(filter(held, one -> one.replica = replica), 0)"))
    )
    finding_expr = """CASE WHEN own IS NULL THEN 'missing' WHEN NOT own.sound THEN 'corrupt' WHEN outvoted THEN 'extra'
        WHEN trusted IS NULL THEN 'disputed' ELSE 'altered' END"""
    return comparisons.where("NOT own.digest <=> trusted.digest").selectExpr(
        "replica",
        "file",
        "offset",
        "coalesce(own.length, trusted.length) AS length",
        "coalesce(trusted.url, own.url) AS url",
        f"{finding_expr} AS finding",
        "trusted.replica AS repair_from",
    )


def _empty_findings(spark: SparkSession) -> DataFrame:
    schema = "replica string, file string, offset long, length long, url string, finding string, repair_from string"
    return spark.createDataFrame([], schema)


def _build_leaf(file: str, archive: Archive, segment: Segment) -> dict:
    # Domain separation: the zero byte distinguishes leaves from internal nodes, whose input starts with a letter.
    digest = hashlib.sha256(struct.pack(">BQQ", 0, segment.offset, segment.length))
    for chunk in archive.chunks(segment):
        digest.update(chunk)
    values = (
        file,
        segment.offset,
        segment.length,
        segment.is_sound(),
        segment.headers.get("warc-target-uri"),
    )
    return dict(zip(LEAF_SCHEMA.names, [*values, digest.digest()]))


def _hash_segments(listing: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    leaves = (
        _build_leaf(file, archive, segment)
        for file, archive in open_archives(listing)
        for segment in archive.segments()
    )
    return batch_rows(leaves, LEAF_SCHEMA)
