"""Spatial partitioning of large geometry groups into tiles that each fit in a task.

Every group starts as one unbounded tile. A tile whose WKB size exceeds the byte limit is
recursively subdivided by a grid over its contents, so tiles are small only where data is dense.
A geometry is replicated to every tile its bounding box intersects. No grid can separate co-located
geometries, so their tile is salted instead. Planning reads only ids, bounding boxes and sizes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.functions import tiles
from landweave.operators.relational import sums_of
from landweave.operators.skew import (
    broadcast_if_small,
    join_lookup,
    estimate_task_count,
)
from landweave.schemas import GEOMETRY
from landweave.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 32
# Target a cell size below the byte limit, so that uneven density rarely needs another pass.
CELLS_PER_TILE_BUDGET = 4
MAX_CELLS_PER_SIDE = 512
# Cells are at least this many times as wide as the average geometry, which limits replication.
SHAPES_PER_CELL_SIDE = 2
# A tile can hold at least this many geometries, regardless of their size.
MIN_SHAPES_PER_TILE = 8
# Tiles that are still oversized at this depth are salted.
MAX_SPLIT_DEPTH = 10

# Offset grids by this fraction of their extent, so that grid lines avoid the round coordinates of real borders.
GRID_OFFSET = 0.000_314_159
GRID_FIELDS = ("start", "span", "cells")
SALT_PAIRS_PER_TASK = 4

WORKING_COLUMNS = set(
    "area box grid piece points region ring row_no run salt salts tile tile_id tract".split()
)


@dataclass(frozen=True)
class Tiling:
    """Tiled rows with their ``box``, ``tile``, ``tile_id``, ``salts`` (the tile's salt count) and ``salt``."""

    rows: DataFrame
    divided: bool
    most_salts: int
    wkb_bytes: int

    @property
    def tasks(self) -> int:
        """The estimated number of tasks needed to process the tiles."""
        return estimate_task_count(self.rows.sparkSession, self.wkb_bytes)

    def shuffled(self) -> DataFrame:
        """Return the rows repartitioned by tile and salt."""
        return self.rows.repartition(self.tasks, "tile_id", "salt")

    def meetings(self, keys: Sequence[str], member: Column) -> DataFrame:
        """Collect one bounded batch of ``members`` per ``region``, such that any two rows of a tile share a batch.

        An unsalted tile is a single batch. A salted tile has one batch per pair of salts, ``low`` and ``high``.
        """
        paired = self.rows.withColumn(
            "_other", F.expr("explode(sequence(0, salts - 1))")
        ).withColumns(
            {
                "_member": member,
                "low": F.least("salt", "_other"),
                "high": F.greatest("salt", "_other"),
            }
        )
        num_tasks = max(
            self.tasks, math.comb(self.most_salts + 1, 2) // SALT_PAIRS_PER_TASK
        )
        regions = paired.withColumn(
            "region", F.xxhash64("tile_id", "low", "high")
        ).repartition(num_tasks, "region")
        return regions.groupBy(*keys, "region", "low", "high", "tile").agg(
            F.collect_list("_member").alias("members")
        )


def add_wkb_size(layer: DataFrame) -> DataFrame:
    """Add each row's estimated size as ``wkb_bytes``, unless the column already exists.

    Adding it before a join lets the pass that computes group sizes prune the geometry column.
    """
    if "wkb_bytes" in layer.columns:
        return layer
    return layer.withColumn(
        "wkb_bytes", F.expr(f"coalesce(length({GEOMETRY}), 0) + {ROW_OVERHEAD_BYTES}L")
    )


def split_by_group_size(
    layer: DataFrame,
    keys: Sequence[str],
    max_bytes: int,
    extra_keys: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into small groups, repartitioned by ``keys`` and ``extra_keys``, and oversized groups (or None)."""
    if conflicts := WORKING_COLUMNS.intersection(layer.columns):
        raise ValueError(
            f"Rename the columns {sorted(conflicts)}; tiling uses these names"
        )
    spark = layer.sparkSession
    df = add_wkb_size(layer).withColumn("_group", _group_id(keys))
    sizes = materialize(
        _collapse_small_groups(
            df.groupBy("_group").agg(*sums_of(["wkb_bytes"])), max_bytes, "_group"
        )
    )
    large_count, small_bytes = sizes.selectExpr(
        "count(_group)", "sum(if(_group IS NULL, wkb_bytes, 0))"
    ).first()
    small_df, large_df = df, None
    if large_count and not small_bytes:
        small_df = df.limit(0)
        large_df = df.drop("_group", "wkb_bytes")
    elif large_count:
        large_groups = broadcast_if_small(
            sizes.selectExpr("_group", "true AS is_heavy"), large_count
        )
        flagged = (
            join_lookup(df, large_groups, ["_group"])
            .fillna({"is_heavy": False})
            .drop("_group", "wkb_bytes")
        )
        flagged = materialize(flagged, "is_heavy")
        small_df, large_df = (
            flagged.where(predicate).drop("is_heavy")
            for predicate in ("NOT is_heavy", "is_heavy")
        )
    return (
        small_df.drop("_group", "wkb_bytes").repartition(
            estimate_task_count(spark, small_bytes or 0), *keys, *extra_keys
        ),
        large_df,
    )


def materialize_with_bounds(layer: DataFrame, box: Column | None = None) -> DataFrame:
    """Materialize a layer with the columns required for tiling; ``box`` defaults to each geometry's bounds."""
    box = geo.bounds(GEOMETRY) if box is None else box
    return materialize(
        add_wkb_size(layer).withColumns(
            {"box": box, "row_no": F.monotonically_increasing_id()}
        )
    )


def assign_tiles(
    layer: DataFrame, keys: Sequence[str], max_bytes: int, margin: float = 0.0
) -> Tiling:
    """Tile each group of ``materialize_with_bounds`` rows, also assigning geometries to tiles within ``margin``.

    Rows without a bounding box (null or empty geometries) are dropped.
    """
    df = layer.where("box IS NOT NULL").withColumns(
        {
            "box": tiles.expand_box(F.col("box"), margin) if margin else F.col("box"),
            "wkb_bytes": F.least(
                "wkb_bytes", F.lit(max(1, max_bytes // MIN_SHAPES_PER_TILE))
            ),
            "tile": tiles.unbounded_tile(),
            "tile_id": _group_id(keys),
        }
    )
    for depth in range(MAX_SPLIT_DEPTH + 1):
        tile_stats = materialize(
            _plan_grids(_find_oversized_tiles(df, max_bytes), max_bytes)
        )
        oversized_count, splittable_count, max_salts, total_bytes = (
            tile_stats.selectExpr(
                "count(tile_id)",
                "count_if(grid.x.cells * grid.y.cells > 1)",
                "max(salts)",
                "sum(wkb_bytes)",
            ).first()
        )
        oversized = broadcast_if_small(tile_stats, oversized_count)
        if not splittable_count or depth == MAX_SPLIT_DEPTH:
            break
        df = _subdivide_tiles(df, oversized.select("tile_id", "grid"))
    if oversized_count:
        df = join_lookup(df, oversized.select("tile_id", "salts"), ["tile_id"]).fillna(
            {"salts": 1}
        )
    else:
        df = df.withColumn("salts", F.lit(1))
    salted = df.withColumn("salt", F.expr("int(pmod(xxhash64(row_no), salts))")).drop(
        "wkb_bytes", "row_no"
    )
    return Tiling(salted, depth > 0, max_salts or 1, total_bytes or 0)


def _group_id(keys: Sequence[str]) -> Column:
    """Hash ``keys`` into a group id. Colliding groups are only sized together; their keys still separate them."""
    # Without keys all rows are group 0. A literal would turn the joins on it into nested loop joins.
    return F.xxhash64(*keys) if keys else F.least("wkb_bytes", F.lit(0))


def _collapse_small_groups(
    sizes: DataFrame, max_bytes: int, *columns: str
) -> DataFrame:
    """Keep the rows over ``max_bytes``, and sum the sizes of all others into one row with null ``columns``."""
    group_columns = [
        F.expr(f"if(wkb_bytes > {max_bytes}, {name}, NULL) AS {name}")
        for name in columns
    ]
    return sizes.groupBy(*group_columns).agg(*sums_of(["wkb_bytes"]))


def _find_oversized_tiles(df: DataFrame, max_bytes: int) -> DataFrame:
    """Return each oversized tile's size and ``x`` and ``y`` statistics; a row with a null id totals all others."""
    tile_stats = df.groupBy("tile_id").agg(
        *sums_of(["wkb_bytes"]), _axis_stats("x"), _axis_stats("y")
    )
    return _collapse_small_groups(tile_stats, max_bytes, "tile_id", "x", "y")


def _axis_stats(axis: str) -> Column:
    """Aggregate a tile's boxes along one axis: the ``start`` and ``span`` of their centres, and their mean ``size``."""
    low = f"greatest(box.{axis}min, tile.{axis}min)"
    high = f"least(box.{axis}max, tile.{axis}max)"
    centre = F.expr(f"({low} + {high}) / 2")
    span = F.max(centre) - F.min(centre)
    size = F.expr(f"avg({high} - {low})")
    start = F.min(centre) + GRID_OFFSET * span
    return F.struct(start.alias("start"), span.alias("span"), size.alias("size")).alias(
        axis
    )


def _plan_grids(oversized: DataFrame, max_bytes: int) -> DataFrame:
    """Compute each oversized tile's ``grid`` of nearly square cells, and the ``salts`` it needs if not subdivided."""
    target_cells = f"(wkb_bytes / {max_bytes} * {CELLS_PER_TILE_BUDGET})"
    cell_size = f"greatest(sqrt(x.span * y.span / {target_cells}), x.span / {target_cells}, y.span / {target_cells})"

    def with_cell_count(axis: str) -> Column:
        required_cells = f"ceil(coalesce(try_divide({axis}.span, {cell_size}), 1))"
        max_cells = f"try_divide({axis}.span, {axis}.size * {SHAPES_PER_CELL_SIDE})"
        cells = F.expr(
            f"int(greatest(1, least({required_cells}, {max_cells}, {MAX_CELLS_PER_SIDE})))"
        )
        return F.col(axis).withField("cells", cells).alias(axis)

    salts = F.expr(
        f"if(tile_id IS NULL, 1, int(ceil(wkb_bytes / {max_bytes}))) AS salts"
    )
    return oversized.select(
        "tile_id",
        "wkb_bytes",
        salts,
        F.struct(with_cell_count("x"), with_cell_count("y")).alias("grid"),
    )


def _subdivide_tiles(df: DataFrame, grids: DataFrame) -> DataFrame:
    """Replicate each row of an oversized tile to the grid cells it intersects, which become its new tiles."""
    # Every row reads these fields many times, so they are flattened once per grid.
    fields = {
        f"_{axis}_{name}": F.col(f"grid.{axis}.{name}")
        for axis in "xy"
        for name in GRID_FIELDS
    }
    cells = join_lookup(df, grids.withColumns(fields).drop("grid"), ["tile_id"])
    cells = cells.withColumn("_x", _explode_cell_indices("x")).withColumn(
        "_y", _explode_cell_indices("y")
    )
    tile = tiles.box(
        _grid_line_coordinate("x", "_x", "xmin"),
        _grid_line_coordinate("y", "_y", "ymin"),
        _grid_line_coordinate("x", "_x + 1", "xmax"),
        _grid_line_coordinate("y", "_y + 1", "ymax"),
    )
    return cells.withColumns(
        {"tile": tile, "tile_id": F.xxhash64("tile_id", "_x", "_y")}
    ).drop(*fields, "_x", "_y")


def _explode_cell_indices(axis: str) -> Column:
    """Explode the indices of the cells a box intersects along ``axis``; a tile without a grid yields only 0."""
    start, span, cells = (f"_{axis}_{name}" for name in GRID_FIELDS)
    # Pad the box so that floating-point error can add an extra cell but never miss one.
    epsilon = f"1e-12 * (abs({start}) + {span})"
    first, last = (
        f"int(greatest(0, least({cells} - 1, ({coordinate} - {start}) / {span} * {cells})))"
        for coordinate in (f"box.{axis}min - {epsilon}", f"box.{axis}max + {epsilon}")
    )
    return F.expr(f"explode(if({cells} > 1, sequence({first}, {last}), array(0)))")


def _grid_line_coordinate(axis: str, index: str, bound: str) -> Column:
    """Return the coordinate of the grid line at ``index``; the outermost lines use the tile's own bounds."""
    start, span, cells = (f"_{axis}_{name}" for name in GRID_FIELDS)
    return F.expr(
        f"if({index} > 0 AND {index} < {cells}, {start} + ({index}) * {span} / {cells}, tile.{bound})"
    )
