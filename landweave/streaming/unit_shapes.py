"""Incremental maintenance of dissolved unit geometries. Cost scales with the edits, not the table size.

The job indexes each parcel under every cell of a fixed grid that its bounding box intersects.
Small units are re-dissolved from their parcels with a single shuffle. For large units, the job also
stores the union within each cell. An edit recomputes only the affected cells; the unit's geometry is
then stitched together from the stored unions, without an overlay.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.functions import tiles
from landweave.operators.dissolve import (
    Unions,
    dissolve_clean,
    summarize_heavy_groups,
    aggregate_union,
)
from landweave.operators.edits import get_edited_ids
from landweave.operators.layers import repair_layer
from landweave.operators.relational import distinct_keys, union_by_name, sums_of
from landweave.operators.skew import (
    broadcast_if_small,
    join_lookup,
    estimate_task_count,
)
from landweave.operators.tiling import GRID_OFFSET, split_by_group_size, add_wkb_size
from landweave.plans.changes import (
    drop_tombstones,
    init_edit_metadata,
    get_unapplied_edits,
)
from landweave.schemas import GEOMETRY, UNIT_KEY
from landweave.settings import TILE_BYTES
from landweave.sources.scratch import materialize, scratch_scope
from landweave.sources.store import Tag
from landweave.sources.tables import Tables
from landweave.streaming.batches import StreamJob

# About five kilometres. A job's stored tables are only valid for the cell size they were created with.
CELL_DEGREES = 0.05
CELL_KEY = [*UNIT_KEY, "cell_x", "cell_y"]
ENTRY_KEY = [*CELL_KEY, "holding_id"]


class UnitShapes(StreamJob):
    """Maintains one dissolved geometry per unit and cff flag in the 'unit_shapes' table."""

    def __init__(self, tables: Tables, out: str):
        super().__init__(tables, out)
        self.places = self.bucketed("places", "holding_id").seed(
            _with_extent(init_edit_metadata(tables.holding)).drop(GEOMETRY)
        )
        self.entries = self.bucketed("entries", *CELL_KEY).seed(
            _build_cell_entries(_with_extent(tables.holding))
        )
        # Cumulative WKB bytes added to each cell, which give an upper bound on each unit's size.
        self.weights = self.bucketed("weights", *UNIT_KEY).seed(
            _bytes_per_cell(self.entries.read())
        )
        self.cells, self.shapes = self.bucketed("cells", *UNIT_KEY), self.table(
            "unit_shapes"
        )
        if not self.shapes.exists():
            with scratch_scope():
                self.shapes.replace(self._first_shapes())

    def apply(self, batch: DataFrame, tag: Tag) -> None:
        changes_df = materialize(
            _with_extent(
                get_unapplied_edits(self.places.lookup(get_edited_ids(batch)), batch)
            )
        )
        new_entries = _build_cell_entries(drop_tombstones(changes_df))
        old_keys = _build_cell_entries(
            drop_tombstones(changes_df.select("before.*", GEOMETRY))
        ).select(ENTRY_KEY)
        deleted_keys = join_lookup(
            old_keys, new_entries, ENTRY_KEY, "left_anti", nulls_match=True
        )
        self.entries.merge(
            union_by_name(new_entries, deleted_keys),
            ENTRY_KEY,
            delete="holdings IS NULL",
            tag=tag,
        )
        self.weights.append(_bytes_per_cell(new_entries), tag)
        affected_cells = union_by_name(new_entries, old_keys).select(CELL_KEY)
        self.shapes.merge(
            self._changed_shapes(affected_cells, tag), UNIT_KEY, "holdings IS NULL", tag
        )
        # Merge places last: until then, a replayed batch yields the same changes.
        self.places.merge(changes_df, ["holding_id"], tag=tag)

    def result(self) -> DataFrame:
        return self.shapes.read_in_place()

    def _first_shapes(self) -> DataFrame:
        """Compute the initial unit geometries. Also writes the per-cell unions of large units."""
        unit_sizes = self.weights.read().groupBy(UNIT_KEY).agg(*sums_of(["wkb_bytes"]))
        is_large = F.col("wkb_bytes") > TILE_BYTES.of(self.tables.spark)
        large_count, small_bytes = unit_sizes.agg(
            F.count_if(is_large), F.sum(F.when(~is_large, F.col("wkb_bytes")))
        ).first()
        large_units = broadcast_if_small(
            unit_sizes.where(is_large).select(UNIT_KEY), large_count
        )
        large_df, small_df = (
            join_lookup(
                self.entries.read(), large_units, UNIT_KEY, how, nulls_match=True
            )
            for how in ("left_semi", "left_anti")
        )
        self.cells.replace(dissolve_clean(large_df, CELL_KEY, ["holdings"]))
        return union_by_name(
            _dissolve_large_units(self.cells.read()),
            _dissolve_small_units(small_df, small_bytes),
        )

    def _changed_shapes(self, affected_cells: DataFrame, tag: Tag) -> DataFrame:
        """Recompute one row per unit with an affected cell; ``holdings`` is null if the unit has none left."""
        cells = materialize(self._cells_around(affected_cells))
        large_count, small_bytes = cells.selectExpr(
            "count_if(large)", "sum(if(large, 0, wkb_bytes))"
        ).first()
        small_unit_cells = cells.where("NOT large").select(CELL_KEY)
        small_shapes = _dissolve_small_units(
            union_by_name(self.entries.lookup(small_unit_cells), small_unit_cells),
            small_bytes,
        )
        if not large_count:
            return small_shapes
        stale_cells = cells.where("large AND (touched OR NOT stored)").select(CELL_KEY)
        cell_unions = dissolve_clean(
            union_by_name(self.entries.lookup(stale_cells), stale_cells),
            CELL_KEY,
            ["holdings"],
        )
        self.cells.merge(cell_unions, CELL_KEY, "holdings IS NULL", tag)
        units = distinct_keys(stale_cells, UNIT_KEY)
        return union_by_name(
            join_lookup(
                units,
                _dissolve_large_units(self.cells.lookup(units)),
                UNIT_KEY,
                nulls_match=True,
            ),
            small_shapes,
        )

    def _cells_around(self, affected_cells: DataFrame) -> DataFrame:
        """Return all cells of the affected units, flagged ``touched`` if edited and ``stored`` if a union exists.

        A unit is ``large`` once its size exceeds ``TILE_BYTES``, and for as long as it has stored unions to maintain.
        """
        units = distinct_keys(affected_cells, UNIT_KEY)
        cell_metadata = union_by_name(
            self.weights.lookup(units),
            self.cells.lookup(units).selectExpr(*CELL_KEY, "true AS stored"),
            affected_cells.withColumn("touched", F.lit(True)),
        )
        flags = [(F.count(name) > 0).alias(name) for name in ("stored", "touched")]
        cells = cell_metadata.groupBy(CELL_KEY).agg(*sums_of(["wkb_bytes"]), *flags)
        unit_window = Window.partitionBy(UNIT_KEY)
        exceeds_tile_bytes = F.zeroifnull(
            F.sum("wkb_bytes").over(unit_window)
        ) > TILE_BYTES.of(self.tables.spark)
        return cells.withColumn(
            "large", exceeds_tile_bytes | F.max("stored").over(unit_window)
        )


def _with_extent(parcels: DataFrame) -> DataFrame:
    return parcels.withColumn("extent", geo.bounds(GEOMETRY))


def _build_cell_entries(parcels: DataFrame) -> DataFrame:
    """Explode each parcel that belongs to a unit into one row per grid cell.

    ``holdings`` is 1 only in the parcel's first cell. Parcels without an extent share a single cell.
    """
    df = parcels.where("unit_id IS NOT NULL")
    for axis in "xy":
        cell_range = (
            F.floor(F.zeroifnull(f"extent.{axis}{bound}") / CELL_DEGREES - GRID_OFFSET)
            for bound in ("min", "max")
        )
        df = df.select(
            "*",
            F.posexplode(F.sequence(*cell_range)).alias(f"step_{axis}", f"cell_{axis}"),
        )
    return df.selectExpr(*ENTRY_KEY, GEOMETRY, "int(step_x + step_y = 0) AS holdings")


def _bytes_per_cell(entries: DataFrame) -> DataFrame:
    return add_wkb_size(entries).groupBy(CELL_KEY).agg(*sums_of(["wkb_bytes"]))


def _union_by_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(keys).agg(
        aggregate_union().alias(GEOMETRY), *sums_of(["holdings"])
    )


def _dissolve_small_units(entries: DataFrame, wkb_bytes: int | None) -> DataFrame:
    partitioned_df = entries.drop("holding_id").repartition(
        estimate_task_count(entries.sparkSession, wkb_bytes or 0), *UNIT_KEY
    )
    return _measure_unions(
        Unions(
            UNIT_KEY,
            _union_by_keys(
                _union_by_keys(repair_layer(partitioned_df), CELL_KEY), UNIT_KEY
            ),
        )
    )


def _dissolve_large_units(cells: DataFrame) -> DataFrame:
    light_df, heavy_df = split_by_group_size(
        cells, UNIT_KEY, TILE_BYTES.of(cells.sparkSession)
    )
    unions = Unions(UNIT_KEY, _union_by_keys(light_df, UNIT_KEY))
    if heavy_df is not None:
        cell_bounds = (
            (F.col(f"cell_{axis}") + offset + GRID_OFFSET) * CELL_DEGREES
            for offset in (0, 1)
            for axis in "xy"
        )
        tiled_df = heavy_df.withColumn("tile", tiles.box(*cell_bounds))
        unions = Unions(
            UNIT_KEY,
            unions.light,
            summarize_heavy_groups(heavy_df, UNIT_KEY, ["holdings"]),
            tiled_df,
        )
    return _measure_unions(unions)


def _measure_unions(unions: Unions) -> DataFrame:
    return (
        unions.outlines()
        .measured("acres")
        .rows()
        .select(*UNIT_KEY, "holdings", GEOMETRY, "acres")
    )
