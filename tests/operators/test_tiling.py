"""Tests that tiles stay within their byte budget and include every intersecting geometry."""

from landweave.operators.tiling import (
    ROW_OVERHEAD_BYTES,
    assign_tiles,
    materialize_with_bounds,
)
from landweave.schemas import GEOMETRY
from landweave.settings import BROADCAST_ROWS
from tests import planar
from tests.operators.landscapes import patchwork, pile
from tests.register import frame, group_rows, collect_rows

HOME_TILE_PREDICATE = "box.xmin >= tile.xmin AND box.xmin < tile.xmax AND box.ymin >= tile.ymin AND box.ymin < tile.ymax"


def test_assign_tiles_handles_dense_clusters_outliers_and_overlaps(spark, configure):
    configure(BROADCAST_ROWS, 0)
    tile_bytes = 8000
    shapes = [
        *patchwork(30),
        *pile(400, 5, 5),
        planar.grid_box(4000, 4000, 4001, 4001),
        planar.grid_box(-50, -50, 90, 90),
    ]
    layer_df = frame(
        spark, enumerate([*shapes, None, planar.multi()]), f"id long, {GEOMETRY} binary"
    )
    tiling = assign_tiles(materialize_with_bounds(layer_df), [], tile_bytes)
    rows = collect_rows(
        tiling.rows.selectExpr("*", f"{HOME_TILE_PREDICATE} AS at_home")
    )

    assert tiling.divided and tiling.most_salts > 1
    assert sorted(row["id"] for row in rows if row["at_home"]) == list(
        range(len(shapes))
    )
    assert len(rows) < 4 * len(shapes)
    for tile_rows in group_rows(rows, "tile_id", "salt").values():
        assert (
            sum(len(row[GEOMETRY]) + ROW_OVERHEAD_BYTES for row in tile_rows)
            < 1.5 * tile_bytes
        )
    boxes_by_id = {row["id"]: row["box"] for row in rows}
    for tile_rows in group_rows(rows, "tile_id").values():
        tile = tile_rows[0]["tile"]
        intersecting_ids = {
            shape_id
            for shape_id, box in boxes_by_id.items()
            if all(
                box[f"{axis}min"] <= tile[f"{axis}max"]
                and box[f"{axis}max"] >= tile[f"{axis}min"]
                for axis in "xy"
            )
        }
        assert intersecting_ids <= {row["id"] for row in tile_rows}
