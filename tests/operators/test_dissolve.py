"""Tests that dissolving a group gives the same result with and without tiling."""

import pytest
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.operators.closing import (
    close_gaps,
    dissolve_tolerant,
    union_with_margins,
)
from landweave.operators.dissolve import (
    dissolve,
    dissolve_clean,
    dissolve_to_polygons,
    find_dissolved_holes,
    union_by_group,
)
from landweave.operators.layers import (
    TOLERANCE,
    add_exact_acres,
    add_part_counts,
    repair_layer,
    shrink_and_simplify,
)
from landweave.operators.net_area import net_acres
from landweave.schemas import GEOMETRY
from landweave.settings import ROW_BYTES, TILE_BYTES
from landweave.sources.scratch import materialize
from tests import planar
from tests.odd_rows import BOW_TIE
from tests.operators.landscapes import comb, patchwork, pile
from tests.register import (
    assert_rows,
    frame,
    select_columns,
    rings_by_key,
    collect_rows,
)

GROUPS = {
    "patchwork": [*patchwork(28), BOW_TIE, None],
    None: patchwork(14, share=0.45, seed=1),
    "comb": comb(50),
    "pile": pile(70),
    "copies": [planar.grid_box(0, 0, 1, 1)] * 1500,
    "nulls": [None] * 300,
    "empties": [None, planar.multi()] * 150,
    "light": patchwork(2, share=1),
}


@pytest.fixture(scope="module")
def layer(spark):
    rows = [(name, 1, shape) for name, shapes in GROUPS.items() for shape in shapes]
    return materialize(frame(spark, rows, f"name string, rows int, {GEOMETRY} binary"))


@pytest.fixture(scope="module")
def whole(layer):
    return materialize(dissolve_clean(layer, ["name"], ["rows"]))


def outlines(dissolved_df) -> list[dict]:
    return collect_rows(
        add_part_counts(add_exact_acres(dissolved_df)).withColumn(
            "invalid", geo.is_invalid(GEOMETRY)
        )
    )


def test_untiled_union_matches_reference(whole):
    expected = [
        {"name": name, "rows": len(shapes), "invalid": False}
        | {
            "acres": (
                planar.covered_acres([planar.parse(shape) for shape in set(shapes)])
                if any(shapes)
                else None
            )
        }
        for name, shapes in GROUPS.items()
    ]
    assert_rows(outlines(whole), expected, "name")


def test_tiled_union_matches_untiled_geometry(layer, whole, configure):
    def collect_canonical(dissolved_df):
        return collect_rows(dissolved_df.withColumn(GEOMETRY, geo.canonical(GEOMETRY)))

    configure(TILE_BYTES, 4000)
    assert_rows(
        collect_canonical(dissolve_clean(layer, ["name"], ["rows"])),
        collect_canonical(whole),
        "name",
    )


def test_union_is_independent_of_row_order_and_idempotent(layer, whole):
    assert_rows(
        dissolve_clean(layer.orderBy(F.xxhash64(GEOMETRY)), ["name"], ["rows"]),
        collect_rows(whole),
        "name",
    )
    assert_rows(dissolve(whole, ["name"], ["rows"]), collect_rows(whole), "name")


def test_incremental_union_matches_full_recompute(layer, whole):
    added_df = frame(
        layer.sparkSession,
        [("patchwork", 1, planar.grid_box(5, 5, 12, 12))],
        layer.schema,
    )
    expected = outlines(dissolve_clean(layer.unionByName(added_df), ["name"]))
    assert_rows(
        outlines(dissolve(whole.unionByName(added_df), ["name"])),
        [
            select_columns(row, "name", "acres", "polygons", "holes", "invalid")
            for row in expected
        ],
        "name",
    )


def test_find_dissolved_holes_matches_holes_of_full_union(layer, whole, configure):
    configure(TILE_BYTES, 8000)
    expected = whole.select("name", F.explode(geo.holes(GEOMETRY)).alias(GEOMETRY))
    actual, expected = (
        collect_rows(holes_df.select("name", geo.canonical(GEOMETRY).alias("hole")))
        for holes_df in (find_dissolved_holes(layer, ["name"], repair_layer), expected)
    )
    assert len(expected) > 50
    assert_rows(actual, expected, "name", "hole")


def test_dissolve_to_polygons_preserves_holes(layer, whole, configure):
    configure(TILE_BYTES, 8000)
    expected = whole.select("name", F.explode(geo.polygons(GEOMETRY)).alias(GEOMETRY))
    actual, expected = (
        collect_rows(tracts_df.select("name", geo.canonical(GEOMETRY).alias("tract")))
        for tracts_df in (dissolve_to_polygons(layer, ["name"], repair_layer), expected)
    )
    assert_rows(actual, expected, "name", "tract")


def test_tiled_net_acres_match_dissolved_area(layer, whole, configure):
    configure(TILE_BYTES, 4000)
    expected = [
        select_columns(row, "name", "rows")
        | {"net_acres": row["acres"] and pytest.approx(row["acres"], rel=1e-8)}
        for row in outlines(whole)
    ]
    assert_rows(net_acres(layer, ["name"], ["rows"], repair_layer), expected, "name")


def test_tiled_net_acres_account_for_projection_of_long_edges(spark, configure):
    # After projection, the strip's straight edge passes about 140 metres north of the small parcels that overlap it.
    strip = planar.box(-120.5, 38, -119.5, 38.01)
    origins = [
        (-120 + x / 2500, 37.999 + y / 2500) for x in range(3) for y in range(40)
    ]
    shapes = [strip, *(planar.box(x, y, x + 0.0003, y + 0.0003) for x, y in origins)]
    df = frame(spark, [(1, shape) for shape in shapes], f"id int, {GEOMETRY} binary")
    untiled_acres = net_acres(df, ["id"]).first().net_acres
    configure(TILE_BYTES, 2000)
    assert net_acres(df, ["id"]).first().net_acres == pytest.approx(
        untiled_acres, rel=1e-6
    )


@pytest.mark.parametrize("merge", [close_gaps, dissolve_tolerant])
def test_tiled_buffer_matches_untiled_buffer(layer, whole, configure, merge):
    shapes_df = whole.unionByName(layer.where("name IN ('nulls', 'empties', 'pile')"))
    untiled_rows = collect_rows(merge(shapes_df, ["name"]))
    configure(TILE_BYTES, 32_000)
    tiled_df = materialize(merge(shapes_df, ["name"]))
    assert_rows(
        tiled_df,
        [select_columns(row, *row.keys() - {GEOMETRY}) for row in untiled_rows],
        "name",
    )
    assert tiled_df.where(geo.is_invalid(GEOMETRY)).isEmpty()
    assert rings_by_key(tiled_df, "name") == rings_by_key(untiled_rows, "name")


def test_close_gaps_equals_buffer_then_shrink_and_simplify(whole):
    two_step_df = shrink_and_simplify(dissolve_tolerant(whole, ["name"]))
    assert rings_by_key(two_step_df, "name") == rings_by_key(
        close_gaps(whole, ["name"]), "name"
    )


def test_intermediate_row_sizes_stay_bounded_when_connected_unit_quadruples(
    spark, configure
):
    tile_bytes, outline_bytes = 16_000, []
    configure(TILE_BYTES, tile_bytes)
    for num_teeth in (40, 80):
        unit_df = frame(
            spark,
            [(1, shape) for shape in comb(num_teeth)],
            f"id int, {GEOMETRY} binary",
        )
        unions = union_by_group(unit_df, ["id"]).stored()
        dissolved = unions.outlines()
        margin_unions = union_with_margins(unions.heavy_parts(), ["id"], TOLERANCE)
        for shapes_df in (unions.tiled, unions.heavy_parts(), margin_unions.tiled):
            assert shapes_df.agg(F.max(F.length(GEOMETRY))).first()[0] < tile_bytes
        assert dissolved.runs.agg(F.max(F.length("points"))).first()[0] < 4 * tile_bytes
        (row,) = outlines(dissolved.rows())
        assert (row["polygons"], row["holes"], row["invalid"]) == (1, 0, False)
        outline_bytes.append(len(row[GEOMETRY]))
    assert outline_bytes[1] > 3.5 * outline_bytes[0] > 5 * tile_bytes


def test_oversized_geometry_error_includes_group_key(layer, configure):
    configure(TILE_BYTES, 8000)
    configure(ROW_BYTES, 10_000)
    with pytest.raises(
        Exception, match='"name":"patchwork"} has more than 10000 bytes'
    ):
        dissolve_clean(
            layer.where("name IN ('patchwork', 'pile', 'light')"), ["name"]
        ).collect()


def test_closes_only_gaps_narrower_than_twice_the_tolerance(spark):
    rows = [
        (gap, planar.box(west, 38, east, 38.01))
        for gap in (1, 3)
        for west, east in ((-120, -119.99), (-119.99 + gap * 1e-5, -119.98))
    ]
    closed = outlines(
        close_gaps(frame(spark, rows, f"gap int, {GEOMETRY} binary"), ["gap"])
    )
    assert_rows(
        closed,
        [
            {"gap": 1, "polygons": 1, "vertices": 5},
            {"gap": 3, "polygons": 2, "vertices": 10},
        ],
        "gap",
    )
