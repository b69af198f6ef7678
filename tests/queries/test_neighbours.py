"""Test overlap, adjacency, connected component and shortest path queries against brute-force checks of nearby pairs."""

from collections import Counter, defaultdict

import pytest

from landweave.queries import neighbours
from landweave.settings import TILE_BYTES
from tests import planar
from tests.register import assert_rows, write_register


@pytest.fixture(autouse=True)
def several_tiles(configure):
    configure(TILE_BYTES, 20_000)


@pytest.fixture(scope="module")
def beside(register) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for a, b in register.adjoining:
        adjacency[a["holding_id"]].add(b["holding_id"])
        adjacency[b["holding_id"]].add(a["holding_id"])
    return adjacency


def group_holdings_by_hops(start_id: int, adjacency: dict[int, set[int]]):
    """Yield the set of holding IDs at each level of a breadth-first search from ``start_id``."""
    visited, frontier = set(), {start_id}
    while frontier:
        yield frontier
        visited |= frontier
        frontier = (
            set().union(*(adjacency[holding_id] for holding_id in frontier)) - visited
        )


def test_holding_overlaps(spark, data_dir, register):
    pairs = [
        {
            "holding_a": a["holding_id"],
            "holding_b": b["holding_id"],
            "unit_a": a["unit_id"],
            "unit_b": b["unit_id"],
            "same_unit": a["unit_id"] is not None and a["unit_id"] == b["unit_id"],
            "overlap_m2": planar.covered_acres([a["shape"]], [b["shape"]])
            * planar.SQUARE_METRES_PER_ACRE,
        }
        for a, b in register.adjoining
    ]
    expected = [pair for pair in pairs if pair["overlap_m2"] >= 1]
    assert_rows(
        neighbours.holding_overlaps(spark, data_dir),
        expected,
        "holding_a",
        "holding_b",
        slack=0.1,
    )


def test_unit_neighbors(spark, data_dir, register):
    unit_pairs = [
        (a["unit_id"], b["unit_id"])
        for a, b in register.adjoining
        if a["has_unit"] and b["has_unit"]
    ]
    comparison_cols = {
        "same_name": "sub_name",
        "same_manager": "mng_ag_id",
        "same_access": "access_typ",
    }
    expected = [
        {"unit_a": a, "unit_b": b, "contacts": contacts}
        | {
            name: register.units[a][column] == register.units[b][column]
            for name, column in comparison_cols.items()
        }
        for (a, b), contacts in Counter(
            (min(pair), max(pair)) for pair in unit_pairs
        ).items()
        if a != b
    ]
    assert_rows(
        neighbours.unit_neighbors(spark, data_dir), expected, "unit_a", "unit_b"
    )


def test_contiguous_blocks(spark, data_dir, register, beside):
    unit_by_holding = {
        parcel["holding_id"]: parcel["unit_id"] for parcel in register.land
    }
    expected = []
    for holding_id in unit_by_holding:
        block = set().union(*group_holdings_by_hops(holding_id, beside))
        block_units = set(map(unit_by_holding.get, block)) - {None}
        totals = {
            "block_id": min(block),
            "block_holdings": len(block),
            "block_units": len(block_units),
        }
        expected.append({"holding_id": holding_id} | totals)
    assert_rows(neighbours.contiguous_blocks(spark, data_dir), expected, "holding_id")


def test_hops_to_open_access(spark, data_dir, register, beside):
    open_access_ids = {
        parcel["holding_id"]
        for parcel in register.land
        if parcel["access_typ"] == "Open Access"
    }
    expected = []
    for holding_id in (parcel["holding_id"] for parcel in register.land):
        levels = enumerate(group_holdings_by_hops(holding_id, beside))
        matches = (
            (hops, min(frontier & open_access_ids))
            for hops, frontier in levels
            if frontier & open_access_ids
        )
        hops, nearest_id = next(matches, (None, None))
        expected.append(
            {"holding_id": holding_id, "steps": hops, "open_holding_id": nearest_id}
        )
    assert_rows(neighbours.hops_to_open_access(spark, data_dir), expected, "holding_id")


def test_distinguishes_slivers_from_wide_and_tiny_holes(spark, tmp_path):
    def make_polygon_with_holes(x_offset: int, *holes: tuple) -> bytes:
        rings = [planar.corners(0, 0, 4, 4), *(planar.corners(*hole) for hole in holes)]
        return planar.polygon(
            *(
                planar.grid_to_degrees([(x_offset + x, y) for x, y in ring])
                for ring in rings
            )
        )

    holdings = [
        (
            1,
            1,
            0,
            make_polygon_with_holes(
                0, (1, 1, 2, 2), (3, 3, 3.005, 3.005), (1, 3, 2, 3.5)
            ),
        ),
        (2, 1, 1, planar.grid_box(1, 1.01, 2, 2)),
        (3, 2, 0, make_polygon_with_holes(10, (1, 1, 2, 2))),
        (4, None, 0, make_polygon_with_holes(20, (1, 1, 2, 1.01))),
    ]
    result = neighbours.unit_sliver_holes(
        spark, write_register(tmp_path, {"holding": holdings})
    )
    sliver_m2 = (
        planar.ring_acres(planar.grid_box(1, 1, 2, 1.01))
        * planar.SQUARE_METRES_PER_ACRE
    )
    assert_rows(
        result,
        [{"unit_id": 1, "slivers": 1, "sliver_m2": sliver_m2, "other_holes": 1}],
        "unit_id",
    )
