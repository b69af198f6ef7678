"""Tests for unit suggestions against brute-force distances from each orphan parcel to each assigned parcel."""

from collections import Counter

import numpy as np

from landweave.plans.adjacency import suggest_units_for_orphans
from landweave.schemas import HOLDING, LAND_UNIT
from tests import planar
from tests.operators.landscapes import patchwork
from tests.register import assert_rows, frame


def distance_in_metres(*shapes: bytes) -> float:
    a, b = (
        planar.transform_rings(planar.parse(shape), planar.albers) for shape in shapes
    )
    boundary_distance = min(
        planar.distances_to_border(planar.points(x), y).min()
        for x, y in ((a, b), (b, a))
    )
    return (
        0.0
        if boundary_distance < 500 and planar.within(a, b, 0.01)
        else boundary_distance
    )


def test_suggests_most_common_unit_among_nearest_neighbours(spark):
    rng = np.random.default_rng(0)
    scattered = [
        planar.grid_box(x, y, x + 1, y + 1)
        for x, y in rng.uniform(-2000, 2000, (40, 2))
    ]
    shapes = [
        *patchwork(9),
        *patchwork(9)[:10],
        *scattered,
        planar.grid_box(-9, -9, -1, -1),
    ]
    assigned = [
        (i, int(rng.integers(6)), 0, shape) for i, shape in enumerate(shapes) if i % 4
    ]
    orphans = [
        (i, (None, 99)[i % 8 // 4], 0, shapes[i]) for i in range(0, len(shapes), 4)
    ]
    orphans.append((-1, None, 0, planar.grid_box(-5, -5, -4, -4)))
    expected = [
        {"holding_id": holding_id, "distance_m": None, "suggested_unit_id": None}
        for holding_id in (-2, -3)
    ]
    for holding_id, unit_id, _, shape in orphans:
        distances = [distance_in_metres(shape, parcel[3]) for parcel in assigned]
        votes = Counter(
            parcel[1]
            for parcel, distance in zip(assigned, distances)
            if distance <= min(distances) + 2
        )
        suggestion = {
            "suggested_unit_id": max(sorted(votes), key=votes.get),
            "candidate_units": len(votes),
        }
        expected.append(
            {
                "holding_id": holding_id,
                "unit_id": unit_id,
                "distance_m": min(distances),
                **suggestion,
            }
        )
    empty_parcels = [(-2, None, 0, None), (-3, 99, 0, planar.multi()), (-4, 1, 0, None)]
    units_df = frame(spark, [(unit,) for unit in range(6)], LAND_UNIT)
    assert_rows(
        suggest_units_for_orphans(
            frame(spark, assigned + orphans + empty_parcels, HOLDING), units_df
        ),
        expected,
        "holding_id",
    )
