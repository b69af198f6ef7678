"""Test that gap closing on a known geometry removes slivers and added vertices but preserves wider gaps and holes."""

import numpy as np
import pytest

from landweave.cli import find_query
from landweave.schemas import GEOMETRY
from tests import planar
from tests.register import collect_rows, write_register

TOLERANCE = 0.00001


def ring(*bounds: float) -> np.ndarray:
    """Build a rectangular ring from bounds given in multiples of ``TOLERANCE``."""
    return np.array(planar.corners(*bounds)) * TOLERANCE + (-120.3, 38.2)


POND = ring(5, 5, 15, 25)
SLIVER = ring(20, 3, 21.5, 27)
FAR_PARCEL = ring(64, 0, 84, 30)
WEST = ring(0, 0, 30, 30)
EAST = ring(31, 0, 61, 30)
PARCELS = [
    planar.polygon(WEST, POND, SLIVER),
    planar.polygon(EAST),
    planar.polygon(FAR_PARCEL),
]
GAP_CLOSED_GEOMETRY = planar.multi(
    planar.polygon(ring(0, 0, 61, 30), POND), planar.polygon(FAR_PARCEL)
)


@pytest.mark.parametrize("name", ["build_superunits", "fill_release_slivers"])
def test_closes_only_narrow_gaps_and_holes(spark, tmp_path, name):
    tables = {
        "holding": [(index, index, 0, shape) for index, shape in enumerate(PARCELS)],
        "land_unit": [
            (index, "Park", "Open Access", 1, 1) for index in range(len(PARCELS))
        ],
        "agency": [(1, "Agency")],
    }
    (row,) = collect_rows(find_query(name)(spark, write_register(tmp_path, tables)))
    actual = planar.parse(row[GEOMETRY])
    expected = planar.parse(GAP_CLOSED_GEOMETRY)
    assert sum(map(planar.ring_acres, PARCELS)) < 0.98 * planar.ring_acres(
        GAP_CLOSED_GEOMETRY
    )
    assert row["closed_acres"] == pytest.approx(
        planar.ring_acres(GAP_CLOSED_GEOMETRY), rel=0.003
    )
    assert (
        sorted(map(len, actual)) == [1, 2]
        and len(planar.points(actual)) <= len(planar.points(expected)) + 1
    )
    for source, target in ((actual, expected), (expected, actual)):
        assert (
            planar.distances_to_border(planar.points(source), target).max()
            < 2 * TOLERANCE
        )
