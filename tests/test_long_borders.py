"""Boundary comparisons check only nearby segments rather than all segment pairs."""

import time

import pytest
from landweave.functions import geometry as geo
from tests.planar import box, multi, polygon
from tests.register import frame

SNAP_TOLERANCE = 1e-9


def test_overlay_finds_all_intersections_with_sawtooth_boundary(spark):
    num_teeth = 500
    sawtooth = polygon(
        [
            *((x, 2 * (x % 2)) for x in range(2 * num_teeth + 1)),
            (2 * num_teeth, -1),
            (0, -1),
        ]
    )
    df = frame(
        spark, [(sawtooth, box(0, 1, 2 * num_teeth, 3))], "saw binary, bar binary"
    )
    actual = df.select(geo.measure(geo.intersection("saw", "bar"))).first()[0]
    assert (actual.polygons, actual.area) == (num_teeth, pytest.approx(num_teeth / 2))
