"""Repairs modify a geometry if and only if it is invalid under OGC rules, and the validity check is fast."""

import random
import time

from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from tests.planar import corners, multi, polygon
from tests.register import frame


def test_long_shell_with_many_holes_is_validated_quickly(spark):
    num_holes = 40_000
    shell = [*((x / 8, 0) for x in range(8 * num_holes + 1)), (num_holes, 3), (0, 3)]
    geom = polygon(
        shell, *(corners(x + 0.25, 1, x + 0.75, 2) for x in range(num_holes))
    )
    df = frame(spark, [(geom,)], "shape binary")
    assert df.select(geo.measure("shape")["holes"]).first()[0] == num_holes
    start_time = time.monotonic()
    assert df.select(geo.repair("shape") == F.col("shape")).first()[0]
    assert time.monotonic() - start_time < 10


def test_make_valid_changes_random_geometries_iff_invalid(spark):
    rng = random.Random(0)

    def make_ring() -> list:
        """Generate a random ring on a coarse grid so that rings often touch, nest, cross or degenerate."""
        x = rng.randrange(9)
        y = rng.randrange(9)
        size = rng.choice([2, 3, 6])
        if rng.random() < 0.3:
            return corners(x, y, x + size - 1, y + size - 1)
        return [
            (x + rng.randint(0, size), y + rng.randint(0, size))
            for _ in range(rng.choice([3, 3, 3, 4, 6]))
        ]

    def make_polygon() -> bytes:
        if rng.random() < 0.5:
            return polygon(make_ring())
        return polygon(
            corners(0, 0, 11, 11), *(make_ring() for _ in range(rng.randrange(4)))
        )

    rows = [
        (multi(*(make_polygon() for _ in range(rng.choice([1, 1, 2, 3])))),)
        for _ in range(40_000)
    ]
    is_unchanged = (geo.make_valid("shape") == F.col("shape")).alias("kept")
    result_df = (
        frame(spark, rows, "shape binary")
        .select(geo.is_invalid("shape"), is_unchanged)
        .distinct()
    )
    assert set(map(tuple, result_df.collect())) == {(False, True), (True, False)}
