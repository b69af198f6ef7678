"""Tests for spatial self-joins and boundary simplification across tiles and heavily overlapping geometries."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.operators.dissolve import dissolve
from landweave.operators.layers import add_part_counts
from landweave.operators.shared_borders import simplify_coverage
from landweave.operators.tiling import materialize_with_bounds
from landweave.plans.adjacency import compute_hops_to_open_access
from landweave.schemas import GEOMETRY
from landweave.settings import TILE_BYTES
from landweave.sources.scratch import materialize
from tests import planar
from tests.operators.landscapes import pile
from tests.register import frame, rings_by_key

LAYER_SCHEMA = f"id long, {GEOMETRY} binary"
DISTANCE = 2e-4


@pytest.fixture(scope="module")
def rectangles() -> list[bytes]:
    scattered = [
        planar.grid_box(x, y, x + 0.8, y + 0.5)
        for x, y in np.random.default_rng(3).uniform(0, 25, (400, 2))
    ]
    densified = planar.polygon(
        planar.grid_to_degrees(
            [*((x, 12) for x in np.linspace(0, 25, 6000)), (25, 14), (0, 14)]
        )
    )
    return [*scattered, *pile(330, 3, 3), densified]


@pytest.fixture(scope="module")
def all_near_pairs(rectangles) -> list[tuple]:
    boxes = np.array([planar.bounds(planar.parse(shape)) for shape in rectangles])
    gaps = np.maximum(
        boxes[:, None, :2] - boxes[:, 2:], boxes[:, :2] - boxes[:, None, 2:]
    ).clip(0)
    return [
        (a, b)
        for a, b in np.argwhere(np.linalg.norm(gaps, axis=2) <= DISTANCE).tolist()
        if a < b
    ]


@pytest.fixture
def boxed(spark, rectangles, configure):
    configure(TILE_BYTES, 2400)
    return materialize_with_bounds(
        frame(spark, enumerate([*rectangles, None, planar.multi()]), LAYER_SCHEMA)
    )


def dissolve_layer(layer_df):
    dissolved_df = dissolve(layer_df.withColumn("everything", F.lit(1)), ["everything"])
    return add_part_counts(dissolved_df).withColumn("area", geo.area(GEOMETRY)).first()


def test_simplify_coverage_introduces_no_gaps_or_overlaps(spark, configure):
    configure(TILE_BYTES, 160_000)
    x = np.linspace(0, 40, 1500)
    rng = np.random.default_rng(4)
    lines = [
        list(zip(x, row + 0.3 * np.sin(x + row) + rng.normal(0, 0.01, len(x))))
        for row in range(7)
    ]
    strips = [
        planar.polygon(planar.grid_to_degrees(lower + upper[::-1]))
        for lower, upper in zip(lines, lines[1:])
    ]
    simplified_df = materialize(
        simplify_coverage(frame(spark, enumerate(strips), LAYER_SCHEMA), ["id"])
    )
    vertex_count, area = simplified_df.agg(
        F.sum(geo.vertices(GEOMETRY)), F.sum(geo.area(GEOMETRY))
    ).first()
    dissolved = dissolve_layer(simplified_df)
    assert vertex_count < 0.1 * len(strips) * 2 * len(x)
    assert (dissolved.polygons, dissolved.holes, dissolved.area) == (
        1,
        0,
        pytest.approx(area, rel=1e-12),
    )


def test_duplicate_polygons_simplify_identically_to_single_polygon(spark, configure):
    configure(TILE_BYTES, 40_000)
    angles = np.linspace(0, 2 * np.pi, 100, endpoint=False)
    ring = planar.grid_to_degrees(
        np.column_stack([np.cos(angles), 0.9 * np.sin(angles + 0.1)])
    )
    # The duplicates vary in start vertex and winding order.
    duplicates = [
        planar.polygon((ring[n % 100 :] + ring[: n % 100])[:: (-1) ** (n // 100)])
        for n in range(400)
    ]
    (expected,) = rings_by_key(
        simplify_coverage(frame(spark, [(0, duplicates[0])], LAYER_SCHEMA), ["id"]),
        "id",
    ).values()
    assert len(expected[0][0]) < 25
    actual = rings_by_key(
        simplify_coverage(frame(spark, enumerate(duplicates), LAYER_SCHEMA), ["id"]),
        "id",
    )
    assert list(actual.values()) == [expected] * 400
