"""Example-based and property-based tests for the geometry functions."""

import zipfile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landweave.functions import build_jar, tiles
from landweave.functions import geometry as geo
from landweave.functions.jvm import JAR_PATH
from landweave.functions.runs import cut_runs, partial_area_square_metres
from landweave.operators.layers import promote_to_multi
from tests import planar
from tests.planar import box, multi, polygon
from tests.register import frame

BOW_TIE = polygon([(0, 0), (3, 2), (3, 0), (0, 1)])
SPIKE = polygon([(0, 0), (2, 0), (2, 2), (1, 2), (1, 3), (1, 2), (0, 2)])
INWARD_LOOP = polygon([(0, 0), (2, 0), (1, 2), (3, 2), (2, 0), (4, 0), (4, 4), (0, 4)])
OVERLAPPING = multi(box(0, 0, 2, 2), box(1, 1, 3, 3))


def value(spark, column):
    return spark.range(1, numPartitions=1).select(column).first()[0]


def union(*geoms):
    return geo.union(F.array(*map(F.lit, geoms)))


CASES = {
    "shared edge": (lambda: union(box(0, 0, 1, 1), box(1, 0, 2, 1)), 2, 1, 0),
    "overlap": (lambda: union(box(0, 0, 2, 2), box(1, 1, 3, 3), None), 7, 1, 0),
    "corner touch": (lambda: union(box(0, 0, 1, 1), box(1, 1, 2, 2)), 2, 2, 0),
    "copy": (lambda: union(box(0, 0, 1, 1), box(0, 0, 1, 1)), 1, 1, 0),
    "frame": (
        lambda: union(
            box(0, 0, 3, 1), box(0, 2, 3, 3), box(0, 1, 1, 2), box(2, 1, 3, 2)
        ),
        8,
        1,
        1,
    ),
    "repaired bow-tie": (lambda: geo.repair(F.lit(BOW_TIE)), 2, 1, 0),
    "rebuilt bow-tie": (lambda: geo.make_valid(F.lit(BOW_TIE)), 2.5, 2, 0),
    "repaired spike": (lambda: geo.repair(F.lit(SPIKE)), 4, 1, 0),
    "repaired loop": (lambda: geo.repair(F.lit(INWARD_LOOP)), 14, 1, 1),
    "rebuilt loop": (lambda: geo.make_valid(F.lit(INWARD_LOOP)), 14, 1, 1),
    "cleaned overlap": (lambda: geo.buffer(F.lit(OVERLAPPING), 0), 7, 1, 0),
    "rebuilt overlap": (lambda: geo.make_valid(F.lit(OVERLAPPING)), 7, 1, 0),
    "collapsed to a line": (
        lambda: geo.repair(F.lit(polygon([(0, 0), (1, 0)]))),
        0,
        0,
        0,
    ),
    "collapsed to a point": (lambda: geo.make_valid(F.lit(polygon([(0, 0)]))), 0, 0, 0),
    "grown": (
        lambda: geo.buffer(F.lit(box(0, 0, 10, 10)), 1),
        140 + 16 * np.sin(np.pi / 16),
        1,
        0,
    ),
    "shrunk": (lambda: geo.buffer(F.lit(box(0, 0, 10, 10)), -1), 64, 1, 0),
    "vanished": (lambda: geo.buffer(F.lit(box(0, 0, 1, 10)), -1), 0, 0, 0),
    "dent": (
        lambda: geo.simplify(
            F.lit(polygon([(0, 0), (5, 0.05), (10, 0), (10, 10), (0, 10)])), 0.1
        ),
        100,
        1,
        0,
    ),
    "touching only": (
        lambda: geo.intersection(F.lit(box(0, 0, 1, 1)), F.lit(box(1, 0, 2, 1))),
        0,
        0,
        0,
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_operations_produce_expected_measurements(spark, case):
    build_geom, area, polygons, holes = CASES[case]
    actual = value(spark, geo.measure(build_geom()))
    assert (actual.area, actual.polygons, actual.holes) == (
        pytest.approx(area),
        polygons,
        holes,
    )


def test_functions_propagate_nulls(spark):
    null = F.lit(None).cast("binary")
    unary = (
        geo.multi,
        geo.canonical,
        geo.transform,
        geo.measure,
        geo.bounds,
        geo.holes,
        geo.repair,
        geo.make_valid,
    )
    results = [function(null) for function in unary]
    results += [geo.buffer(null, 1), geo.simplify(null, 1), geo.union(F.array(null))]
    assert set(value(spark, F.struct(*results))) == {None}


def test_projection_matches_reference_values(spark):
    geom = polygon([(-120, 0), (-120, 38), (-122, 37), (-118, 34)])
    expected_metres = [
        (0, -4_000_000),
        (0, -1819.294),
        (-177727.812, -111107.742),
        (184755.869, -444218.176),
    ]
    projected = planar.points(planar.parse(value(spark, geo.transform(F.lit(geom)))))
    assert list(map(tuple, projected[:-1].round(3))) == expected_metres
    assert value(
        spark, geo.acres(F.lit(box(-120, 38, -119.99, 38.01)))
    ) == pytest.approx(240.888, abs=5e-4)
    for srid in geo.SUPPORTED_SRIDS:
        round_trip = value(
            spark,
            geo.transform(
                geo.transform(F.lit(geom), geo.WGS84_SRID, srid), srid, geo.WGS84_SRID
            ),
        )
        assert (
            abs(
                planar.points(planar.parse(round_trip))
                - planar.points(planar.parse(geom))
            ).max()
            < 1e-10
        )
    with pytest.raises(ValueError, match="EPSG:26913"):
        geo.transform("shape", 26913)


def test_promote_to_multi_preserves_all_vertices(spark):
    rings = [(0, 0), (0, 0), (1, 0), (1, 1)], [(5, 5)]
    layer_df = frame(
        spark, [(polygon(*rings, order=">"),), (polygon(),)], "wkb_geometry binary"
    )
    assert [row[0] for row in promote_to_multi(layer_df).collect()] == [
        multi(polygon(*rings)),
        multi(),
    ]


def test_functions_are_callable_from_sql(spark):
    triangle = "lw_from_text('POLYGON ((0 0, 1 0, 0 1, 0 0))')"
    row = spark.sql(
        f"SELECT lw_as_text({triangle}), lw_measure({triangle}).area"
    ).first()
    assert tuple(row) == ("MULTIPOLYGON (((0 0, 1 0, 0 1, 0 0)))", 0.5)


def test_jar_digest_matches_current_sources():
    with zipfile.ZipFile(JAR_PATH) as jar:
        assert (
            jar.read(build_jar.DIGEST_ENTRY).decode()
            == build_jar.compute_source_digest()
        )


points = st.tuples(st.integers(0, 40), st.integers(0, 40))


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(points, points, points), min_size=1, max_size=12))
def test_random_triangle_union_is_valid_with_expected_area(spark, triangles):
    geoms = [polygon([(x / 7, y / 3) for x, y in triangle]) for triangle in triangles]
    repaired = F.transform("shapes", geo.repair)
    union_df = frame(spark, [(geoms,)], "shapes array<binary>").select(
        geo.union(repaired).alias("u")
    )
    tile_areas_col = F.transform(tiles.subdivide("u", 32), geo.area)
    is_invalid, area, tile_areas = union_df.select(
        geo.is_invalid("u"), geo.area("u"), tile_areas_col
    ).first()
    expected = planar.area_where(
        [planar.parse(geom) for geom in geoms],
        lambda winding: (winding > 0).any(axis=1),
    )
    assert not is_invalid
    assert [area, sum(tile_areas)] == pytest.approx([expected, expected], abs=1e-9)


def test_partial_areas_of_runs_sum_to_total_area(spark):
    geom = F.lit(
        polygon(
            [(-120, 38), (-119, 38), (-119, 39)],
            [(-119.3, 38.1), (-119.1, 38.1), (-119.1, 38.3)],
        )
    )
    areas = F.transform(
        F.flatten(cut_runs(geom, F.array())),
        lambda run: partial_area_square_metres(run["points"]),
    )
    assert sum(value(spark, areas)) == pytest.approx(
        value(spark, geo.area_square_metres(geom)), rel=1e-12
    )
