"""Test per-parcel geometry queries against brute-force reference implementations."""

import numpy as np
import pytest

from landweave.queries import shapes
from landweave.schemas import GEOMETRY
from tests import planar
from tests.register import assert_rows, group_rows, select_columns, collect_rows


def index_by_holding_id(result) -> dict:
    return {row["holding_id"]: row for row in collect_rows(result)}


def test_invalid_holdings(spark, data_dir, register):
    result = collect_rows(shapes.invalid_holdings(spark, data_dir))
    invalid_parcels = [parcel for parcel in register.parcels if parcel["invalid"]]
    expected = [
        select_columns(p, "holding_id", "unit_id", "cff")
        | {"vertices": len(planar.points(p["shape"]))}
        for p in invalid_parcels
    ]
    assert_rows(result, expected, "holding_id")
    for parcel in invalid_parcels:
        row = index_by_holding_id(result)[parcel["holding_id"]]
        assert row["reason"]
        assert (
            planar.distances_to_border(
                np.array([[row["lon"], row["lat"]]]), parcel["shape"]
            )[0]
            < 1e-12
        )


def test_repair_changes_only_invalid_geometries(spark, data_dir, register):
    result = collect_rows(shapes.repair_holdings(spark, data_dir))
    expected = [
        select_columns(p, "holding_id", "acres")
        | {"repaired": p["invalid"]}
        | ({} if p["invalid"] else select_columns(p, GEOMETRY))
        for p in register.parcels
    ]
    assert_rows(result, expected, "holding_id")
    assert not any(planar.is_invalid(planar.parse(row[GEOMETRY])) for row in result)


def test_make_valid_preserves_enclosed_area(spark, data_dir, register):
    def compute_enclosed_acres(parcel: dict) -> float | None:
        area = planar.area_where(
            [planar.transform_rings(parcel["shape"], planar.albers)],
            lambda winding: winding[:, 0] != 0,
        )
        return (
            None if parcel[GEOMETRY] is None else area / planar.SQUARE_METRES_PER_ACRE
        )

    expected = [
        {
            "holding_id": p["holding_id"],
            "repaired": p["invalid"],
            "acres": compute_enclosed_acres(p),
            "nightly_acres": p["acres"],
        }
        for p in register.parcels
    ]
    assert_rows(shapes.make_holdings_valid(spark, data_dir), expected, "holding_id")


def test_buffer_offsets_boundary_by_tolerance(spark, data_dir, register):
    result = group_rows(
        collect_rows(shapes.buffer_holdings(spark, data_dir)), "holding_id", "direction"
    )
    assert len(result) == 2 * len(register.parcels)
    for parcel in register.parcels:
        (dilated,), (eroded,) = (
            result[parcel["holding_id"], direction] for direction in ("grow", "shrink")
        )
        if parcel[GEOMETRY] is None:
            assert {
                row[name]
                for row in (dilated, eroded)
                for name in (GEOMETRY, "is_empty", "acres")
            } == {None}
        elif parcel["shape"] and not parcel["invalid"]:
            assert eroded["acres"] < parcel["acres"] < dilated["acres"]
            assert eroded["is_empty"] == (eroded["acres"] == 0)
            offset_vertices = planar.points(
                planar.parse(dilated[GEOMETRY]) + planar.parse(eroded[GEOMETRY])
            )
            assert planar.distances_to_border(
                offset_vertices, parcel["shape"]
            ) == pytest.approx(1e-5, rel=0.05)


def douglas_peucker_count(line: np.ndarray, tolerance: float) -> int:
    if len(line) < 3:
        return len(line)
    distances = planar.distances_to_border(line, [[line[[0, -1, 0]]]])
    if distances.max() <= tolerance:
        return 2
    split_index = distances.argmax()
    return (
        douglas_peucker_count(line[: split_index + 1], tolerance)
        + douglas_peucker_count(line[split_index:], tolerance)
        - 1
    )


def test_simplified_geometries_are_valid_and_within_tolerance(
    spark, data_dir, register
):
    result = index_by_holding_id(shapes.simplify_holdings(spark, data_dir))
    assert len(result) == len(register.parcels)
    vertex_count = reference_count = 0
    for parcel in (p for p in register.parcels if p["shape"] and not p["invalid"]):
        row = result[parcel["holding_id"]]
        input_vertices = planar.points(parcel["shape"])
        simplified = planar.parse(row[GEOMETRY])
        assert not planar.is_invalid(simplified)
        assert [len(rings) for rings in simplified] == [
            len(rings) for rings in parcel["shape"]
        ]
        assert set(map(tuple, planar.points(simplified))) <= set(
            map(tuple, input_vertices)
        )
        assert planar.distances_to_border(input_vertices, simplified).max() <= 2e-5
        assert (row["vertices_before"], row["vertices_after"]) == (
            len(input_vertices),
            len(planar.points(simplified)),
        )
        vertex_count += row["vertices_after"]
        reference_count += sum(
            douglas_peucker_count(ring, 1e-5)
            for rings in parcel["shape"]
            for ring in rings
        )
    assert vertex_count <= 1.1 * reference_count


def test_reprojection_matches_reference_vertices_and_bounds(spark, data_dir, register):
    result = index_by_holding_id(shapes.reproject_holdings(spark, data_dir))
    for parcel in register.parcels:
        row, projected = result[parcel["holding_id"]], planar.transform_rings(
            parcel["shape"], planar.albers
        )
        assert planar.points(planar.parse(row[GEOMETRY])) == pytest.approx(
            planar.points(projected), abs=1e-6, rel=0
        )
        bounds = [row[column] for column in ("min_x", "min_y", "max_x", "max_y")]
        assert bounds == (
            pytest.approx(planar.bounds(projected).tolist(), abs=1e-6)
            if projected
            else [None] * 4
        )


def test_measurements_match_stored_geometry(spark, data_dir, register):
    def count_geometry_parts(parcel: dict) -> dict:
        shape = parcel["shape"]
        hole_count = sum(map(len, shape)) - len(shape)
        counts = {
            "polygons": len(shape),
            "holes": hole_count,
            "vertices": len(planar.points(shape)),
        }
        return dict.fromkeys(counts) if parcel[GEOMETRY] is None else counts

    expected = [
        select_columns(p, "holding_id", "unit_id")
        | count_geometry_parts(p)
        | {"acres": planar.round_half_up(planar.ring_acres(p[GEOMETRY]))}
        for p in register.parcels
    ]
    assert_rows(shapes.measure_holdings(spark, data_dir), expected, "holding_id")


def test_detects_duplicates_by_topological_equality(spark, data_dir, register):
    def is_topologically_equal(a: dict, b: dict) -> bool:
        if (
            b["invalid"]
            or (planar.bounds(a["shape"]) != planar.bounds(b["shape"])).any()
        ):
            return False
        return (
            planar.area_where(
                [a["shape"], b["shape"]], lambda winding: winding[:, 0] != winding[:, 1]
            )
            < 1e-19
        )

    expected = []
    for parcel in (p for p in register.land if not p["invalid"]):
        matches = [
            other
            for other in register.around(parcel["shape"])
            if is_topologically_equal(parcel, other)
        ]
        first = min(matches, key=lambda candidate: candidate["holding_id"])
        match_fields = {
            "first_holding_id": first["holding_id"],
            "same_bytes": first[GEOMETRY] == parcel[GEOMETRY],
        }
        if len(matches) > 1:
            expected.append(
                select_columns(parcel, "holding_id", "unit_id")
                | match_fields
                | {"copies": len(matches)}
            )
    assert_rows(shapes.duplicate_holdings(spark, data_dir), expected, "holding_id")
