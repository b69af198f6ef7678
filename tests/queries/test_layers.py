"""Test the three nightly layers and their exports."""

import zipfile
from pathlib import Path

import pytest

from landweave.plans.nightly import NightlyOutputs
from landweave.queries import layers
from landweave.schemas import GEOMETRY
from tests import planar, shapefile_bytes
from tests.register import (
    assert_rows,
    group_rows,
    net_acres,
    select_columns,
    collect_rows,
)

MANAGER_COLUMNS = ("agncy_name", "agncy_lev", "agncy_typ", "layer", "agncy_web")


def view_row(parcel: dict) -> dict:
    manager_fields = {
        "agncy_id": parcel["manager"],
        "agncy_name": parcel["manager_name"],
        "agncy_lev": parcel["manager_level"],
    }
    parcel_fields = select_columns(parcel, "holding_id", "unit_id", "cff", "access_typ")
    return (
        parcel_fields
        | manager_fields
        | {"gis_acres": planar.round_half_up(parcel["acres"])}
    )


def to_exported_row(row: dict) -> dict:
    def truncate_for_dbf(text: str) -> str | None:
        while len(text.encode()) > 254:
            text = text[:-1]
        return text.rstrip(" ") or None

    return {
        name: truncate_for_dbf(value) if isinstance(value, str) else value
        for name, value in row.items()
    }


def test_holdings_view(spark, data_dir, register):
    assert_rows(
        layers.refresh_holdings_view(spark, data_dir),
        list(map(view_row, register.parcels)),
        "holding_id",
    )


def test_units_are_the_unions_of_their_parcels(spark, data_dir, register, tmp_path):
    result = collect_rows(layers.build_units(spark, data_dir, str(tmp_path)))
    passthrough_cols = (
        "unit_id",
        "cff",
        "access_typ",
        "mng_ag_id",
        "park_url",
        "county",
        "own_type",
        "p_des_tp",
        "label_name",
    )
    expected = [
        select_columns(unit, *passthrough_cols, "acres")
        | register.agencies[unit["agncy_id"]]
        | {"unit_name": unit["sub_name"]}
        for unit in register.unit_rows(register.parcels)
    ]
    assert_rows(result, expected, "unit_id", "cff")
    for row in (row for row in result if row["acres"] is not None):
        assert not planar.is_invalid(planar.parse(row[GEOMETRY]))
        assert planar.ring_acres(row[GEOMETRY]) == pytest.approx(row["acres"], rel=1e-8)
    rounded_rows = [
        select_columns(row, "unit_id", "cff")
        | {"acres": planar.round_half_up(row["acres"])}
        for row in result
    ]
    assert_rows(
        NightlyOutputs(spark, str(tmp_path)).layers["units"].read(),
        rounded_rows,
        "unit_id",
        "cff",
    )


def match_superunits_to_parcels(
    result, register, *extra_key_cols: str
) -> list[tuple[dict, list]]:
    key_cols = ("suid_nma", "park_name", "access_typ", "manager_id", *extra_key_cols)
    rows = collect_rows(result)
    groups = register.superunit_rows(register.parcels, *extra_key_cols)
    null_manager = dict.fromkeys(MANAGER_COLUMNS)
    expected = [
        select_columns(g, *key_cols)
        | select_columns(
            register.agencies.get(g["manager_id"], null_manager), *null_manager
        )
        for g in groups
    ]
    assert_rows(rows, expected, *key_cols)
    rows_by_key = group_rows(rows, *key_cols)
    return [
        (rows_by_key[tuple(map(group.get, key_cols))][0], group["parcels"])
        for group in groups
    ]


def test_superunit_area_is_within_tolerance_of_parcel_union(spark, data_dir, register):
    result = layers.build_superunits(spark, data_dir)
    for row, parcels in match_superunits_to_parcels(
        result, register, "park_url", "label_name"
    ):
        exact_acres = net_acres(parcels)
        assert row["acres"] == planar.round_half_up(planar.ring_acres(row[GEOMETRY]))
        assert not planar.is_invalid(planar.parse(row[GEOMETRY]))
        if exact_acres is None:
            assert (row[GEOMETRY], row["closed_acres"]) == (None, None)
        else:
            assert (
                0.999 * exact_acres - 1e-4 <= row["closed_acres"] <= 1.03 * exact_acres
            )


def test_buffered_superunits_cover_their_parcels(spark, data_dir, register):
    result = layers.build_superunits_grown(spark, data_dir)
    for row, parcels in match_superunits_to_parcels(result, register, "park_url"):
        buffered = planar.parse(row[GEOMETRY])
        parcel_shapes = [parcel["shape"] for parcel in parcels]
        assert planar.covered_acres(parcel_shapes, outside=[buffered]) == pytest.approx(
            0, abs=1e-4
        )
        assert row["acres"] == pytest.approx(planar.ring_acres(row[GEOMETRY]))
        if buffered:
            assert (
                planar.distances_to_border(
                    planar.points(buffered), sum(parcel_shapes, [])
                ).max()
                < 1.05e-5
            )


def test_published_holdings_round_trip(spark, data_dir, register):
    nonempty_ids = {parcel["holding_id"] for parcel in register.land}
    expected = []
    for parcel in register.parcels:
        has_shape = parcel["holding_id"] in nonempty_ids
        row = {
            "has_shape": has_shape,
            "shape_area": (
                parcel["acres"] * planar.SQUARE_METRES_PER_ACRE if has_shape else None
            ),
        }
        if has_shape and not parcel["invalid"]:
            bounds = planar.bounds(
                planar.transform_rings(parcel["shape"], planar.albers)
            )
            row |= dict(zip(("min_x", "min_y", "max_x", "max_y"), bounds))
        expected.append(to_exported_row(view_row(parcel)) | row)
    assert_rows(layers.publish_holdings(spark, data_dir), expected, "holding_id")


def test_unit_archives_conform_to_shapefile_spec(spark, data_dir, register, tmp_path):
    result = collect_rows(layers.export_units_archive(spark, data_dir, str(tmp_path)))
    units = register.unit_rows(register.parcels)
    passthrough_cols = (
        "unit_id",
        "cff",
        "access_typ",
        "mng_ag_id",
        "park_url",
        "county",
        "agncy_id",
        "label_name",
    )
    attributes = [
        to_exported_row(
            select_columns(unit, *passthrough_cols) | {"unit_name": unit["sub_name"]}
        )
        for unit in units
    ]
    areas = [
        {"shape_acres": unit["acres"] if (unit["acres"] or 0) > 1e-4 else None}
        for unit in units
    ]
    expected = [row | area for row, area in zip(attributes, areas)]
    assert_rows(result, expected, "unit_id", "cff")

    records = []
    archive_paths = list(
        Path(NightlyOutputs(spark, str(tmp_path)).archives["units"].folder()).iterdir()
    )
    assert {path.name for path in archive_paths} == {row["archive"] for row in result}
    for path in archive_paths:
        with zipfile.ZipFile(path) as archive:
            assert sorted(archive.namelist()) == [
                f"{path.stem}.{ext}" for ext in ("cpg", "dbf", "prj", "shp", "shx")
            ]
            files = [
                archive.read(f"{path.stem}.{ext}") for ext in ("shp", "shx", "dbf")
            ]
        assert shapefile_bytes.status(*files) == "ok"
        assert shapefile_bytes.parse_dbf_fields(files[2])[-1] == ("acres", "N", 17, 3)
        records += shapefile_bytes.records(*files)
    for record in records:
        record["shape_acres"] = (
            record["rings"]
            and -sum(map(planar.signed_area, record["rings"]))
            / planar.SQUARE_METRES_PER_ACRE
        )
    assert_rows(records, expected, "unit_id", "cff")
