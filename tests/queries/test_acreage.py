"""Tests for the gross and net acreage reports."""

import math
from collections import defaultdict
from functools import partial

import pytest

from landweave.plans.acreage import ACCESS_CLASSES, AGENCY_LEVELS, REPORTED_AGENCIES
from landweave.queries import acreage
from landweave.settings import TILE_BYTES
from tests import planar
from tests.register import (
    assert_rows,
    group_rows,
    net_acres,
    select_columns,
    summed_acres,
    sum_rounded_acres,
)


def acres_by_value(
    parcels: list[dict], column: str, pivot_values: dict[str, str]
) -> dict:
    return {
        name: sum_rounded_acres(p for p in parcels if p[column] == value)
        for name, value in pivot_values.items()
    }


def filter_open_access(parcels: list[dict]) -> list[dict]:
    return [parcel for parcel in parcels if parcel["access_typ"] == "Open Access"]


def test_acres_by_agency(spark, data_dir, register):
    expected = [
        {
            "agncy_id": agency_id,
            "agncy_name": name,
            "holdings": len(group),
            "acres": sum_rounded_acres(group),
        }
        for (agency_id, name), group in group_rows(
            register.parcels, "manager", "manager_name"
        ).items()
    ]
    assert_rows(acreage.acres_by_agency(spark, data_dir), expected, "agncy_id")


def test_positions_shift_when_agency_name_has_two_ids(spark, data_dir, register):
    groups = group_rows(register.parcels, "manager_name", "manager")
    reported_keys = sorted(
        key for key in groups if key[0] in REPORTED_AGENCIES.values()
    )
    entries = [(*key, sum_rounded_acres(groups[key])) for key in reported_keys]
    expected = [
        {
            "position": position,
            "agncy_name": name,
            "agncy_id": agency_id,
            "acres": acres,
        }
        for position, (name, agency_id, acres) in zip(
            range(1, 8), entries + 7 * [(None, None, None)]
        )
    ]
    assert_rows(acreage.agency_acres_by_position(spark, data_dir), expected, "position")


def test_reported_agency_acres_are_aggregated_by_name(spark, data_dir, register):
    total_acres = acres_by_value(register.parcels, "manager_name", REPORTED_AGENCIES)
    assert_rows(acreage.agency_acres_pivot(spark, data_dir), [total_acres])
    open_access_acres = acres_by_value(
        filter_open_access(register.parcels), "manager_name", REPORTED_AGENCIES
    )
    assert_rows(acreage.open_access_agency_acres(spark, data_dir), [open_access_acres])


def test_acres_by_access(spark, data_dir, register):
    unknown_acres = sum_rounded_acres(
        p for p in register.parcels if p["access_typ"] not in ACCESS_CLASSES.values()
    )
    expected = acres_by_value(register.parcels, "access_typ", ACCESS_CLASSES) | {
        "unknown_access": unknown_acres
    }
    assert_rows(acreage.acres_by_access(spark, data_dir), [expected])


def test_acres_by_level(spark, data_dir, register):
    expected = acres_by_value(register.parcels, "manager_level", AGENCY_LEVELS)
    assert_rows(acreage.acres_by_level(spark, data_dir), [expected])


def test_county_access_rollup(spark, data_dir, register):
    expected = [
        {
            "grain": grain,
            "county": None,
            "access_typ": None,
            "holdings": len(group),
            "acres": summed_acres(group),
        }
        | dict(zip(group_cols, key))
        | {"units": len({p["unit_id"] for p in group if p["has_unit"]})}
        | {"managers": len({p["mng_ag_id"] for p in group} - {None})}
        for grain, group_cols in (
            ("detail", ["county", "access_typ"]),
            ("county", ["county"]),
            ("total", []),
        )
        for key, group in group_rows(register.parcels, *group_cols).items()
    ]
    assert_rows(
        acreage.county_access_rollup(spark, data_dir),
        expected,
        "grain",
        "county",
        "access_typ",
    )


def test_owner_manager_acres(spark, data_dir, register):
    parcels = [parcel for parcel in register.parcels if parcel["has_unit"]]
    acres_by_owner = {
        owner_id: summed_acres(group)
        for (owner_id,), group in group_rows(parcels, "agncy_id").items()
    }
    expected = [
        {
            "owner_id": owner_id,
            "manager_id": manager_id,
            "owner_name": register.agencies.get(owner_id, {}).get("agncy_name"),
            "manager_name": group[0]["manager_name"],
            "units": len({parcel["unit_id"] for parcel in group}),
            "acres": summed_acres(group),
            "owner_share": (
                summed_acres(group) / acres_by_owner[owner_id]
                if acres_by_owner[owner_id] > 1e-4
                else None
            ),
        }
        for (owner_id, manager_id), group in group_rows(
            parcels, "agncy_id", "mng_ag_id"
        ).items()
    ]
    assert_rows(
        acreage.owner_manager_acres(spark, data_dir), expected, "owner_id", "manager_id"
    )


def test_dissolve_by_manager(spark, data_dir, register):
    expected = [
        {"manager_id": manager_id, "holdings": len(group), "acres": net_acres(group)}
        for (manager_id,), group in group_rows(register.parcels, "mng_ag_id").items()
    ]
    assert_rows(acreage.dissolve_by_manager(spark, data_dir), expected, "manager_id")
    tracts_df = (
        acreage.manager_tracts(spark, data_dir)
        .groupBy("manager_id")
        .sum("acres")
        .toDF("manager_id", "acres")
    )
    expected_nonzero = [
        select_columns(row, "manager_id", "acres")
        for row in expected
        if (row["acres"] or 0) > 1e-4
    ]
    assert_rows(tracts_df, expected_nonzero, "manager_id")


@pytest.mark.parametrize("tile_bytes", [TILE_BYTES.default, 20_000])
def test_net_protected_acres(spark, data_dir, register, configure, tile_bytes):
    configure(TILE_BYTES, tile_bytes)
    groups = [
        ("county", county, group)
        for (county,), group in group_rows(register.parcels, "county").items()
    ]
    expected = [
        {
            "grain": grain,
            "county": county,
            "gross_acres": summed_acres(group),
            "net_acres": net_acres(group) or 0.0,
            "open_acres": net_acres(filter_open_access(group)) or 0.0,
        }
        for grain, county, group in [*groups, ("total", None, register.parcels)]
    ]
    assert_rows(
        acreage.net_protected_acres(spark, data_dir), expected, "grain", "county"
    )


def test_grid_coverage(spark, data_dir, register):
    shapes_by_cell = defaultdict(list)
    for parcel in register.land:
        west, south, east, north = (
            math.floor(bound * 100) for bound in planar.bounds(parcel["shape"])
        )
        for cell in (
            (x, y) for x in range(west, east + 1) for y in range(south, north + 1)
        ):
            shapes_by_cell[cell].append(parcel["land"])
    expected = []
    for (x, y), shapes in shapes_by_cell.items():
        clip_to_cell = partial(
            planar.clipped, window=[bound / 100 for bound in (x, y, x + 1, y + 1)]
        )
        parts = [planar.transform_rings(shape, clip_to_cell) for shape in shapes]
        holding_count = sum(planar.covered_acres([part]) >= 0.01 for part in parts)
        expected.append(
            {
                "cell_x": x,
                "cell_y": y,
                "acres": planar.covered_acres(parts),
                "holdings": holding_count,
            }
        )
    covered_cells = [row for row in expected if row["acres"] >= 0.01]
    assert_rows(
        acreage.grid_coverage(spark, data_dir), covered_cells, "cell_x", "cell_y"
    )


def test_acreage_reconciliation(spark, data_dir, register):
    expected = [
        {
            "unit_id": unit_id,
            "cff": cff,
            "fate": (
                "published"
                if group[0]["published"]
                else "no_owner" if group[0]["has_unit"] else "no_unit"
            ),
            "holdings": len(group),
            "repaired": sum(parcel["invalid"] for parcel in group),
            "summed_acres": summed_acres(group),
            "dissolved_acres": net_acres(group) or 0.0,
        }
        for (unit_id, cff), group in group_rows(
            register.parcels, "unit_id", "cff"
        ).items()
    ]
    assert_rows(
        acreage.acreage_reconciliation(spark, data_dir), expected, "unit_id", "cff"
    )
