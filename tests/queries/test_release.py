"""Test the release job and its individual steps."""

from collections import defaultdict

import pytest

from landweave.queries import release
from landweave.schemas import GEOMETRY, NATURAL_KEY
from landweave.sources.store import StoredTable
from tests import planar
from tests.register import (
    RELEASE_KEY,
    assert_rows,
    group_rows,
    net_acres,
    select_columns,
    collect_rows,
)


@pytest.fixture(scope="module")
def superunits(register) -> list[dict]:
    groups = group_rows(register.parcels, "release_key")
    return [
        dict(zip(RELEASE_KEY, key)) | {"gis_acres": net_acres(group)}
        for (key,), group in groups.items()
    ]


def test_build_release_is_correct_and_idempotent(
    spark, data_dir, register, superunits, tmp_path
):
    result = collect_rows(release.build_release(spark, data_dir, str(tmp_path)))
    registry = collect_rows(StoredTable(spark, f"{tmp_path}/registry").read())
    entries = group_rows(registry, *NATURAL_KEY)
    labels = group_rows(register.tables["park_label"], "sub_name")
    expected = []
    for row in superunits:
        key = tuple(map(row.get, NATURAL_KEY))
        entry = min(
            [] if None in key else entries[key],
            key=lambda candidate: candidate["suid_nma"],
            default={},
        )
        manager = register.agencies.get(row["manager_id"], {})
        label_names = [
            label["label_name"]
            for label in labels[(key[0],)]
            if None not in label.values()
        ]
        attributes = {
            "suid_nma": entry.get("suid_nma"),
            "su_status": entry.get("su_status"),
            "mng_agncy": manager.get("agncy_name"),
            "layer": manager.get("layer"),
            "label_name": min(label_names, default=None),
        }
        expected.append(row | attributes)
    assert_rows(result, expected, *RELEASE_KEY)
    duplicate_keys = [
        select_columns(g[0], *NATURAL_KEY) | {"count": len(g)}
        for g in group_rows(expected, *NATURAL_KEY).values()
        if g[1:]
    ]
    assert_rows(
        StoredTable(spark, f"{tmp_path}/duplicate_keys").read(),
        duplicate_keys,
        *NATURAL_KEY,
    )

    assert_rows(
        release.build_release(spark, data_dir, str(tmp_path)), result, *RELEASE_KEY
    )
    assert_rows(StoredTable(spark, f"{tmp_path}/registry").read(), registry, "suid_nma")


def test_published_release(spark, data_dir, register, superunits):
    labels = group_rows(
        (row for row in register.tables["park_label"] if row["sub_name"] is not None),
        "sub_name",
    )
    groups = group_rows(
        (parcel for parcel in register.parcels if parcel["published"]),
        "unit_id",
        "sub_name",
    )
    unit_acres = [
        acres
        for (_, name), group in groups.items()
        for acres in [net_acres(group) or 0] * len(labels[(name,)])
    ]
    exact_acres = sum(row["gis_acres"] or 0 for row in superunits)
    expected = [
        {"layer": "units", "features": len(unit_acres), "acres": sum(unit_acres)},
        {
            "layer": "superunits",
            "features": len(superunits),
            "acres": pytest.approx(exact_acres, rel=0.005),
        },
    ]
    assert_rows(release.publish_release(spark, data_dir), expected, "layer")


def test_staged_units_include_orphaned_holdings(spark, data_dir, register):
    expected = [
        {"unit_id": unit_id, "acres": net_acres(group)}
        | dict(zip(RELEASE_KEY, group[0]["release_key"]))
        for (unit_id,), group in group_rows(register.parcels, "unit_id").items()
    ]
    assert_rows(release.stage_release_units(spark, data_dir), expected, "unit_id")


def test_release_units_have_one_row_per_matching_label(spark, data_dir, register):
    labels = group_rows(register.tables["park_label"], "sub_name")
    expected = [
        {
            "unit_id": unit_id,
            "unit_name": name,
            "manager_id": group[0]["mng_ag_id"],
            "acres": net_acres(group),
        }
        | select_columns(label, "label_name")
        | register.agencies[group[0]["agncy_id"]]
        for (unit_id, name, published), group in group_rows(
            register.parcels, "unit_id", "sub_name", "published"
        ).items()
        for label in labels[(name,)]
        if published and name is not None
    ]
    assert_rows(
        release.build_release_units(spark, data_dir), expected, "unit_id", "label_name"
    )


def test_filling_slivers_keeps_area_within_tolerance(spark, data_dir, superunits):
    result = collect_rows(release.fill_release_slivers(spark, data_dir))
    expected = [
        select_columns(row, *RELEASE_KEY) | {"exact_acres": row["gis_acres"]}
        for row in superunits
    ]
    assert_rows(result, expected, *RELEASE_KEY)
    for row in (row for row in result if row[GEOMETRY] is not None):
        assert (
            0.999 * row["exact_acres"]
            <= row["closed_acres"]
            <= 1.03 * row["exact_acres"]
        )
        assert row["gis_acres"] == planar.round_half_up(
            planar.ring_acres(row[GEOMETRY])
        )
        assert row["vertices"] == len(planar.points(planar.parse(row[GEOMETRY])))


def test_top_managers(spark, data_dir, register, superunits):
    acres = defaultdict(list)
    for row in superunits:
        name = register.agencies.get(row["manager_id"], {}).get("agncy_name")
        acres[name] += (
            [] if row["gis_acres"] is None else [planar.round_half_up(row["gis_acres"])]
        )
    ranked_managers = sorted(
        acres,
        key=lambda name: (bool(acres[name]), -sum(acres[name]), name is None, name),
    )
    expected = [
        {
            "position": position,
            "mng_agncy": name,
            "gis_acres": float(sum(acres[name])) if acres[name] else None,
        }
        for position, name in enumerate(ranked_managers[:10], start=1)
    ]
    assert_rows(release.top_managers(spark, data_dir), expected, "position")
