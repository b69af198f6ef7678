"""Test batch and streaming edit log queries against a sequential replay of the edits."""

from landweave.queries import edits, streams
from landweave.schemas import NATURAL_KEY
from tests import planar
from tests.register import (
    assert_rows,
    group_rows,
    net_acres,
    select_columns,
    collect_rows,
    summed_acres,
)


def get_edited_versions(register) -> list[dict]:
    edited_ids = {edit["holding_id"] for edit in register.edits}
    return [
        parcel
        for parcel in register.parcels + register.edited()
        if parcel["holding_id"] in edited_ids
    ]


def test_incremental_rebuild_matches_full_build(spark, data_dir, register):
    affected_units = group_rows(get_edited_versions(register), "unit_id", "cff")
    expected = [
        select_columns(unit, "unit_id", "cff", "agncy_id", "holdings", "acres")
        | {
            "unit_name": unit["sub_name"],
            "rebuilt": (unit["unit_id"], unit["cff"]) in affected_units,
        }
        for unit in register.unit_rows(register.edited())
    ]
    assert_rows(
        edits.incremental_unit_rebuild(spark, data_dir), expected, "unit_id", "cff"
    )


def test_unit_change_report(spark, data_dir, register):
    before = group_rows(register.parcels, "unit_id")
    after = group_rows(register.edited(), "unit_id")
    expected = []
    for key in set(group_rows(get_edited_versions(register), "unit_id")) - {(None,)}:
        old_shapes, new_shapes = (
            [parcel["shape"] for parcel in snapshot[key]]
            for snapshot in (before, after)
        )
        acres = {
            "acres_before": planar.covered_acres(old_shapes),
            "acres_after": planar.covered_acres(new_shapes),
            "gained_acres": planar.covered_acres(new_shapes, outside=old_shapes),
            "lost_acres": planar.covered_acres(old_shapes, outside=new_shapes),
        }
        counts = {
            "unit_id": key[0],
            "holdings_before": len(old_shapes),
            "holdings_after": len(new_shapes),
        }
        expected.append(
            counts
            | {name: value if value >= 0.01 else 0.0 for name, value in acres.items()}
        )
    assert_rows(edits.unit_change_report(spark, data_dir), expected, "unit_id")


def test_monthly_statistics(spark, data_dir, register):
    def get_edit_month(edit: dict):
        return edit["edited_at"].date().replace(day=1)

    expected = []
    for month in set(map(get_edit_month, register.edits)):
        snapshot = register.edited(
            edit for edit in register.edits if get_edit_month(edit) <= month
        )
        published = [parcel for parcel in snapshot if parcel["published"]]
        metrics = {
            "holding_count": len(snapshot),
            "unit_count": len(group_rows(published, "unit_id", "cff")),
            "agency_count": len(group_rows(published, "agncy_id")),
            "total_acres": summed_acres(snapshot),
        }
        expected.append({"month": month} | metrics)
    assert_rows(edits.backfill_monthly_statistics(spark, data_dir), expected, "month")


def test_stream_manager_acres(spark, data_dir, register):
    expected = [
        {
            "agncy_id": agency_id,
            "agncy_name": name,
            "holdings": len(group),
            "acres": summed_acres(group),
        }
        for (agency_id, name), group in group_rows(
            register.edited(), "manager", "manager_name"
        ).items()
    ]
    assert_rows(streams.stream_manager_acres(spark, data_dir), expected, "agncy_id")


def test_stream_unit_shapes(spark, data_dir, register):
    expected = [
        {
            "unit_id": unit_id,
            "cff": cff,
            "holdings": len(group),
            "acres": net_acres(group),
        }
        for (unit_id, cff), group in group_rows(
            register.edited(), "unit_id", "cff"
        ).items()
        if unit_id is not None
    ]
    assert_rows(streams.stream_unit_shapes(spark, data_dir), expected, "unit_id", "cff")


def test_stream_edit_validation(spark, data_dir, register):
    def validate_edit(edit: dict) -> str:
        errors = {
            "unknown_unit": not edit["has_unit"],
            "no_shape": not edit["shape"],
            "invalid_shape": edit["invalid"],
        }
        return next(
            (
                name
                for name, failed in errors.items()
                if failed and edit["op"] != "delete"
            ),
            "accepted",
        )

    passthrough_cols = ("edit_id", "holding_id", "op", "unit_id")
    expected = [
        select_columns(edit, *passthrough_cols) | {"verdict": validate_edit(edit)}
        for edit in register.edits
    ]
    assert_rows(streams.stream_edit_validation(spark, data_dir), expected, "edit_id")


def test_stream_assigns_one_id_per_new_natural_key(spark, data_dir, register, tmp_path):
    def matches_registry(key: tuple) -> bool:
        return any(
            all(stored in (None, value) for stored, value in zip(entry, key))
            for entry in registry_keys
        )

    registry_keys = group_rows(register.tables["registry"], *NATURAL_KEY)
    units_by_key = group_rows(
        register.tables["land_unit"], "sub_name", "mng_ag_id", "access_typ"
    )
    new_keys = [
        key for key in units_by_key if None not in key and not matches_registry(key)
    ]
    result = collect_rows(streams.stream_register_keys(spark, data_dir, str(tmp_path)))
    assert_rows(
        result,
        [
            dict(zip(NATURAL_KEY, key)) | {"units": len(units_by_key[key])}
            for key in new_keys
        ],
        *NATURAL_KEY
    )
    max_id = max(row["suid_nma"] for row in register.tables["registry"])
    assert sorted(row["suid_nma"] for row in result) == list(
        range(max_id + 1, max_id + 1 + len(new_keys))
    )
    assert_rows(
        streams.stream_register_keys(spark, data_dir, str(tmp_path)),
        result,
        *NATURAL_KEY
    )
