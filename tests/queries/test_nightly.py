"""Test the nightly build end to end: initial runs, restarts, reruns and rebuilds from a given stage."""

from pathlib import Path

import pytest

from landweave.plans.acreage import REPORTED_AGENCIES
from landweave.plans.nightly import NightlyOutputs, run_nightly
from landweave.queries import acreage, history, nightly
from landweave.schemas import GEOMETRY
from landweave.sources.tables import Tables
from tests import planar
from tests.register import (
    assert_rows,
    net_acres,
    select_columns,
    collect_rows,
    summed_acres,
    sum_rounded_acres,
)


def expected_layer_totals(register, parcels: list[dict]) -> list[dict]:
    groups = register.superunit_rows(parcels, "park_url", "label_name")
    superunits = [{"acres": net_acres(group["parcels"])} for group in groups]
    return [
        {
            "layer": layer,
            "features": len(rows),
            "acres": pytest.approx(summed_acres(rows), rel=rel_tolerance),
        }
        for layer, rows, rel_tolerance in (
            ("holdings", parcels, 1e-5),
            ("units", register.unit_rows(parcels), 1e-5),
            ("superunits_nma", superunits, 5e-3),
        )
    ]


@pytest.fixture(scope="module")
def before(register):
    return expected_layer_totals(register, register.parcels)


@pytest.fixture(scope="module")
def after(register):
    return expected_layer_totals(register, register.edited())


@pytest.fixture
def history_rows(register):
    return len(register.tables["stats_history"])


def test_nightly_build(spark, data_dir, register, before, history_rows):
    expected = [row | {"history_rows": history_rows + 2} for row in before]
    expected[0]["null_shapes"] = len(register.parcels) - len(register.land)
    open_parcels = (
        parcel
        for parcel in register.parcels
        if (parcel["access_typ"] or "").rstrip(" ") == "Open Access"
    )
    expected[0]["open_acres"] = summed_acres(open_parcels)
    assert_rows(nightly.nightly_build(spark, data_dir), expected, "layer")


def test_restart_skips_completed_stages(spark, data_dir, before, history_rows):
    expected = [
        row | {"attempt": attempt, "history_rows": history_rows + 2}
        for row, attempt in zip(before, (1, 1, 2))
    ]
    assert_rows(nightly.nightly_build_restart(spark, data_dir), expected, "layer")


def test_rerun_overwrites_layers_and_appends_history(
    spark, data_dir, before, after, history_rows, tmp_path
):
    expected = [
        row | {"night": night, "history_rows": history_rows + 2 * night}
        for night, rows in ((1, before), (2, after))
        for row in rows
    ]
    assert_rows(
        nightly.nightly_rerun_after_edits(spark, data_dir, str(tmp_path)),
        expected,
        "night",
        "layer",
    )
    current_dirs = {
        Path(archives.folder())
        for archives in NightlyOutputs(spark, str(tmp_path)).archives.values()
    }
    assert {path.parent for path in tmp_path.rglob("*.zip")} == current_dirs


def test_rebuild_preserves_upstream_layers(
    spark, data_dir, before, after, history_rows, tmp_path
):
    runs = {1: (before, 0), 2: (before, 2), 3: ([before[0], *after[1:]], 1)}
    expected = [
        row | {"run": run, "rebuilt": stage >= start_stage}
        for run, (rows, start_stage) in runs.items()
        for stage, row in enumerate(rows)
    ]
    assert_rows(
        nightly.rebuild_from_stage(spark, data_dir, str(tmp_path)),
        expected,
        "run",
        "layer",
    )
    assert (
        NightlyOutputs(spark, str(tmp_path)).published_history().count()
        == history_rows + 6
    )


def test_statistics_rows(spark, data_dir, register, before, history_rows, tmp_path):
    result = nightly.record_statistics(spark, data_dir, str(tmp_path))
    outputs = NightlyOutputs(spark, str(tmp_path))
    totals_row = {
        "row_kind": "totals",
        "total_acres": round(summed_acres(register.parcels)),
        "agency_count": len(
            {parcel["agncy_id"] for parcel in register.parcels if parcel["published"]}
        ),
    }
    for prefix, row in zip(("holding", "unit", "su_nma"), before):
        features = collect_rows(outputs.layers[row["layer"]].read())
        totals_row[f"{prefix}_count"] = row["features"]
        totals_row[f"{prefix}_verts"] = sum(
            len(planar.points(planar.parse(feature[GEOMETRY]))) for feature in features
        )
    agencies_row = {"row_kind": "agencies"}
    for column, name in REPORTED_AGENCIES.items():
        agencies_row[column] = sum_rounded_acres(
            parcel for parcel in register.parcels if parcel["manager_name"] == name
        )
    defaults = dict.fromkeys(result.columns) | {"stats_date": nightly.FIRST_BUILD_TIME}
    assert_rows(result, [defaults | totals_row, defaults | agencies_row], "row_kind")
    assert (
        outputs.history.read().count()
        == outputs.published_history().count()
        == history_rows + 2
    )
    for query in (
        history.total_acres,
        history.agency_count,
        history.layer_counts,
        history.vertex_totals,
    ):
        metrics_df = query(spark, data_dir)
        assert_rows(metrics_df, [select_columns(totals_row, *metrics_df.columns)])


def test_breakdown_is_recorded_once_per_date(spark, data_dir, history_rows, tmp_path):
    (access_row,), (level_row,) = (
        collect_rows(query(spark, data_dir))
        for query in (acreage.acres_by_access, acreage.acres_by_level)
    )
    expected = [access_row | level_row | {"stats_date": nightly.FIRST_BUILD_TIME}]
    for _ in range(2):
        assert_rows(
            nightly.record_acreage_breakdown(spark, data_dir, str(tmp_path)), expected
        )
    history_table = NightlyOutputs(spark, str(tmp_path)).history
    assert_rows(history_table.last_appended(), expected)
    assert history_table.read().count() == history_rows + 1


def test_invalid_inputs_fail_before_writing(spark, data_dir, tmp_path):
    tables = Tables(spark, data_dir)
    with pytest.raises(ValueError, match="Unknown stage"):
        run_nightly(tables, str(tmp_path), nightly.FIRST_BUILD_TIME, "parks")
    with pytest.raises(FileNotFoundError, match="layers/units"):
        run_nightly(tables, str(tmp_path), nightly.FIRST_BUILD_TIME, "superunits_nma")
    with pytest.raises(ValueError, match="cff should be int but is missing"):
        run_nightly(
            Tables(spark, data_dir, holding=tables.holding.drop("cff")),
            str(tmp_path),
            nightly.FIRST_BUILD_TIME,
        )
    assert not list(tmp_path.iterdir())
