"""Streaming micro-batches scan and rewrite only a small fraction of the stored data."""

from datetime import datetime, timedelta

import pytest

from landweave.operators.dissolve import dissolve_clean
from landweave.operators.edits import apply_edits
from landweave.operators.registry import new_registry_rows
from landweave.schemas import HOLDING, HOLDING_EDIT, LAND_UNIT, REGISTRY, UNIT_KEY
from landweave.settings import TILE_BYTES
from landweave.sources.tables import Tables
from landweave.streaming import registry, unit_shapes
from landweave.streaming.batches import deduplicate_batch, received_at
from landweave.streaming.edit_log import EditValidation
from landweave.streaming.holdings import CurrentHoldings
from landweave.streaming.registry import KeyRegistration
from tests import planar
from tests.operators.landscapes import comb
from tests.register import frame, rings_by_key

START = datetime(2025, 1, 1)


@pytest.fixture
def rows_scanned(configure):
    """Return a function that executes a DataFrame and counts the rows output by its Parquet scans."""

    def count_scanned_rows(df) -> int:
        configure("spark.sql.adaptive.enabled", False)
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        scans = (
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if "parquet" in leaf.nodeName()
        )
        return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)

    return count_scanned_rows


def make_delete_edits(spark, ids: range):
    timestamps = {edit_id: START + timedelta(minutes=edit_id) for edit_id in ids}
    rows = [
        (edit_id, edit_id, "delete", None, None, None, ts, ts)
        for edit_id, ts in timestamps.items()
    ]
    return frame(spark, rows, HOLDING_EDIT)


def test_small_holding_lookup_skips_most_rows(spark, tmp_path, configure, rows_scanned):
    configure("spark.sql.shuffle.partitions", 150)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    holdings_df = spark.range(200_000).selectExpr("id AS holding_id").to(HOLDING)
    job = CurrentHoldings(Tables(spark, holding=holdings_df), str(tmp_path))
    assert (
        0
        < rows_scanned(job.holdings.near(make_delete_edits(spark, range(12))))
        < 0.1 * 200_000
    )


def test_edit_deduplication_skips_earlier_batches(spark, tmp_path, rows_scanned):
    job = EditValidation(
        Tables(spark, land_unit=frame(spark, [], LAND_UNIT)), str(tmp_path)
    )
    for batch_id in range(4):
        job.apply(
            make_delete_edits(spark, range(1000 * batch_id, 1000 * (batch_id + 1))),
            batch_id,
        )
    batch_df = make_delete_edits(spark, range(3990, 4010)).withColumn(
        "arrival", received_at()
    )
    deduplicated_df = deduplicate_batch(
        batch_df, "edit_id", "arrival", job.table("accepted")
    )
    assert 0 < rows_scanned(deduplicated_df) <= 1000 and deduplicated_df.count() == 10


def test_key_registration_skips_most_rows_and_recovers_after_restart(
    spark, tmp_path, configure, monkeypatch, rows_scanned
):
    def make_units(*keys: tuple):
        rows = [
            (unit_id, name, manager_id, "Open Access")
            for unit_id, (name, manager_id) in enumerate(keys)
        ]
        return frame(
            spark,
            rows,
            "unit_id long, sub_name string, mng_ag_id long, access_typ string",
        )

    def spy_new_registry_rows(registry_df, *args, **kwargs):
        registry_dfs.append(registry_df)
        return new_registry_rows(registry_df, *args, **kwargs)

    configure("spark.sql.shuffle.partitions", 60)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    # Entry 0 has a null name, so it matches every park of manager 0.
    entries_df = spark.range(50_000).selectExpr(
        "id AS suid_nma",
        "'Park ' || nullif(id, 0) AS park_name",
        "id AS manager_id",
        "'Open Access' AS access_typ",
    )
    tables = Tables(spark, registry=entries_df.to(REGISTRY))
    registry_dfs = []
    interrupted_job = KeyRegistration(tables, str(tmp_path))
    configure("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(registry, "new_registry_rows", spy_new_registry_rows)
    monkeypatch.setattr(interrupted_job.last_id, "replace", lambda *_: None)
    first_batch_df = make_units(("Park 7", 7), ("Blocked", 0), ("New", 7))
    interrupted_job.apply(first_batch_df, 0)

    job = KeyRegistration(tables, str(tmp_path))
    job.apply(first_batch_df, 0)
    job.apply(make_units(("New", 7), ("Newer", 7)), 1)
    assert {(row.park_name, row.suid_nma) for row in job.result().collect()} == {
        ("New", 50_000),
        ("Newer", 50_001),
    }
    assert 0 < rows_scanned(registry_dfs[0]) < 0.1 * 50_000


def test_large_unit_edit_dissolves_only_affected_cells(
    spark, tmp_path, configure, monkeypatch
):
    configure(TILE_BYTES, 16_000)
    monkeypatch.setattr(unit_shapes, "CELL_DEGREES", 0.008)
    holdings_df = frame(
        spark, [(i, 1, None, geom) for i, geom in enumerate(comb(50))], HOLDING
    )
    job = unit_shapes.UnitShapes(Tables(spark, holding=holdings_df), str(tmp_path))
    dissolved_counts = []

    def spy_dissolve_clean(parcels_df, *args):
        dissolved_counts.append(parcels_df.count())
        return dissolve_clean(parcels_df, *args)

    monkeypatch.setattr(unit_shapes, "dissolve_clean", spy_dissolve_clean)
    edit_df = frame(
        spark,
        [(1, 700, "update", 1, None, planar.grid_box(2.5, 30, 4.5, 31), START, START)],
        HOLDING_EDIT,
    )
    job.apply(edit_df, 0)
    assert (
        0 < sum(dissolved_counts) < 0.2 * holdings_df.count()
        and job.result().first().holdings == holdings_df.count()
    )
    expected_df = dissolve_clean(apply_edits(holdings_df, edit_df), UNIT_KEY)
    assert rings_by_key(job.result(), *UNIT_KEY) == rings_by_key(expected_df, *UNIT_KEY)


def test_cells_are_stored_only_after_unit_exceeds_size_threshold(
    spark, tmp_path, configure
):
    configure(TILE_BYTES, 2000)
    parcels = [planar.grid_box(60 * i, 1, 60 * i + 60, 2) for i in range(20)]
    holdings_df = frame(
        spark, [(i, i // 4, None, geom) for i, geom in enumerate(parcels)], HOLDING
    )
    job = unit_shapes.UnitShapes(Tables(spark, holding=holdings_df), str(tmp_path))
    assert job.cells.read().isEmpty()

    reassignments = [
        (i, i, "update", 0, None, parcels[i], START, START) for i in range(4, 18)
    ]
    edits_df = frame(spark, reassignments, HOLDING_EDIT)
    job.apply(edits_df, 0)
    assert {row.unit_id for row in job.cells.read().collect()} == {0}
    assert dict(job.result().select("unit_id", "holdings").collect()) == {0: 18, 4: 2}
    expected_df = dissolve_clean(apply_edits(holdings_df, edits_df), UNIT_KEY)
    assert rings_by_key(job.result(), *UNIT_KEY) == rings_by_key(expected_df, *UNIT_KEY)
