"""A job restarted after failing between two writes produces the same result as an uninterrupted run."""

import pytest
from pyspark.errors import StreamingQueryException

from landweave.cli import STREAMS
from landweave.plans import changes
from landweave.plans.nightly import run_nightly
from landweave.queries.layers import store_units
from landweave.queries.nightly import FIRST_BUILD_TIME
from landweave.schemas import TABLES
from landweave.sources.buckets import BucketedTable
from landweave.sources.store import Output, StoredTable
from landweave.sources.tables import Tables
from landweave.streaming.batches import read_inbox
from tests.odd_rows import ODD_ROWS
from tests.register import write_register


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    return Tables(spark, write_register(tmp_path_factory.mktemp("odd"), ODD_ROWS))


def inject_commit_failure(monkeypatch, fail_on_attempt: int) -> None:
    original_commit, attempts = Output._commit, []

    def commit_or_fail(self, *args, **kwargs):
        attempts.append(self)
        if len(attempts) == fail_on_attempt:
            raise RuntimeError("stopped on purpose")
        original_commit(self, *args, **kwargs)

    monkeypatch.setattr(Output, "_commit", commit_or_fail)


def collect_sorted(df) -> list:
    return sorted(df.collect(), key=repr)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_mid_batch_failure(
    spark, tables, tmp_path, monkeypatch, name
):
    job_class, schema = STREAMS[name]
    log_df = getattr(tables, next(table for table in TABLES if TABLES[table] == schema))
    log_df.write.parquet(f"{tmp_path}/inbox")

    def run_stream(output_subdir: str) -> list:
        job = job_class(tables, f"{tmp_path}/{output_subdir}")
        job.start(read_inbox(spark, f"{tmp_path}/inbox", schema)).awaitTermination()
        return collect_sorted(job.result())

    expected = run_stream("unbroken")
    job_class(tables, f"{tmp_path}/stopped")
    inject_commit_failure(monkeypatch, 1 if name == "current-holdings" else 2)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_stream("stopped")
    log_df.write.mode("append").parquet(f"{tmp_path}/inbox")
    assert run_stream("stopped") == expected != []


def test_nightly_recovers_from_failure_between_history_commit_and_csv_export(
    tables, tmp_path, monkeypatch
):
    inject_commit_failure(monkeypatch, 6)
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        run_nightly(tables, str(tmp_path), FIRST_BUILD_TIME, publish=False)
    expected = len(ODD_ROWS["stats_history"]) + 2
    assert StoredTable(tables.spark, f"{tmp_path}/history").read().count() == expected
    assert (
        run_nightly(tables, str(tmp_path), FIRST_BUILD_TIME, publish=False)
        .published_history()
        .count()
        == expected
    )


def test_applying_edits_is_idempotent(tables, tmp_path):
    holdings = BucketedTable(tables.spark, f"{tmp_path}/holdings", ["holding_id"])
    holdings.seed(changes.init_edit_metadata(tables.holding))
    units = store_units(tables, str(tmp_path)).layers["units"]
    states = []
    for _ in range(2):
        changes.refresh_units(
            units, tables.holding, tables.holding_edit, tables.land_unit, tables.agency
        )
        states.append(
            (
                collect_sorted(changes.merge_edits(holdings, tables.holding_edit)),
                collect_sorted(units.read()),
            )
        )
    assert states[0] == states[1]
