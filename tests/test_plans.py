"""Tests for physical plan properties that cannot be verified from query results alone."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter

from landweave.cli import find_query
from landweave.operators.skew import estimate_task_count
from landweave.plans.units import expand_unit_parts
from landweave.settings import TILE_BYTES
from tests.planar import box
from tests.register import frame


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.fixture
def plans(spark, data_dir, monkeypatch, configure):
    """Provide a function that runs a query and returns each Parquet write's plan, followed by the result's plan."""
    configure("spark.sql.maxMetadataStringLength", 10_000)
    original_parquet = DataFrameWriter.parquet
    write_plans = []

    def spy_parquet(writer, *args, **kwargs):
        write_plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def capture_plans(name: str) -> list[str]:
        result_df = find_query(name)(spark, data_dir)
        return [*write_plans, get_query_plan(result_df)]

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return capture_plans


@pytest.mark.parametrize(
    "name", ["build_superunits", "unit_neighbors", "unregistered_keys"]
)
def test_no_nested_loop_joins_or_python_udfs(plans, configure, name):
    configure(TILE_BYTES, 20_000)
    assert not re.search("NestedLoop|Cartesian|Python|InArrow", "".join(plans(name)))


@pytest.mark.parametrize(
    "name",
    ["approx_layer_counts", "layer_counts", "compare_release_ids", "broken_references"],
)
def test_count_queries_prune_input_geometry_column(plans, name):
    read_schemas = re.findall(
        r"holding(?:_edit)?\.parquet.*\n(?:Pushed.*\n)?ReadSchema: (.*)",
        "".join(plans(name)),
    )
    assert read_schemas and not any("wkb_geometry" in schema for schema in read_schemas)


def test_build_units_runs_repair_and_union_once(plans):
    plan_text = "".join(plans("build_units"))
    assert (plan_text.count("lw_repair("), plan_text.count("lw_union(")) == (1, 1)


@pytest.mark.parametrize("tile_bytes", [4000, 1 << 30])
def test_release_scans_input_geometry_once_for_sizing_and_once_for_union(
    plans, configure, tile_bytes
):
    configure(TILE_BYTES, tile_bytes)
    read_schemas = re.findall(
        r"/holding\.parquet.*\n(?:Pushed.*\n)?ReadSchema: (.*)",
        "".join(plans("build_release")),
    )
    assert sum("wkb_geometry" in schema for schema in read_schemas) == 2


def test_layer_counts_writes_no_tables(plans):
    assert len(plans("layer_counts")) == 1


def test_large_geometry_workload_gets_multiple_tasks_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    assert estimate_task_count(spark, cores * (8 << 20)) == 4 * cores
    assert estimate_task_count(spark, 1000) == 2


def test_incremental_rebuild_filters_unchanged_geometries_without_shuffle(
    plans, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    *write_plans, result_plan = plans("incremental_unit_rebuild")
    assert "BroadcastHashJoin LeftSemi" in "".join(write_plans)
    assert len(re.findall(r"\) Exchange\nInput .*wkb_geometry", result_plan)) == 1


def test_partial_rebuild_statistics_do_not_shuffle_geometries(plans, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    stats_plans = [plan for plan in plans("rebuild_from_stage") if " AS m2#" in plan]
    assert len(stats_plans) == 3
    assert not re.search(r"\) Exchange\nInput .*wkb_geometry", "".join(stats_plans))


def test_expand_unit_parts_finds_unsplit_units_without_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    schema = "unit_id bigint, cff int, wkb_geometry binary"
    unsplit = (1, 0, box(5, 5, 6, 6))
    parts = [(1, None, box(0, 0, 1, 1)), (1, None, box(1, 0, 2, 1))]
    df = expand_unit_parts(
        frame(spark, [unsplit, (1, None, box(0, 0, 2, 1))], schema),
        frame(spark, parts, schema),
    )
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(df)
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(
        [unsplit, *parts], key=repr
    )


def test_nightly_build_repairs_parcels_once(plans):
    assert "".join(plans("record_statistics")).count("lw_repair(") == 1
