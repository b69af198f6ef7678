"""Tests for Shapefile delivery queries against an independent reference parser."""

import pytest

from landweave.queries import deliveries, streams
from landweave.schemas import GEOMETRY
from landweave.sources.store import StoredTable
from tests import planar, shapefile_bytes
from tests.register import assert_rows, select_columns, collect_rows


@pytest.fixture(scope="module")
def delivered(register) -> list[dict]:
    """Return each delivery with its status, its non-deleted records and the ID of any delivery it duplicates."""
    parsed_deliveries, first_id_by_content = [], {}
    for row in sorted(
        register.tables["shapefile_delivery"],
        key=lambda delivery: delivery["delivery_id"],
    ):
        files = row["shp"], row["shx"], row["dbf"]
        row = row | {
            "status": shapefile_bytes.status(*files),
            "records": None,
            "repeat_of": None,
            "live": [],
        }
        if row["status"] == "ok":
            records = [
                select_columns(row, "delivery_id") | record
                for record in shapefile_bytes.records(*files)
            ]
            for record in records:
                record["shape"] = shapefile_bytes.rings_to_shape(record["rings"])
                record["degrees"] = planar.transform_rings(
                    record["shape"], planar.from_mercator
                )
            row |= {
                "records": len(records),
                "live": [record for record in records if not record["deleted"]],
            }
            row["repeat_of"] = first_id_by_content.get(files[::2])
            first_id_by_content.setdefault(files[::2], row["delivery_id"])
        parsed_deliveries.append(row)
    return parsed_deliveries


def get_failed_deliveries(delivered: list[dict], *columns: str) -> list[dict]:
    return [
        select_columns(row, "delivery_id", *columns)
        for row in delivered
        if row["status"] != "ok"
    ]


def fields(record: dict, *columns: str) -> dict:
    return {
        column: record.get(column) for column in ("delivery_id", "record_no", *columns)
    }


def test_validation_quarantines_invalid_deliveries(
    spark, data_dir, delivered, tmp_path
):
    actual_df = deliveries.validate_deliveries(spark, data_dir, str(tmp_path))
    assert_rows(
        actual_df,
        [select_columns(row, *actual_df.columns) for row in delivered],
        "delivery_id",
    )
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert_rows(
        quarantine_df,
        get_failed_deliveries(delivered, "status", "shp", "shx", "dbf"),
        "delivery_id",
    )


def test_import_shapefiles(spark, data_dir, delivered, tmp_path):
    expected = []
    for record in (record for row in delivered for record in row["live"]):
        shape = record["shape"]
        geometry_stats = {
            "polygons": len(shape),
            "holes": sum(map(len, shape)) - len(shape),
            "vertices": len(planar.points(shape)),
            "planar_area": planar.ring_area(shape),
        }
        attributes = fields(record, "unit_id", "cff", "park_name", "acq_date") | {
            "srid": 3857
        }
        expected.append(
            attributes | (geometry_stats if shape else dict.fromkeys(geometry_stats))
        )
    actual = collect_rows(deliveries.import_shapefiles(spark, data_dir, str(tmp_path)))
    assert_rows(actual, expected, "delivery_id", "record_no")
    for polygon in (
        polygon for row in actual for polygon in planar.parse(row[GEOMETRY])
    ):
        assert planar.area_where(
            [[polygon]], lambda winding: winding[:, 0] < 0
        ) == pytest.approx(0, abs=1e-6)
    assert_rows(
        StoredTable(spark, f"{tmp_path}/rejected").read(),
        get_failed_deliveries(delivered),
        "delivery_id",
    )


def test_append_is_idempotent_and_skips_duplicate_deliveries(
    spark, data_dir, register, delivered, tmp_path
):
    expected = [
        fields(record, "unit_id", "cff")
        | {"acres": planar.covered_acres([record["degrees"]])}
        | {"min_lon": pytest.approx(planar.bounds(record["degrees"])[0], abs=1e-11)}
        | {"min_lat": pytest.approx(planar.bounds(record["degrees"])[1], abs=1e-11)}
        for row in delivered
        for record in row["live"]
        if row["repeat_of"] is None and record["shape"]
    ]
    actual = collect_rows(
        deliveries.append_delivered_parcels(spark, data_dir, str(tmp_path))
    )
    assert_rows(actual, expected, "delivery_id", "record_no")
    assert min(row["holding_id"] for row in actual) > max(
        parcel["holding_id"] for parcel in register.parcels
    )
    assert_rows(
        deliveries.append_delivered_parcels(spark, data_dir, str(tmp_path)),
        actual,
        "holding_id",
    )
    holdings = register.tables["holding"] + [
        {"holding_id": new_id} for new_id in {row["holding_id"] for row in actual}
    ]
    assert_rows(
        StoredTable(spark, f"{tmp_path}/extended_holdings").read(),
        holdings,
        "holding_id",
    )


def test_delivery_coverage(spark, data_dir, register, delivered):
    expected = []
    for record in (
        record for row in delivered for record in row["live"] if record["shape"]
    ):
        parcel, nearby = [record["degrees"]], [
            other["shape"] for other in register.around(record["degrees"])
        ]
        acres = {
            "acres": planar.covered_acres(parcel),
            "covered_acres": planar.covered_acres(parcel, nearby),
        }
        holding_count = sum(
            planar.covered_acres(parcel, [shape]) >= 0.001 for shape in nearby
        )
        thresholded_acres = {
            name: value if value >= 0.001 else 0.0 for name, value in acres.items()
        }
        expected.append(
            fields(record) | thresholded_acres | {"holdings": holding_count}
        )
    assert_rows(
        deliveries.delivery_coverage(spark, data_dir),
        expected,
        "delivery_id",
        "record_no",
    )


def test_stream_shapefile_import(spark, data_dir, delivered, tmp_path):
    expected = [
        select_columns(row, "delivery_id", "agncy_id")
        | {
            "status": "loaded" if row["status"] == "ok" else "rejected",
            "features": len(row["live"]),
            "null_shapes": sum(not record["shape"] for record in row["live"]),
            "vertices": sum(
                len(planar.points(record["shape"])) for record in row["live"]
            ),
        }
        for row in delivered
    ]
    assert_rows(
        streams.stream_shapefile_import(spark, data_dir, str(tmp_path)),
        expected,
        "delivery_id",
    )
    expected_features = [
        fields(record, "park_name") for row in delivered for record in row["live"]
    ]
    assert_rows(
        StoredTable(spark, f"{tmp_path}/features").read(),
        expected_features,
        "delivery_id",
        "record_no",
    )
    assert_rows(
        StoredTable(spark, f"{tmp_path}/quarantine").read(),
        get_failed_deliveries(delivered, "status"),
        "delivery_id",
    )
