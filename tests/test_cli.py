"""CLI tests that run in the shared test Spark session."""

import csv
import json
import re
import subprocess
import sys
import zipfile
from pathlib import Path

import pytest

from landweave.cli import main
from landweave.schemas import STATS_HISTORY
from tests import planar
from tests.register import write_register


def test_list_describes_every_query(capsys):
    main(["list"])
    assert "build_units: Dissolve parcels" in capsys.readouterr().out


def test_nightly_prints_published_directory(spark, data_dir, tmp_path, capsys):
    dir_options = ["--input", data_dir, "--output", str(tmp_path)]
    main(["nightly", *dir_options, "--date", "2025-01-01", "--stop-after", "holdings"])
    (published_dir,) = capsys.readouterr().out.splitlines()
    assert {zipfile.is_zipfile(path) for path in Path(published_dir).iterdir()} == {
        True
    }


def test_query_saves_its_result(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "acres_by_access",
            "--input",
            data_dir,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1


def test_nightly_rejects_unknown_stage(tmp_path):
    with pytest.raises(SystemExit):
        main(
            [
                "nightly",
                "--input",
                "in",
                "--output",
                str(tmp_path),
                "--date",
                "2025-01-01",
                "--from-stage",
                "parks",
            ]
        )


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory) -> tuple[str, str]:
    """Run a single-parcel build and return its input and output directories.

    The parcel's agency is mapped to ``usfs_acres``, the first of the seven agency columns.
    """
    parcel = (1, 1, 0, planar.grid_box(0, 0, 10, 10))
    rows = {
        "holding": [parcel],
        "land_unit": [(1, "Park", "", 5, 5)],
        "agency": [(5, "A=B")],
    }
    dirs = write_register(tmp_path_factory.mktemp("small"), rows), str(
        tmp_path_factory.mktemp("build")
    )
    options = ["--date", "2025-01-01", "--agency", "usfs_acres=A=B"]
    main(["nightly", "--input", dirs[0], "--output", dirs[1], *options])
    return dirs


def manifest(output_dir: Path) -> dict[str, list[str]]:
    return json.loads((output_dir / "manifest.json").read_text())["products"]


def test_stats_history_reports_configured_agency(build, tmp_path):
    main(
        [
            "publish",
            "--build",
            build[1],
            "--output",
            str(tmp_path),
            "--product",
            "stats_history",
        ]
    )
    csv_texts = [
        (tmp_path / file).read_text() for file in manifest(tmp_path)["stats_history"]
    ]
    rows = [row for text in csv_texts for row in csv.DictReader(text.splitlines())]
    assert list(rows[0]) == STATS_HISTORY.names
    assert {row["usfs_acres"] for row in rows} == {
        "",
        str(round(planar.ring_acres(planar.grid_box(0, 0, 10, 10)))),
    }


def test_publish_keeps_manifest_path_and_does_not_rebuild(build, tmp_path, capsys):
    build_paths = set(Path(build[1]).rglob("*"))
    command = ["publish", "--build", build[1], "--output", str(tmp_path)]
    main(command)
    before = manifest(tmp_path)
    main([*command, "--product", "holdings_nightly"])
    after = manifest(tmp_path)
    assert capsys.readouterr().out.splitlines() == [f"{tmp_path}/manifest.json"] * 2
    assert len(after) == 4
    assert [product for product in after if after[product] != before[product]] == [
        "holdings_nightly"
    ]
    listed_paths = {tmp_path / file for files in after.values() for file in files}
    assert listed_paths == {*tmp_path.rglob("*.zip"), *tmp_path.rglob("*.csv")}
    assert set(Path(build[1]).rglob("*")) == build_paths


def test_publish_does_not_overwrite_unrelated_manifest(build, tmp_path):
    (tmp_path / "manifest.json").write_text('{"name": "web app"}')
    with pytest.raises(ValueError, match="another folder"):
        main(["publish", "--build", build[1], "--output", str(tmp_path)])


def test_query_writes_files_to_output_directory(build, tmp_path):
    main(["query", "publish_holdings", "--input", build[0], "--output", str(tmp_path)])
    assert list(tmp_path.rglob("*.shp"))
    with pytest.raises(SystemExit, match="stores nothing"):
        main(["query", "total_acres", "--input", build[0], "--output", str(tmp_path)])


def test_nightly_subprocess_logs_superseded_versions_without_deleting_files(build):
    archives_dir = Path(build[1], "archives", "holdings")
    (v1_dir,), unrelated_file = archives_dir.glob("v1-*"), archives_dir / "notes.txt"
    unrelated_file.write_text("someone else's")
    options = [
        "--input",
        build[0],
        "--output",
        build[1],
        "--date",
        "2025-01-02",
        "--stop-after",
        "holdings",
    ]
    command = [sys.executable, "-m", "landweave", "nightly", *options]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    )
    superseded = re.findall("superseded: (.*)", result.stderr)
    assert superseded == [
        str(*Path(build[1], "layers", "holdings").glob("v1-*")),
        str(v1_dir),
    ]
    assert (
        str(*archives_dir.glob("v2-*")) in result.stdout
        and str(v1_dir) not in result.stdout
    )
    assert v1_dir.exists() and unrelated_file.read_text() == "someone else's"
