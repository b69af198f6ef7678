"""In-memory reference model of the register, used to compute each job's expected output."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landweave.schemas import GEOMETRY, TABLES
from tests import planar

RELEASE_KEY = ("park_name", "access_typ", "manager_id", "park_url")


def to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_register(
    output_dir: Path,
    rows_by_table: dict[str, list[tuple]],
    base_dir: Path | None = None,
) -> str:
    """Write every table to Parquet, appending the given rows to those from ``base_dir`` if provided."""
    for name, schema in TABLES.items():
        table = to_arrow_table(rows_by_table.get(name, []), schema)
        if base_dir:
            table = pa.concat_tables(
                [pq.read_table(base_dir / f"{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def collect_rows(result: DataFrame | list[dict]) -> list[dict]:
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def group_rows(rows: Iterable[dict], *key_cols: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_cols)].append(row)
    return groups


def select_columns(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def assert_rows(
    result: DataFrame | list[dict],
    expected: Sequence[dict],
    *key_cols: str,
    slack: float = 1e-4,
) -> None:
    """Assert that the result has exactly the expected keys and matching values in the expected columns."""
    actual = collect_rows(result)
    assert Counter(tuple(map(row.get, key_cols)) for row in actual) == Counter(
        tuple(map(row.get, key_cols)) for row in expected
    )
    rows_by_key = group_rows(actual, *key_cols)
    for row in expected:
        approx_row = row | {
            name: pytest.approx(value, rel=1e-5, abs=slack)
            for name, value in row.items()
            if isinstance(value, float)
        }
        assert (
            select_columns(rows_by_key[tuple(map(row.get, key_cols))][0], *row)
            == approx_row
        )


def rings_by_key(result: DataFrame | list[dict], *key_cols: str) -> dict[tuple, list]:
    """Map each row's key to its polygon rings, rounded to about a centimetre and sorted to ignore writer ordering."""
    return {
        tuple(map(row.get, key_cols)): sorted(
            sorted(sorted((ring[1:] * np.pi).round(6).tolist()) for ring in rings)
            for rings in planar.parse(row[GEOMETRY])
        )
        for row in collect_rows(result)
    }


def net_acres(parcels: Iterable[dict]) -> float | None:
    shapes = [parcel["shape"] for parcel in parcels if parcel[GEOMETRY] is not None]
    return planar.covered_acres(shapes) if shapes else None


def summed_acres(parcels: Iterable[dict]) -> float:
    return sum((parcel["acres"] or 0 for parcel in parcels), 0.0)


def sum_rounded_acres(parcels: Iterable[dict]) -> int | None:
    acres = [
        planar.round_half_up(parcel["acres"])
        for parcel in parcels
        if parcel["acres"] is not None
    ]
    return int(planar.round_half_up(sum(acres), 0)) if acres else None


class Register:
    """Source tables loaded as lists of dictionaries, with parcels joined to their units and agencies."""

    def __init__(self, data_dir: str):
        self.tables = {
            name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            for name in TABLES
        }
        self.units = {row["unit_id"]: row for row in self.tables["land_unit"]}
        self.agencies = {row["agncy_id"]: row for row in self.tables["agency"]}
        deduplicated_edits = {
            row["edit_id"]: row for row in self.tables["holding_edit"]
        }
        self.edits = sorted(
            map(self.describe, deduplicated_edits.values()),
            key=lambda row: (row["edited_at"], row["edit_id"]),
        )
        self.parcels = [self.describe(row) for row in self.tables["holding"]]

    def describe(self, holding: dict) -> dict:
        unit = self.units.get(holding["unit_id"])
        attributes = unit or dict.fromkeys(TABLES["land_unit"].names)
        manager = self.agencies.get(attributes["mng_ag_id"], {})
        key = (
            [unit[name] for name in ("sub_name", "access_typ", "mng_ag_id", "park_url")]
            if unit
            else ["", "", 0, ""]
        )
        shape = planar.parse(holding[GEOMETRY])
        is_invalid = planar.is_invalid(shape)
        noded_shape = (
            planar.transform_rings(shape, planar.with_crossings)
            if is_invalid
            else shape
        )
        return {
            **attributes,
            **holding,
            "has_unit": unit is not None,
            "published": attributes["agncy_id"] in self.agencies,
            "manager": manager.get("agncy_id"),
            "manager_name": manager.get("agncy_name"),
            "manager_level": manager.get("agncy_lev"),
            "release_key": tuple(key),
            "shape": shape,
            "invalid": is_invalid,
            "acres": (
                None
                if holding[GEOMETRY] is None
                else planar.covered_acres([noded_shape])
            ),
        }

    def edited(self, edits: Iterable[dict] | None = None) -> list[dict]:
        """Return the parcels after replaying ``edits`` (all edits by default) in order as upserts and deletes."""
        parcels_by_id = {parcel["holding_id"]: parcel for parcel in self.parcels}
        for edit in self.edits if edits is None else edits:
            parcels_by_id[edit["holding_id"]] = None if edit["op"] == "delete" else edit
        return [parcel for parcel in parcels_by_id.values() if parcel]

    def ids_of(self, park_name: str, manager_id: int, access_typ: str) -> list[int]:
        """Look up the registry IDs for a natural key. Keys containing nulls never match."""
        key = (park_name, manager_id, access_typ)
        return (
            []
            if None in key
            else [row["suid_nma"] for row in self._registry.get(key, [])]
        )

    @cached_property
    def _registry(self) -> dict:
        return group_rows(
            self.tables["registry"], "park_name", "manager_id", "access_typ"
        )

    def unit_rows(self, parcels: Iterable[dict]) -> list[dict]:
        groups = group_rows(
            (parcel for parcel in parcels if parcel["published"]), "unit_id", "cff"
        )
        return [
            group[0] | {"acres": net_acres(group), "holdings": len(group)}
            for group in groups.values()
        ]

    def superunit_rows(
        self, parcels: Iterable[dict], *extra_key_cols: str
    ) -> list[dict]:
        published = (parcel for parcel in parcels if parcel["published"])
        return [
            group[0]
            | {
                "suid_nma": suid,
                "park_name": key[0],
                "manager_id": key[1],
                "parcels": group,
            }
            for key, group in group_rows(
                published, "sub_name", "mng_ag_id", "access_typ", *extra_key_cols
            ).items()
            for suid in self.ids_of(*key[:3]) or [None]
        ]

    @cached_property
    def land(self) -> list[dict]:
        """Parcels with non-empty geometry after repair, with that geometry stored under ``land``."""
        repaired_shapes = (
            planar.repair_to_trapezoids(p["shape"]) if p["invalid"] else p["shape"]
            for p in self.parcels
        )
        repaired_parcels = (
            parcel | {"land": shape}
            for parcel, shape in zip(self.parcels, repaired_shapes)
        )
        return [parcel for parcel in repaired_parcels if parcel["land"]]

    @cached_property
    def _boxes(self) -> np.ndarray:
        return np.array([planar.bounds(parcel["shape"]) for parcel in self.land])

    def around(self, shape: list, distance: float = 0.0) -> list[dict]:
        """Return non-empty parcels whose bounding boxes are within ``distance`` of the bounding box of ``shape``."""
        return [
            self.land[index]
            for index in planar.boxes_within(
                self._boxes, planar.bounds(shape), distance
            )
        ]

    @cached_property
    def adjoining(self) -> list[tuple[dict, dict]]:
        """Pairs of parcels at most 0.00002 degrees apart, with the lower holding ID first."""
        return [
            (a, b)
            for a in self.land
            for b in self.around(a["shape"], 0.00002)
            if a["holding_id"] < b["holding_id"]
            and planar.within(a["land"], b["land"], 0.00002)
        ]
