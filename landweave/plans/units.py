"""Build the nightly layers by dissolving holdings into units and units into super-units."""

from pyspark.sql import DataFrame

from landweave.operators.closing import close_gaps, dissolve_tolerant
from landweave.operators.dissolve import Unions, unchanged, union_by_group
from landweave.operators.layers import TOLERANCE, repair_layer, round_acres
from landweave.operators.relational import distinct_keys, project_layer
from landweave.operators.skew import broadcast_if_small, join_lookup
from landweave.schemas import AGENCY, GEOMETRY, MEASURES, NATURAL_KEY, UNIT_KEY

UNIT_COLUMNS = [
    "unit_id",
    GEOMETRY,
    "unit_name",
    "access_typ",
    "mng_ag_id",
    "park_url",
    "cff",
    "county",
    "own_type",
    "p_des_tp",
    *AGENCY.names,
    "label_name",
    "acres",
]
MANAGER_DETAILS = ["agncy_name", "agncy_lev", "agncy_typ", "layer", "agncy_web"]


def join_unit_owner(df: DataFrame, unit: DataFrame, agency: DataFrame) -> DataFrame:
    """Add all unit and owning agency columns, dropping rows whose unit or agency is missing."""
    return join_lookup(
        join_lookup(df, unit, ["unit_id"], "inner"), agency, ["agncy_id"], "inner"
    )


def join_manager(df: DataFrame, agency: DataFrame) -> DataFrame:
    """Left-join the managing agency's attributes on ``manager_id``; unmatched rows get nulls."""
    return join_lookup(
        df,
        agency.selectExpr("agncy_id AS manager_id", *MANAGER_DETAILS),
        ["manager_id"],
    )


def join_registry(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Left-join ``suid_nma`` on the natural key, giving one row per matching ID or a null ID if unmatched."""
    return join_lookup(df, registry.select(*NATURAL_KEY, "suid_nma"), NATURAL_KEY)


def dissolve_units(holding: DataFrame, repaired: bool = False) -> Unions:
    """Dissolve parcels by unit and cff flag, applying the nightly geometry repair unless already ``repaired``."""
    return union_by_group(
        holding.where("unit_id IS NOT NULL"),
        UNIT_KEY,
        prepare=unchanged if repaired else repair_layer,
    )


def build_unit_layer(unions: Unions, unit: DataFrame, agency: DataFrame) -> DataFrame:
    """Return one geometry per ``dissolve_units`` group, with unit attributes, owner and measures."""
    enriched = join_unit_owner(
        round_acres(unions.outlines().measured().rows()), unit, agency
    )
    return enriched.withColumnRenamed("sub_name", "unit_name").select(
        *UNIT_COLUMNS, "exact_acres", "vertices"
    )


def expand_unit_parts(units: DataFrame, parts: DataFrame) -> DataFrame:
    """Expand each unit found in ``parts`` to one row per part, leaving other units unchanged."""
    split_keys = distinct_keys(parts, UNIT_KEY)
    unsplit = join_lookup(
        units,
        broadcast_if_small(split_keys, split_keys.count()),
        UNIT_KEY,
        "left_anti",
        nulls_match=True,
    )
    return unsplit.unionByName(
        join_lookup(parts, units.drop(GEOMETRY), UNIT_KEY, "inner", nulls_match=True)
    )


def superunit_keys(units: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the key and ID of each super-unit row these units produce, without reading geometry."""
    keyed = units.withColumnsRenamed(
        {"sub_name": "park_name", "mng_ag_id": "manager_id"}
    )
    return join_registry(
        distinct_keys(keyed, [*NATURAL_KEY, "park_url", "label_name"]), registry
    )


def build_superunit_layer(
    units: DataFrame,
    agency: DataFrame,
    registry: DataFrame,
    tolerance: float = TOLERANCE,
    shrink: bool = True,
    by_label: bool = True,
) -> DataFrame:
    """Dissolve stored units by name, manager, access type, URL and label, closing narrow gaps.

    Agency columns in this layer refer to the manager. Without ``shrink``, geometries stay buffered and
    unsimplified, which is faster; with it, ``closed_acres`` is their area before simplification.
    """
    extra_keys = ["park_url", "label_name"] if by_label else ["park_url"]
    passthrough_columns = {name: name for name in ("access_typ", *extra_keys, GEOMETRY)}
    keyed = project_layer(
        units,
        {"park_name": "unit_name", "manager_id": "mng_ag_id", **passthrough_columns},
    )
    dissolve_fn = close_gaps if shrink else dissolve_tolerant
    dissolved = round_acres(dissolve_fn(keyed, [*NATURAL_KEY, *extra_keys], tolerance))
    measure_columns = [
        name for name in ("acres", *MEASURES) if name in dissolved.columns
    ]
    return join_registry(join_manager(dissolved, agency), registry).select(
        "suid_nma",
        GEOMETRY,
        "park_name",
        "access_typ",
        "manager_id",
        *MANAGER_DETAILS,
        *extra_keys,
        *measure_columns
    )
