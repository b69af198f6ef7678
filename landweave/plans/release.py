"""Release job: dissolve holdings exactly into super-units with stable IDs across releases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.operators.closing import close_gaps
from landweave.operators.dissolve import dissolve_with_measures, union_by_group
from landweave.operators.layers import TOLERANCE, repair_layer, round_acres
from landweave.operators.registry import (
    get_min_id_per_key,
    register_keys,
    select_unit_keys,
)
from landweave.operators.relational import (
    add_default_columns,
    add_null_columns,
    distinct_keys,
    duplicate_keys,
    union_by_name,
    update_from,
)
from landweave.operators.skew import join_lookup
from landweave.operators.tiling import add_wkb_size
from landweave.plans.publishing import publish_archives
from landweave.plans.units import join_unit_owner
from landweave.schemas import AGENCY, GEOMETRY, MASTER_TABLES, NATURAL_KEY, UNIT_KEY
from landweave.sources.scratch import materialize, scratch_scope
from landweave.sources.store import Publication, StoredTable, replace_table
from landweave.sources.tables import Tables

# Release grouping columns, with the defaults used for parcels that have no matching unit.
KEY_DEFAULTS = {
    "park_name": ("", "string"),
    "access_typ": ("", "string"),
    "manager_id": (0, "bigint"),
    "park_url": ("", "string"),
}
RELEASE_KEY = list(KEY_DEFAULTS)
LOOKUP_COLUMN_TYPES = {
    "suid_nma": "bigint",
    "su_status": "string",
    "mng_agncy": "string",
    "layer": "string",
    "label_name": "string",
}


@dataclass(frozen=True)
class Release:
    """Output tables written by a release."""

    superunits: DataFrame
    registry: DataFrame
    duplicate_keys: DataFrame


def run_release(tables: Tables, out: str) -> Release:
    """Build a release in the folder ``out``, seeding its registry from the input registry."""
    tables.check(*MASTER_TABLES)
    with scratch_scope():
        keys = materialize(release_keys(tables.holding, tables.land_unit))
        registry = register_keys(stored_registry(tables, out), keys)
        # Run the lookups on the keys alone, so geometries go through one join instead of three.
        enriched_keys = enrich_release_keys(
            keys, registry, tables.agency, tables.park_label
        )
        layer = replace_table(
            release_layer(tables.holding, tables.land_unit, enriched_keys),
            f"{out}/superunits",
        )
        duplicates = replace_table(
            duplicate_keys(layer, NATURAL_KEY), f"{out}/duplicate_keys"
        )
    return Release(layer, registry, duplicates)


def publish_release(
    release: Release, tables: Tables, out: str
) -> dict[str, Publication]:
    """Write the release's unit layer and sliver-filled super-unit layer, and publish both as archives."""
    with scratch_scope():
        units = release_unit_layer(
            tables.holding, tables.land_unit, tables.agency, tables.park_label
        )
        enriched_keys = release.superunits.select(*RELEASE_KEY, *LOOKUP_COLUMN_TYPES)
        filled = fill_slivers(keyed_parcels(tables.holding, tables.land_unit))
        superunits = join_lookup(
            filled, enriched_keys, RELEASE_KEY, nulls_match=True
        ).select(release.superunits.columns)
        layers = {
            "units": replace_table(units, f"{out}/units"),
            "superunits": replace_table(superunits, f"{out}/finished_superunits"),
        }
    return {
        name: publish_archives(
            Publication(tables.spark, f"{out}/archives/{name}"), layer, name
        )
        for name, layer in layers.items()
    }


def stored_registry(tables: Tables, out: str) -> StoredTable:
    """Return the registry table shared by all releases in ``out``, seeding it if needed."""
    return StoredTable(tables.spark, f"{out}/registry").seed(tables.registry)


def with_release_key(df: DataFrame, unit: DataFrame) -> DataFrame:
    """Add the name, access type, manager and URL of each row's unit, using defaults for unmatched rows."""
    attributes = select_unit_keys(unit).select("unit_id", *RELEASE_KEY)
    return update_from(
        add_default_columns(df, KEY_DEFAULTS), attributes, ["unit_id"], unique=True
    )


def keyed_parcels(holding: DataFrame, unit: DataFrame) -> DataFrame:
    """Return holding geometries with their release key, as input to a single dissolve."""
    return with_release_key(add_wkb_size(holding), unit).drop("holding_id", *UNIT_KEY)


def release_keys(holding: DataFrame, unit: DataFrame) -> DataFrame:
    """Return the distinct super-unit keys of a release without reading geometry."""
    return distinct_keys(
        with_release_key(distinct_keys(holding, ["unit_id"]), unit), RELEASE_KEY
    )


def staged_units(holding: DataFrame, unit: DataFrame) -> DataFrame:
    """Dissolve holdings by unit ID, including orphans, and add the release key."""
    keyed = with_release_key(dissolve_with_measures(holding, ["unit_id"]), unit)
    return keyed.select(GEOMETRY, "unit_id", *RELEASE_KEY, "exact_acres")


def join_unit_labels(
    df: DataFrame, unit: DataFrame, agency: DataFrame, park_label: DataFrame
) -> DataFrame:
    """Join each row to its unit, owner and every label row for the unit's name; drop unmatched rows."""
    with_owner = join_unit_owner(df, unit.drop("label_name"), agency)
    return join_lookup(with_owner, park_label, ["sub_name"], "inner")


def release_unit_layer(
    holding: DataFrame, unit: DataFrame, agency: DataFrame, park_label: DataFrame
) -> DataFrame:
    """Build the release's unit layer with owners, acreage and labels from the label table."""
    dissolved = round_acres(
        dissolve_with_measures(holding.where("unit_id IS NOT NULL"), ["unit_id"])
    )
    labelled = join_unit_labels(dissolved, unit, agency, park_label)
    return labelled.selectExpr(
        *(
            "unit_id",
            GEOMETRY,
            "sub_name AS unit_name",
            "access_typ",
            "mng_ag_id AS manager_id",
            "park_url",
        ),
        *(
            "county",
            "own_type",
            "p_des_tp",
            *AGENCY.names,
            "label_name",
            "acres",
            "exact_acres",
        ),
    )


def enrich_release_keys(
    keys: DataFrame, registry: DataFrame, agency: DataFrame, park_label: DataFrame
) -> DataFrame:
    """Add each release key's lowest registry ID and its status, the manager's name and layer, and the label."""
    enriched = add_null_columns(keys, LOOKUP_COLUMN_TYPES)
    enriched = update_from(
        enriched, registry.select(*NATURAL_KEY, "suid_nma", "su_status"), NATURAL_KEY
    )
    enriched = update_from(enriched, manager_names(agency), ["manager_id"], unique=True)
    return update_from(
        enriched, park_label.withColumnRenamed("sub_name", "park_name"), ["park_name"]
    )


def release_layer(
    holding: DataFrame, unit: DataFrame, enriched_keys: DataFrame
) -> DataFrame:
    """Dissolve holdings by release key, and add each key's attributes and acreage."""
    dissolved = round_acres(
        dissolve_with_measures(keyed_parcels(holding, unit), RELEASE_KEY), "gis_acres"
    )
    joined = join_lookup(dissolved, enriched_keys, RELEASE_KEY, nulls_match=True)
    return joined.select(
        GEOMETRY, *RELEASE_KEY, *LOOKUP_COLUMN_TYPES, "gis_acres", "exact_acres"
    )


def manager_names(agency: DataFrame) -> DataFrame:
    """Return a lookup of the agency columns included in a release, keyed by ``manager_id``."""
    return agency.selectExpr(
        "agncy_id AS manager_id", "agncy_name AS mng_agncy", "layer"
    )


def fill_slivers(parcels: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Dissolve ``keyed_parcels`` output into super-units, fill sliver holes and narrow gaps, and simplify.

    ``united_acres`` and ``closed_acres`` are each geometry's area before and after filling;
    ``gis_acres`` is its area after simplification.
    """
    parts = materialize(
        union_by_group(parcels, RELEASE_KEY, prepare=repair_layer).measured_parts(
            "united_acres"
        )
    )
    return round_acres(
        close_gaps(parts, RELEASE_KEY, tolerance, ["united_acres"]), "gis_acres"
    )


def rank_managers(release: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top managers by total ``gis_acres``, grouped by name. Null totals rank first."""
    totals = release.groupBy("mng_agncy").agg(F.sum("gis_acres").alias("gis_acres"))
    sort_key = F.expr(
        "struct(gis_acres IS NOT NULL, -gis_acres, mng_agncy IS NULL, mng_agncy, gis_acres) AS rank"
    )
    ranked = (
        totals.select(sort_key)
        .orderBy("rank")
        .limit(top_n)
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
    )
    return ranked.select(F.posexplode("ranks")).selectExpr(
        "pos + 1 AS position", "col.mng_agncy", "double(col.gis_acres) AS gis_acres"
    )


def register_release(
    registry: StoredTable, holding: DataFrame, unit: DataFrame
) -> DataFrame:
    """Register the holdings' natural keys and return each with its lowest ``suid_nma``."""
    keys = distinct_keys(release_keys(holding, unit), NATURAL_KEY)
    return join_lookup(
        keys, get_min_id_per_key(register_keys(registry, keys), "suid_nma"), NATURAL_KEY
    )


def compare_releases(first: DataFrame, second: DataFrame) -> DataFrame:
    """Classify each natural key as kept, added or dropped between two releases, with its ID in each."""
    combined = union_by_name(
        first.selectExpr(*NATURAL_KEY, "suid_nma AS first_suid", "1 AS release"),
        second.selectExpr(*NATURAL_KEY, "suid_nma AS second_suid", "2 AS release"),
    )
    change_type = (
        F.when(F.max("release") == 1, "dropped")
        .when(F.min("release") == 2, "added")
        .otherwise("kept")
    )
    return combined.groupBy(NATURAL_KEY).agg(
        change_type.alias("change"),
        F.min("first_suid").alias("first_suid"),
        F.min("second_suid").alias("second_suid"),
    )
