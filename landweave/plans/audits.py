"""Data quality checks that report what editors should correct before the next build or release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.operators.dissolve import find_dissolved_holes
from landweave.operators.graph import add_component
from landweave.operators.layers import is_sliver, repair_layer
from landweave.operators.registry import (
    get_min_id_per_key,
    select_unit_keys,
    count_units_per_key,
)
from landweave.operators.relational import union_by_name, with_column_once
from landweave.operators.similar_names import find_similar_names
from landweave.operators.skew import join_lookup
from landweave.schemas import GEOMETRY, NATURAL_KEY
from landweave.sources.scratch import materialize

MIN_HOLE_M2 = 1
MAX_RENAME_DISTANCE = 2


def find_dangling_references(
    holding: DataFrame, unit: DataFrame, agency: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the rows that the build's joins would drop or leave unmatched, with the number of affected holdings."""

    def find_unmatched(references: DataFrame, parent: DataFrame, key: str) -> DataFrame:
        return join_lookup(
            references, parent.selectExpr(f"{key} AS ref_id"), ["ref_id"], "left_anti"
        )

    unit_checks = join_lookup(
        unit, holding.groupBy("unit_id").count(), ["unit_id"]
    ).selectExpr(
        "stack(3, 'unit_without_owner', agncy_id, 'unit_without_manager', mng_ag_id, 'unit_without_holdings', NULL)"
        " AS (problem, ref_id)",
        "unit_id AS row_id",
        "coalesce(count, 0) AS holdings",
    )
    agency_refs = union_by_name(
        unit_checks.where("problem <> 'unit_without_holdings' OR holdings = 0"),
        registry.selectExpr(
            "'registry_without_manager' AS problem",
            "suid_nma AS row_id",
            "manager_id AS ref_id",
        ),
    )
    unit_refs = holding.selectExpr(
        "'holding_without_unit' AS problem",
        "holding_id AS row_id",
        "unit_id AS ref_id",
        "1L AS holdings",
    )
    return union_by_name(
        find_unmatched(unit_refs, unit, "unit_id"),
        find_unmatched(agency_refs, agency, "agncy_id"),
    )


def audit_registry(registry: DataFrame, unit: DataFrame) -> DataFrame:
    """Classify each registry row by whether its natural key is incomplete, already has a lower id or is unused."""
    per_key = join_lookup(
        get_min_id_per_key(registry, "lowest"), count_units_per_key(unit), NATURAL_KEY
    )
    return join_lookup(registry, per_key, NATURAL_KEY).selectExpr(
        "suid_nma",
        *NATURAL_KEY,
        "coalesce(lowest, suid_nma) AS first_suid",
        "coalesce(units, 0) AS units",
        "CASE WHEN lowest IS NULL THEN 'incomplete' WHEN lowest <> suid_nma THEN 'second_id'"
        " WHEN units IS NULL THEN 'unused' ELSE 'ok' END AS finding",
    )


def find_rename_candidates(
    unit: DataFrame, registry: DataFrame, max_distance: int = MAX_RENAME_DISTANCE
) -> DataFrame:
    """Match each unregistered key by name to the closest unused registry row with the same manager and access."""
    blocking_keys = ["manager_id", "access_typ"]
    all_keys = union_by_name(
        select_unit_keys(unit).select(*NATURAL_KEY, "unit_id"),
        registry.select(*NATURAL_KEY, "suid_nma"),
    )
    per_key = all_keys.dropna(subset=NATURAL_KEY).groupBy(
        F.col("park_name").alias("name"), *blocking_keys
    )
    key_counts = per_key.agg(
        F.count("unit_id").alias("units"),
        F.count("suid_nma").alias("ids"),
        F.min("suid_nma").alias("suid_nma"),
    )
    unmatched = materialize(key_counts.where("units = 0 OR ids = 0"))
    unused = unmatched.where("units = 0")
    pairs = find_similar_names(
        unmatched.where("ids = 0"), unused, blocking_keys, max_distance
    )
    candidates = join_lookup(
        pairs,
        unused.withColumnRenamed("name", "other"),
        ["other", *blocking_keys],
        "inner",
    )
    best_matches = candidates.groupBy(
        F.col("name").alias("park_name"), *blocking_keys
    ).agg(
        F.min(F.struct("distance", "suid_nma", "other")).alias("nearest"),
        F.sum("ids").alias("candidates"),
    )
    return best_matches.selectExpr(
        *NATURAL_KEY,
        "nearest.suid_nma",
        "nearest.other AS old_name",
        "nearest.distance",
        "candidates",
    )


def group_linked_units(unit: DataFrame) -> DataFrame:
    """Group units into connected components, linking those that share a name and manager, or a URL."""
    attributes = unit.selectExpr(
        "unit_id AS a",
        "stack(2, 'name', sub_name, mng_ag_id, 'page', park_url, 0L) AS (kind, text, manager)",
    ).where("text <> '' AND manager IS NOT NULL")
    join_keys = ["kind", "text", "manager"]
    # Link each unit only to the lowest unit id with the same join key, to avoid generating all pairs.
    min_ids = (
        attributes.groupBy(join_keys)
        .agg(F.min("a").alias("b"), F.count("*").alias("units"))
        .where("units > 1")
    )
    edges = join_lookup(attributes, min_ids, join_keys, "inner").where("a <> b")
    members = materialize(
        add_component(
            select_unit_keys(unit).select("unit_id", *NATURAL_KEY), "unit_id", edges
        )
    )
    totals = members.groupBy("component").agg(
        F.min("unit_id").alias("group_id"),
        F.count("*").alias("group_units"),
        F.count_distinct(F.struct(*NATURAL_KEY)).alias("group_keys"),
    )
    return join_lookup(
        members.select("unit_id", "component"), totals, ["component"], "inner"
    ).drop("component")


def find_sliver_holes(holding: DataFrame) -> DataFrame:
    """Return the units whose exact dissolve has holes with a mean width under two metres."""
    holes = find_dissolved_holes(
        holding.where("unit_id IS NOT NULL"), ["unit_id"], repair_layer
    )
    measured = with_column_once(holes, "hole", geo.measure(geo.transform(GEOMETRY)))
    classified = measured.where(f"hole.area >= {MIN_HOLE_M2}").withColumn(
        "sliver", is_sliver(F.col("hole"))
    )
    per_unit = classified.groupBy("unit_id")
    return per_unit.agg(
        F.expr("count_if(sliver) AS slivers"),
        F.expr("sum(hole.area) FILTER (WHERE sliver) AS sliver_m2"),
        F.expr("count_if(NOT sliver) AS other_holes"),
    ).where("slivers > 0")
