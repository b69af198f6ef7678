"""Validate unit names, labels and IDs against the registry and the label table."""

from pyspark.sql import DataFrame, SparkSession

from landweave.operators import registry
from landweave.operators.relational import first_per_key, update_from
from landweave.plans import audits
from landweave.queries import output_folder
from landweave.schemas import NATURAL_KEY
from landweave.sources.store import replace_table
from landweave.sources.tables import Tables


def unregistered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units' natural keys that are definitely missing from the registry, treating nulls as unknown."""
    tables = Tables(spark, data_dir)
    return registry.unregistered_keys(
        registry.count_units_per_key(tables.land_unit), tables.registry
    )


def first_unit_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate units by name, manager and access type, keeping the lowest unit ID."""
    units = registry.select_unit_keys(Tables(spark, data_dir).land_unit)
    attributes = units.select(
        *NATURAL_KEY, "unit_id", "park_url", "label_name", "county"
    )
    return first_per_key(attributes, NATURAL_KEY, ["unit_id"], count="units")


def update_unit_labels(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the unit table with labels updated from the label table; unmatched units keep their existing label."""
    tables = Tables(spark, data_dir)
    updated = update_from(tables.land_unit, tables.park_label, ["sub_name"])
    labelled_units = replace_table(
        updated, f"{output_folder(spark, out)}/labelled_units"
    )
    old_labels = tables.land_unit.selectExpr(
        "unit_id", "sub_name", "label_name", "label_name AS old_label"
    )
    report = update_from(
        old_labels, tables.park_label, ["sub_name"], matched="matched"
    ).drop("sub_name", "label_name")
    return labelled_units.join(report, "unit_id").select(
        "unit_id", "sub_name", "old_label", "label_name", "matched"
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels, units and registry rows that the build's joins would silently drop or fill with nulls."""
    tables = Tables(spark, data_dir)
    return audits.find_dangling_references(
        tables.holding, tables.land_unit, tables.agency, tables.registry
    )


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each registry entry's key is incomplete, has multiple IDs or is no longer used."""
    tables = Tables(spark, data_dir)
    return audits.audit_registry(tables.registry, tables.land_unit)


def renamed_park_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unregistered keys to unused registry entries by name, before new IDs are assigned."""
    tables = Tables(spark, data_dir)
    return audits.find_rename_candidates(tables.land_unit, tables.registry)


def park_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group units that are likely the same park, linked by a shared name and manager or a shared URL."""
    return audits.group_linked_units(Tables(spark, data_dir).land_unit)
