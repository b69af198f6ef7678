"""The nightly build: store three layers, publish them as zipped Shapefiles and record their statistics.

A build is identified by its date and first stage. Each output is tagged with the builds that wrote
it, so rerunning a build is idempotent: it skips completed steps and resumes from there.
"""

import datetime
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from landweave.plans.acreage import REPORTED_AGENCIES
from landweave.plans.history import (
    REPORT_COLUMNS,
    append_history,
    report_rows,
    stats_snapshot,
)
from landweave.plans.holdings import holdings_view
from landweave.plans.publishing import publish_archives
from landweave.plans.units import (
    expand_unit_parts,
    build_superunit_layer,
    build_unit_layer,
    dissolve_units,
)
from landweave.sources.history_csv import export_history_csv, read_history_csv
from landweave.sources.scratch import scratch_scope
from landweave.sources.store import Output, Publication, StoredTable
from landweave.sources.tables import Tables

STAGES = ("holdings", "units", "superunits_nma")


class NightlyOutputs:
    """The tables and publications that nightly builds write to one output folder."""

    def __init__(self, spark: SparkSession, out: str):
        self.layers = {
            stage: StoredTable(spark, f"{out}/layers/{stage}") for stage in STAGES
        }
        self.archives = {
            stage: Publication(spark, f"{out}/archives/{stage}") for stage in STAGES
        }
        self.unit_parts = StoredTable(spark, f"{out}/layers/unit_parts")
        self.history = StoredTable(spark, f"{out}/history")
        self.history_csv = Publication(spark, f"{out}/history_csv")

    def every_output(self) -> list[Output]:
        """Return all tables and publications."""
        return [
            *self.layers.values(),
            self.unit_parts,
            *self.archives.values(),
            self.history,
            self.history_csv,
        ]

    def store_units(
        self,
        holding: DataFrame,
        tables: Tables,
        tag: str | None = None,
        repaired: bool = False,
    ) -> None:
        """Overwrite the unit layer, and store large unit geometries as size-bounded parts for the next stage."""
        unions = dissolve_units(holding, repaired).stored()
        self.layers["units"].replace(
            build_unit_layer(unions, tables.land_unit, tables.agency), tag
        )
        if unions.heavy is not None:
            self.unit_parts.replace(
                unions.heavy_parts(), self.layers["units"].version().number
            )

    def store_superunits(
        self, tables: Tables, quick: bool = False, tag: str | None = None
    ) -> DataFrame:
        """Rebuild and overwrite the super-unit layer from the stored units, and return it."""
        units = self.layers["units"].read()
        if self.unit_parts.has_tag(self.layers["units"].version().number):
            units = expand_unit_parts(units, self.unit_parts.read())
        superunits = build_superunit_layer(
            units, tables.agency, tables.registry, shrink=not quick, by_label=not quick
        )
        return self.layers["superunits_nma"].replace(superunits, tag).read()

    def publish(self, stage: str, tag: str | None = None) -> Publication:
        """Export a stage's stored layer, replacing its archives."""
        return publish_archives(
            self.archives[stage], self.layers[stage].read(), stage, tag
        )

    def published_history(self) -> DataFrame:
        """Read the published history CSV."""
        return read_history_csv(
            self.history_csv.spark, self.history_csv.folder(), REPORT_COLUMNS
        )


def run_nightly(
    tables: Tables,
    out: str,
    stats_date: datetime.datetime,
    first_stage: str = STAGES[0],
    stop_after: str | None = None,
    quick: bool = False,
    publish: bool = True,
    agencies: Mapping[str, str] = REPORTED_AGENCIES,
) -> NightlyOutputs:
    """Rebuild ``first_stage`` and every later layer in ``out``, then record the statistics.

    Earlier layers are left unchanged. ``stop_after`` ends the run early so it can be resumed later.
    ``quick`` skips shrinking the buffered super-units and ignores labels. The inputs are never modified.
    """
    stages = STAGES[_position(first_stage) : _position(stop_after or STAGES[-1]) + 1]
    tables.check("holding", "land_unit", "agency", "registry", "stats_history")
    outputs = NightlyOutputs(tables.spark, out)
    build_tag = f"{stats_date.isoformat()} from {first_stage}"
    # Export each stored layer while the next is built, to use the cores left idle by straggler tasks.
    with ThreadPoolExecutor(1) as pool:
        export = inheritable_thread_target(tables.spark)(outputs.publish)
        futures = []
        for stage in stages:
            if not outputs.layers[stage].has_tag(build_tag):
                with scratch_scope():
                    _store_layer(stage, tables, outputs, build_tag, quick)
            if publish:
                futures.append(pool.submit(export, stage, build_tag))
        for future in futures:
            future.result()
    if stop_after is None:
        if not outputs.history.has_tag(build_tag):
            units, superunits = (outputs.layers[stage].read() for stage in STAGES[1:])
            with scratch_scope():
                view = _get_or_build_view(tables, outputs, build_tag, shapes=False)
                snapshot = stats_snapshot(view, units, superunits, stats_date, agencies)
                append_history(
                    outputs.history.seed(tables.stats_history), snapshot, build_tag
                )
        history = outputs.history.read()
        outputs.history_csv.replace(
            lambda folder: export_history_csv(report_rows(history), folder), build_tag
        )
    return outputs


def _position(stage: str) -> int:
    if stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; choose from {STAGES}")
    return STAGES.index(stage)


def _store_layer(
    stage: str, tables: Tables, outputs: NightlyOutputs, build_tag: str, quick: bool
) -> None:
    holdings = outputs.layers["holdings"]
    if stage == "holdings":
        holdings.replace(_get_or_build_view(tables, outputs, build_tag), build_tag)
    elif stage == "units":
        # Derive units from this build's stored holdings, so both layers stay consistent even if the input changes.
        is_stored = holdings.has_tag(build_tag)
        outputs.store_units(
            holdings.read() if is_stored else tables.holding,
            tables,
            build_tag,
            repaired=is_stored,
        )
    else:
        outputs.store_superunits(tables, quick, build_tag)


def _get_or_build_view(
    tables: Tables, outputs: NightlyOutputs, build_tag: str, shapes: bool = True
) -> DataFrame:
    """Return the stored holdings view if this build wrote it; otherwise compute it from the input tables."""
    holdings_table = outputs.layers["holdings"]
    if holdings_table.has_tag(build_tag):
        return holdings_table.read()
    return holdings_view(tables.holding, tables.land_unit, tables.agency, shapes=shapes)
