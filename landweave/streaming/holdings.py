"""Tables seeded from the holdings and updated from the edit stream, handling late and duplicate edits."""

from pyspark.sql import DataFrame

from landweave.functions import geometry as geo
from landweave.operators.relational import union_by_name, sums_of
from landweave.operators.skew import join_lookup
from landweave.plans.changes import (
    EXACT_ACRES_TYPE,
    drop_tombstones,
    merge_edits,
    init_edit_metadata,
    get_unapplied_edits,
)
from landweave.plans.holdings import with_access_and_agency
from landweave.schemas import GEOMETRY, UNIT_KEY
from landweave.sources.scratch import materialize
from landweave.sources.store import Tag
from landweave.sources.tables import Tables
from landweave.streaming.batches import StreamJob


class CurrentHoldings(StreamJob):
    """Merges incoming edits into the holdings table."""

    def __init__(self, tables: Tables, out: str):
        super().__init__(tables, out)
        self.holdings = self.bucketed("holdings", "holding_id").seed(
            init_edit_metadata(tables.holding)
        )

    def apply(self, batch: DataFrame, tag: Tag) -> None:
        merge_edits(self.holdings, batch, tag)

    def result(self) -> DataFrame:
        return drop_tombstones(self.holdings.read())


class ManagerAcres(StreamJob):
    """Incrementally maintains the holding count and acreage of each managing agency.

    The job stores each holding's contribution to its agency's totals, without geometries. An edit
    retracts the old contribution and adds the new one.
    """

    def __init__(self, tables: Tables, out: str):
        super().__init__(tables, out)
        self.shares = self.bucketed("shares", "holding_id").seed(
            self._shares(init_edit_metadata(tables.holding))
        )
        self.totals = self.table("totals").seed(
            self._add_up(self._signed(self.shares.read(), +1))
        )

    def apply(self, batch: DataFrame, tag: Tag) -> None:
        changes_df = materialize(
            self._shares(get_unapplied_edits(self.shares.near(batch), batch))
        )
        previous_df = changes_df.where("before IS NOT NULL").select("before.*")
        # Write totals first: a replayed batch only yields the same changes until the shares are merged.
        totals_df = self._add_up(
            self.totals.read(),
            self._signed(changes_df, +1),
            self._signed(previous_df, -1),
        )
        self.totals.replace(totals_df, tag)
        self.shares.merge(changes_df, ["holding_id"], tag=tag)

    def result(self) -> DataFrame:
        enriched_df = join_lookup(self.totals.read(), self.tables.agency, ["agncy_id"])
        return enriched_df.selectExpr(
            "agncy_id", "agncy_name", "holdings", "double(coalesce(acres, 0)) AS acres"
        )

    def _shares(self, df: DataFrame) -> DataFrame:
        acres_df = df.withColumn(
            "acres", geo.acres(geo.repair(GEOMETRY)).cast(EXACT_ACRES_TYPE)
        ).drop(GEOMETRY)
        enriched_df = with_access_and_agency(
            acres_df, self.tables.land_unit, self.tables.agency
        )
        return enriched_df.select(*acres_df.columns, "agncy_id").drop(*UNIT_KEY)

    @staticmethod
    def _signed(contributions: DataFrame, sign: int) -> DataFrame:
        return drop_tombstones(contributions).selectExpr(
            "agncy_id", f"{sign} AS holdings", f"{sign} * acres AS acres"
        )

    @staticmethod
    def _add_up(*dfs: DataFrame) -> DataFrame:
        return (
            union_by_name(*dfs)
            .groupBy("agncy_id")
            .agg(*sums_of(["holdings", "acres"]))
            .where("holdings > 0")
        )
