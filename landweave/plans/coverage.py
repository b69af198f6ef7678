"""Net protected acreage, counting land covered by overlapping parcels only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.functions import tiles
from landweave.operators.dissolve import (
    dissolve_to_polygons,
    dissolve_with_measures,
    aggregate_union,
)
from landweave.operators.layers import add_exact_acres, add_part_counts, repair_layer
from landweave.operators.net_area import net_acres, sum_acres, unions_by_tile
from landweave.operators.relational import union_by_name, update_where
from landweave.operators.skew import join_lookup
from landweave.operators.tiling import add_wkb_size
from landweave.plans.acreage import OPEN_ACCESS
from landweave.plans.holdings import flag_and_repair, join_unit
from landweave.schemas import GEOMETRY, UNIT_KEY
from landweave.sources.scratch import materialize

CELLS_PER_DEGREE = 100
MIN_CELL_ACRES = 0.01


def build_manager_footprints(holding: DataFrame, unit: DataFrame) -> DataFrame:
    """Dissolve holdings by manager id; holdings without a unit or a manager form one null group."""
    managed = join_unit(
        add_wkb_size(holding), unit, "mng_ag_id AS manager_id"
    ).withColumn("holdings", F.lit(1))
    footprints = dissolve_with_measures(managed, ["manager_id"], ["holdings"])
    return footprints.selectExpr(
        "manager_id", "holdings", GEOMETRY, "exact_acres AS acres"
    )


def tracts_by_manager(holding: DataFrame, unit: DataFrame) -> DataFrame:
    """Return one row per polygon of ``build_manager_footprints``, with its hole count and acreage."""
    managed = join_unit(add_wkb_size(holding), unit, "mng_ag_id AS manager_id")
    tracts = dissolve_to_polygons(managed, ["manager_id"], repair_layer)
    return add_exact_acres(add_part_counts(tracts)).drop("polygons")


def net_acres_by_county(holding: DataFrame, unit: DataFrame) -> DataFrame:
    """Compute gross, net and net open-access acreage per county and overall."""
    parcels = join_unit(add_wkb_size(holding), unit, "county", "access_typ").drop(
        "holding_id", *UNIT_KEY
    )
    is_open = F.col("access_typ").eqNullSafe(OPEN_ACCESS)
    subsets = {"open_land": is_open, "land": ~is_open}
    tiled = unions_by_tile(
        parcels, [], subsets, sums=["acres"], prepare=_repair_and_measure, by=["county"]
    )
    # All counties use the same tiles, so the total can union the county geometries without reprocessing parcels.
    counties = materialize(tiled.withColumn("land", geo.union(F.array(*subsets))))
    unions = [aggregate_union(name).alias(name) for name in subsets]
    overall = counties.groupBy("tile").agg(F.sum("acres").alias("acres"), *unions)
    grains = union_by_name(
        counties.withColumn("grain", F.lit("county")),
        overall.withColumn("grain", F.lit("total")),
    )
    geometries = {"net_acres": F.col("land"), "open_acres": F.col("open_land")}
    totals = sum_acres(grains, ["grain", "county"], geometries, ["acres"])
    return totals.fillna(0.0, ["acres", *geometries]).withColumnRenamed(
        "acres", "gross_acres"
    )


def _repair_and_measure(rows: DataFrame) -> DataFrame:
    return add_exact_acres(repair_layer(rows))


def reconcile_acres(
    holding: DataFrame, unit: DataFrame, agency: DataFrame
) -> DataFrame:
    """Return the publication status and the summed and dissolved acreage for each unit and cff flag."""

    def add_metrics(rows: DataFrame) -> DataFrame:
        measured = add_exact_acres(flag_and_repair(rows))
        return measured.withColumns(
            {"holdings": F.lit(1), "repaired": F.col("repaired").cast("int")}
        )

    unit_totals = net_acres(
        holding.drop("holding_id"),
        UNIT_KEY,
        ["holdings", "repaired", "acres"],
        add_metrics,
    )
    unit_status = join_lookup(
        unit, agency.selectExpr("agncy_id", "'published' AS fate"), ["agncy_id"]
    )
    return join_unit(
        unit_totals, unit_status, "coalesce(fate, 'no_owner') AS fate"
    ).selectExpr(
        *UNIT_KEY,
        "coalesce(fate, 'no_unit') AS fate",
        "holdings",
        "repaired",
        "coalesce(acres, 0) AS summed_acres",
        "coalesce(net_acres, 0) AS dissolved_acres",
    )


def acres_by_cell(
    holding: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Compute the covered acreage and holding count for each cell of a longitude/latitude grid."""
    x, y = F.col("cell_x"), F.col("cell_y")
    cell = tiles.box(*(edge / cells_per_degree for edge in (x, y, x + 1, y + 1)))

    def count_holdings(rows: DataFrame) -> DataFrame:
        overlaps_cell = geo.acres(tiles.clip(GEOMETRY, cell)) >= MIN_CELL_ACRES
        return repair_layer(rows).withColumn("holdings", overlaps_cell.cast("int"))

    keys = ["cell_x", "cell_y"]
    parcels = _explode_to_cells(holding, cells_per_degree)
    tiled = unions_by_tile(
        parcels, keys, {"land": F.lit(True)}, ["holdings"], count_holdings
    )
    totals = sum_acres(tiled, keys, {"acres": tiles.clip("land", cell)}, ["holdings"])
    return totals.where(F.col("acres") >= MIN_CELL_ACRES)


def _explode_to_cells(holding: DataFrame, cells_per_degree: int) -> DataFrame:
    """Emit a row per cell in each bounding box. Geometries larger than a cell are clipped to its 3x3 neighbourhood."""

    def grid_line(index: str) -> Column:
        return F.expr(f"({index}) / {cells_per_degree}D")

    def explode_axis(axis: str) -> Column:
        first, last = (
            f"int(floor(box.{axis}{bound} * {cells_per_degree}))"
            for bound in ("min", "max")
        )
        return F.expr(f"explode(sequence({first}, {last}))")

    is_large = F.expr(
        f"greatest(box.xmax - box.xmin, box.ymax - box.ymin) * {cells_per_degree} > 1"
    )
    x_strip = tiles.box(
        grid_line("cell_x - 1"),
        F.col("box.ymin"),
        grid_line("cell_x + 2"),
        F.col("box.ymax"),
    )
    y_strip = tiles.box(
        F.col("box.xmin"),
        grid_line("cell_y - 1"),
        F.col("box.xmax"),
        grid_line("cell_y + 2"),
    )
    df = holding.select(GEOMETRY, geo.bounds(GEOMETRY).alias("box"))
    df = update_where(df, {GEOMETRY: geo.repair(GEOMETRY)}, is_large)
    df = update_where(
        df.withColumn("cell_x", explode_axis("x")),
        {GEOMETRY: tiles.clip(GEOMETRY, x_strip)},
        is_large,
    )
    df = update_where(
        df.withColumn("cell_y", explode_axis("y")),
        {GEOMETRY: tiles.clip(GEOMETRY, y_strip)},
        is_large,
    )
    return df.drop("box")
