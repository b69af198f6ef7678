"""Parcel overlap and adjacency analysis: neighbours, contiguous blocks and hops to open-access land."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.operators.copies import digest, deduplicate_shapes
from landweave.operators.graph import find_nearest_source, add_component
from landweave.operators.layers import TOLERANCE, repair_layer, reproject_layer
from landweave.operators.nearest import find_nearest_shapes
from landweave.operators.proximity import (
    OVERLAPPING,
    SHAPES_PER_BATCH,
    near_links,
    near_pairs,
)
from landweave.operators.skew import join_lookup
from landweave.operators.tiling import materialize_with_bounds
from landweave.plans.acreage import OPEN_ACCESS
from landweave.plans.holdings import join_unit
from landweave.schemas import GEOMETRY
from landweave.sources.scratch import materialize

# Parcels count as adjacent up to the widest gap that super-units bridge.
MAX_ADJACENCY_GAP = 2 * TOLERANCE
MIN_OVERLAP_M2 = 1.0
# In metres: distances below TOUCHING count as zero, and those within AS_NEAR of the minimum count as ties.
TOUCHING, AS_NEAR = 0.01, 2.0


def find_overlapping_pairs(
    holding: DataFrame, min_overlap_m2: float = MIN_OVERLAP_M2
) -> DataFrame:
    """Return each pair of holdings that overlap by at least ``min_overlap_m2``, with the lower id first."""

    def build_overlap(a: Column, b: Column) -> Column:
        sides = [
            F.struct(side["holding_id"].alias("holding"), side["unit_id"].alias("unit"))
            for side in (a, b)
        ]
        intersection_area = geo.area_square_metres(
            geo.intersection(a[GEOMETRY], b[GEOMETRY])
        )
        overlap_area = F.when(a[GEOMETRY] == b[GEOMETRY], a["m2"]).otherwise(
            intersection_area
        )
        return F.struct(
            F.least(*sides).alias("a"),
            F.greatest(*sides).alias("b"),
            overlap_area.alias("overlap_m2"),
        )

    repaired = repair_layer(holding.select("holding_id", "unit_id", GEOMETRY))
    with_bounds = materialize_with_bounds(
        repaired.withColumn("m2", geo.area_square_metres(GEOMETRY))
    )
    candidates = with_bounds.where(F.col("m2") >= min_overlap_m2 / 2)
    pairs = near_pairs(
        candidates,
        OVERLAPPING,
        "holding_id",
        build_overlap,
        most_shapes=SHAPES_PER_BATCH,
    )
    return pairs.where(F.col("overlap_m2") >= min_overlap_m2).selectExpr(
        "a.holding AS holding_a",
        "b.holding AS holding_b",
        "a.unit AS unit_a",
        "b.unit AS unit_b",
        "(a.unit = b.unit) IS TRUE AS same_unit",
        "overlap_m2",
    )


def find_adjacent_units(
    holding: DataFrame, unit: DataFrame, max_gap: float = MAX_ADJACENCY_GAP
) -> DataFrame:
    """Return each pair of known units with adjacent holdings, and whether their name, manager and access match."""

    def build_contact(a: Column, b: Column) -> Column:
        unit_ids = a["unit_id"], b["unit_id"]
        contact_count = (a["copies"] * b["copies"]).alias("contacts")
        return F.struct(
            F.least(*unit_ids).alias("unit_a"),
            F.greatest(*unit_ids).alias("unit_b"),
            contact_count,
        )

    shapes = deduplicate_shapes(holding.where("unit_id IS NOT NULL"), ["unit_id"]).drop(
        "shape_id"
    )
    contacts = near_pairs(
        shapes, max_gap, "unit_id", build_contact, most_shapes=SHAPES_PER_BATCH
    )
    pairs = contacts.groupBy("unit_a", "unit_b").agg(
        F.sum("contacts").alias("contacts")
    )
    for side in "ab":
        attributes = unit.selectExpr(
            f"unit_id AS unit_{side}",
            f"struct(sub_name, mng_ag_id, access_typ) AS {side}",
        )
        pairs = join_lookup(pairs, attributes, [f"unit_{side}"], "inner")
    return pairs.selectExpr(
        "unit_a",
        "unit_b",
        "contacts",
        "a.sub_name <=> b.sub_name AS same_name",
        "a.mng_ag_id <=> b.mng_ag_id AS same_manager",
        "a.access_typ <=> b.access_typ AS same_access",
    )


def blocks(holding: DataFrame, max_gap: float = MAX_ADJACENCY_GAP) -> DataFrame:
    """Label each non-empty holding with its connected component's lowest holding id, holding count and unit count."""
    shapes = deduplicate_shapes(holding, [], F.min("holding_id").alias("node"))
    nodes = shapes.where("box IS NOT NULL").select("shape_id", "node")
    labelled = add_component(nodes, "node", near_links(shapes, max_gap, "node"))
    parcels = holding.select(
        "holding_id", "unit_id", digest(GEOMETRY).alias("shape_id")
    )
    members = materialize(
        join_lookup(parcels, labelled, ["shape_id"], "inner").drop("shape_id", "node")
    )
    totals = members.groupBy("component").agg(
        F.min("holding_id").alias("block_id"),
        F.count("*").alias("block_holdings"),
        F.count_distinct("unit_id").alias("block_units"),
    )
    return join_lookup(members, totals, ["component"], "inner").drop(
        "unit_id", "component"
    )


def compute_hops_to_open_access(
    holding: DataFrame, unit: DataFrame, max_gap: float = MAX_ADJACENCY_GAP
) -> DataFrame:
    """For each non-empty holding, return the minimum hop count to an open-access holding and that holding's id."""

    def build_edge(a: Column, b: Column) -> Column:
        return F.struct(a["node"].alias("a"), b["node"].alias("b"))

    parcels = join_unit(
        holding.withColumn("shape_id", digest(GEOMETRY)), unit, "access_typ"
    )
    parcels = parcels.withColumn("is_open", F.col("access_typ").eqNullSafe(OPEN_ACCESS))
    shapes = deduplicate_shapes(parcels, ["is_open"], F.min("holding_id").alias("node"))
    # All open holdings share one `party` key, since edges between them cannot shorten any path.
    keyed_shapes = shapes.withColumn("party", F.expr("if(is_open, NULL, node)")).drop(
        "shape_id"
    )
    sources = shapes.where("is_open").selectExpr("node", "0 AS steps", "node AS source")
    hops = find_nearest_source(
        near_pairs(
            keyed_shapes, max_gap, "party", build_edge, most_shapes=SHAPES_PER_BATCH
        ),
        sources,
    )
    nodes = join_lookup(
        shapes.where("box IS NOT NULL").select("shape_id", "is_open", "node"),
        hops,
        ["node"],
    )
    return join_lookup(parcels, nodes, ["shape_id", "is_open"], "inner").selectExpr(
        "holding_id",
        "if(is_open, 0, steps) AS steps",
        "if(is_open, holding_id, source) AS open_holding_id",
    )


def suggest_units_for_orphans(holding: DataFrame, unit: DataFrame) -> DataFrame:
    """For each holding without a known unit, suggest the most common unit among its nearest assigned holdings."""
    parcels = join_unit(holding, unit, "true AS placed")
    orphans = parcels.where("placed IS NULL")
    queries = materialize_with_bounds(reproject_layer(deduplicate_shapes(orphans)))
    targets = materialize_with_bounds(
        reproject_layer(deduplicate_shapes(parcels.where("placed"), ["unit_id"])).drop(
            "shape_id"
        )
    )
    distance = F.expr(f"if(distance < {TOUCHING}, 0, distance)")
    neighbours = find_nearest_shapes(queries, targets, AS_NEAR).withColumn(
        "distance_m", distance
    )
    per_unit = neighbours.where(f"apart <= distance_m + {AS_NEAR}").groupBy(
        "seeker", "distance_m", "unit_id"
    )
    votes = per_unit.agg(F.sum("copies").alias("votes"))
    suggestions = votes.groupBy("seeker", "distance_m").agg(
        F.expr("min_by(unit_id, struct(-votes, unit_id)) AS suggested_unit_id"),
        F.count("*").alias("candidate_units"),
    )
    by_shape = suggestions.join(
        queries.selectExpr("row_no AS seeker", "shape_id"), "seeker"
    ).drop("seeker")
    orphan_keys = orphans.select(
        "holding_id", "unit_id", digest(GEOMETRY).alias("shape_id")
    )
    return join_lookup(orphan_keys, by_shape, ["shape_id"]).drop("shape_id")
