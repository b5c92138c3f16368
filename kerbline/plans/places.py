"""Proximity search and spatial clustering of lots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import has_valid_coordinates, to_cartesian
from kerbline.operators.components import connected_components
from kerbline.operators.joins import join_lookup
from kerbline.operators.nearby import build_cell_graph, find_nearest_lots
from kerbline.operators.register import get_lot_capacities
from kerbline.operators.slots import get_latest_events
from kerbline.scratch import materialize
from kerbline.sources.tables import read_table

MAX_SUGGESTIONS = 3
SUGGESTION_RADIUS_M = 1000
WALKING_DISTANCE_M = 300


def nearest_free_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each lot, return the three nearest other lots within 1 km that have a free slot."""
    lots = (
        read_table(spark, data_dir, "lots")
        .where(has_valid_coordinates())
        .select("lot_id", *to_cartesian())
    )
    available_lots = materialize(
        get_latest_events(read_table(spark, data_dir, "slot_events"))
        .where(~F.col("occupied"))
        .groupBy("lot_id")
        .agg(F.count("*").alias("free_slots"))
        .join(lots, "lot_id")
    )
    nearest_lots = find_nearest_lots(
        lots, available_lots, MAX_SUGGESTIONS, SUGGESTION_RADIUS_M
    )
    free_slot_counts = available_lots.select(
        F.col("lot_id").alias("other_lot_id"), "free_slots"
    )
    return join_lookup(nearest_lots, free_slot_counts, ["other_lot_id"]).select(
        "lot_id", "place", "other_lot_id", "distance_m", "free_slots"
    )


def walkable_lot_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lots into connected components with edges of up to 300 m, and sum their capacity.

    Each group is identified by its minimum ``lot_id``. Lots without valid coordinates form
    singleton groups.
    """
    lots = read_table(spark, data_dir, "lots")
    lot_cells, edges = build_cell_graph(
        lots.where(has_valid_coordinates()).select("lot_id", *to_cartesian()),
        WALKING_DISTANCE_M,
    )
    components = materialize(connected_components(edges)).withColumnRenamed(
        "node", "cell"
    )
    clustered_lots = join_lookup(lot_cells, components, ["cell"]).select(
        "lot_id",
        F.concat(F.lit("cell "), F.coalesce("component", "cell")).alias("group"),
    )
    singleton_lots = lots.where(~has_valid_coordinates()).select(
        "lot_id", F.concat(F.lit("lot "), "lot_id")
    )
    members = clustered_lots.union(singleton_lots)
    group_stats = materialize(
        members.join(
            get_lot_capacities(read_table(spark, data_dir, "slots")), "lot_id", "left"
        )
        .groupBy("group")
        .agg(
            F.min("lot_id").alias("group_lot_id"),
            F.count("*").alias("group_lots"),
            F.coalesce(F.sum("capacity"), F.lit(0)).alias("group_capacity"),
        )
    )
    return join_lookup(members, group_stats, ["group"]).drop("group")
