"""Monthly catchment areas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.basics import all_not_null
from cabstand.functions.wallclock import month_of
from cabstand.operators.joins import broadcast_if_few_rows
from cabstand.schemas import PICKUP_TIME, ROUTE
from cabstand.storage.scratch import checkpoint_iteration

_NODE_KEYS = ["pickup_month", "locationid"]


def zone_catchments(trips: DataFrame) -> DataFrame:
    """Link each location to its most frequent destination and find the connected components.

    Computed per pickup month. The lowest location id breaks ties and identifies each catchment.
    """
    edges = checkpoint_iteration(_main_destinations(trips))
    catchment_window = Window.partitionBy("pickup_month", "terminus")
    return edges.join(_label_components(edges), _NODE_KEYS).select(
        *_NODE_KEYS,
        "main_destination",
        F.min("locationid").over(catchment_window).alias("catchment_id"),
        F.count("*").over(catchment_window).alias("catchment_size"),
    )


def _main_destinations(trips: DataFrame) -> DataFrame:
    routes = (
        trips.filter(
            all_not_null(PICKUP_TIME) & (F.col("pulocationid") != F.col("dolocationid"))
        )
        .groupBy(month_of(PICKUP_TIME).alias("pickup_month"), *ROUTE)
        .count()
    )
    is_origin = F.col("locationid") == F.col("pulocationid")
    top_route = F.min(F.when(is_origin, F.struct(-F.col("count"), "dolocationid")))
    return (
        routes.withColumn("locationid", F.explode(F.array(*ROUTE)))
        .groupBy(*_NODE_KEYS)
        .agg(top_route["dolocationid"].alias("main_destination"))
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each location with the lowest id in the cycle or sink that its path reaches.

    With at most one outgoing edge each, two nodes are connected if and only if they reach the
    same cycle or sink. Pointer jumping on ``ahead`` resolves a chain in O(log n) iterations.
    """
    monthly_counts = edges.groupBy("pickup_month").count()
    node_count, max_chain_length = monthly_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    pointers = edges.select(
        *_NODE_KEYS,
        F.coalesce("main_destination", "locationid").alias("ahead"),
        F.col("locationid").alias("lowest"),
    )

    def join_successors(state: DataFrame) -> DataFrame:
        successors = state.toDF("pickup_month", "ahead", "further", "lowest_there")
        return state.join(
            broadcast_if_few_rows(successors, node_count or 0),
            ["pickup_month", "ahead"],
        )

    for _ in range((max_chain_length or 0).bit_length()):
        next_pointers = join_successors(pointers).select(
            *_NODE_KEYS,
            F.col("further").alias("ahead"),
            F.least("lowest", "lowest_there").alias("lowest"),
        )
        pointers = checkpoint_iteration(next_pointers)
    return join_successors(pointers).select(
        *_NODE_KEYS, F.col("lowest_there").alias("terminus")
    )
