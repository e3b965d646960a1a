"""Shortest travel times between all locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.basics import integer_divide
from cabstand.functions.wallclock import SECOND, trip_duration_micros
from cabstand.operators.joins import broadcast_if_few_rows
from cabstand.operators.running import exact_percentiles
from cabstand.schemas import DROPOFF_TIME, PICKUP_TIME, ROUTE
from cabstand.storage.scratch import checkpoint_iteration


def zone_travel_times(trips: DataFrame, least_trips: int = 3) -> DataFrame:
    """The quickest chain of observed routes between any two locations, ridden directly or not.

    A route with ``least_trips`` or more trips is a leg, which takes their lower median time,
    rounded up to whole seconds.
    """
    is_usable = (F.col("pulocationid") != F.col("dolocationid")) & (
        F.col(DROPOFF_TIME) > F.col(PICKUP_TIME)
    )
    legs = (
        exact_percentiles(
            trips.filter(is_usable), trip_duration_micros(), ROUTE, {"median": 50}
        )
        .filter(F.col("value_count") >= least_trips)
        .select(*ROUTE, integer_divide(F.col("median") + SECOND - 1, SECOND))
    )
    chains = shortest_paths(legs.toDF("origin", "destination", "length"))
    return chains.toDF("origin_id", "destination_id", "travel_seconds", "legs")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """The least ``length`` from every ``origin`` to every ``destination`` that it reaches, and the
    fewest ``hops`` that achieve it. Lengths are positive whole numbers.

    Each step doubles the number of hops covered. A best path that is longer than those known
    starts with a known one of exactly the greatest length so far, so only these are extended.
    """
    edges = checkpoint_iteration(edges)
    frontier_size = edges.count()
    # One number orders paths by length and then hops, which keeps the aggregation hash-based.
    hop_limit = 2 * frontier_size + 1
    cost = F.col("cost")
    hops = cost % hop_limit
    best = edges.select(
        "origin", "destination", (F.col("length") * hop_limit + 1).alias("cost")
    )

    # The join yields far more rows than it reads, so its input size must not set its parallelism.
    tasks = edges.sparkSession.sparkContext.defaultParallelism
    covered = 1
    while frontier_size:
        frontier = best.filter(hops == covered).toDF("origin", "via", "cost_to_via")
        extended = (
            best.repartition(tasks, "destination")
            .withColumnRenamed("origin", "via")
            .join(broadcast_if_few_rows(frontier, frontier_size), "via")
            .filter(F.col("origin") != F.col("destination"))
            .select(
                "origin", "destination", (F.col("cost_to_via") + cost).alias("cost")
            )
        )
        candidates = best.unionByName(extended).groupBy("origin", "destination")
        best = checkpoint_iteration(candidates.agg(F.min(cost).alias("cost")))
        covered *= 2
        frontier_size = best.filter(hops == covered).count()

    return best.select(
        "origin",
        "destination",
        integer_divide(cost, hop_limit).alias("length"),
        hops.cast("int").alias("hops"),
    )
