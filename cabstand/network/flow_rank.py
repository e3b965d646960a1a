"""PageRank of locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.basics import all_not_null
from cabstand.operators.frames import create_local_df, union_all
from cabstand.operators.joins import broadcast_if_few_rows
from cabstand.schemas import ROUTE
from cabstand.storage.scratch import checkpoint_iteration

# Virtual node that all random jumps pass through. Its id is outside the range of location ids.
_TELEPORT_NODE = 2**40

_STEPS_PER_CHECKPOINT = 8


def zone_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank of each location, with routes weighted by trip count.

    With probability ``damping`` the random walk follows an outgoing trip. Otherwise, and always
    at dangling nodes, it teleports to a random location. Scores sum to 1, with a total absolute
    error of at most ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    routes = checkpoint_iteration(
        trips.filter(all_not_null(*ROUTE)).groupBy(*ROUTE).count()
    )
    locations = checkpoint_iteration(_location_trip_counts(routes))
    location_count = locations.count()
    if not location_count:
        return locations.withColumn("score", F.lit(0.0))

    transitions = checkpoint_iteration(
        _build_transitions(routes, locations, location_count, damping)
    )
    total_trips = locations.agg(F.sum("arrivals")).scalar()
    initial_ranks = locations.select(
        F.col("locationid").cast("long").alias("node"),
        (F.col("arrivals") / total_trips).alias("share"),
    )
    # Tighten the tolerance: renormalizing without the teleport node scales up ranks and errors.
    ranks = _iterate_until_converged(
        initial_ranks, transitions, damping, tolerance * (1 - damping)
    )
    scored = locations.join(ranks, F.col("locationid") == F.col("node"))
    total_location_rank = (
        ranks.filter(F.col("node") != _TELEPORT_NODE).agg(F.sum("share")).scalar()
    )
    return scored.select(
        *locations.columns, (F.col("share") / total_location_rank).alias("score")
    )


def _iterate_until_converged(
    ranks: DataFrame, transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration until the ranks are provably within ``tolerance`` of their limit.

    Each iteration multiplies the error by at most ``damping``, so the L1 change over a batch of
    iterations bounds the remaining error.
    """
    transitions = broadcast_if_few_rows(transitions, transitions.count())
    contraction = damping**_STEPS_PER_CHECKPOINT
    error_bound = 2.0
    while error_bound > tolerance:
        previous_ranks = ranks
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = _apply_transitions(ranks, transitions)
        ranks = checkpoint_iteration(ranks)
        error_bound = (
            min(error_bound, _l1_distance(previous_ranks, ranks) / (1 - contraction))
            * contraction
        )
    return ranks


def _location_trip_counts(routes: DataFrame) -> DataFrame:
    departures = routes.select("pulocationid", "count", F.lit(0))
    arrivals = routes.select("dolocationid", F.lit(0), "count")
    return (
        departures.union(arrivals)
        .toDF("locationid", "departures", "arrivals")
        .groupBy("locationid")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )


def _build_transitions(
    routes: DataFrame, locations: DataFrame, location_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (``chance``) of each edge from ``node`` to ``target``.

    Random jumps go through the teleport node to avoid an edge between every pair of locations.
    Its self-loop speeds up convergence without changing the locations' relative ranks.
    """
    location = F.col("locationid")
    teleport_node = F.lit(_TELEPORT_NODE)
    trip_edges = routes.join(locations, F.col("pulocationid") == location)
    teleport_probability = F.when(F.col("departures") > 0, 1 - damping).otherwise(1.0)
    self_loop = [(_TELEPORT_NODE, _TELEPORT_NODE, 1 - damping)]
    transition_dfs = [
        trip_edges.select(*ROUTE, damping * F.col("count") / F.col("departures")),
        locations.select(location, teleport_node, teleport_probability),
        locations.select(teleport_node, location, F.lit(damping / location_count)),
        create_local_df(
            routes.sparkSession, self_loop, "node long, target long, chance double"
        ),
    ]
    return union_all(df.toDF("node", "target", "chance") for df in transition_dfs)


def _apply_transitions(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    return (
        ranks.join(transitions, "node")
        .groupBy(F.col("target").alias("node"))
        .agg(F.sum(F.col("share") * F.col("chance")).alias("share"))
    )


def _l1_distance(previous: DataFrame, current: DataFrame) -> float:
    signed_ranks = current.unionByName(previous.withColumn("share", -F.col("share")))
    changes = signed_ranks.groupBy("node").agg(F.abs(F.sum("share")).alias("change"))
    return changes.agg(F.sum("change")).first()[0]
