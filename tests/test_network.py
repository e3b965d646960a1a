"""Test the graph algorithms against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cabstand.network.catchments import zone_catchments
from cabstand.network.communities import zone_communities
from cabstand.network.flow_rank import zone_flow_rank
from cabstand.network.travel_times import zone_travel_times
from cabstand.schemas import ROUTE
from tests.builders import row_multiset, rows, make_trip, make_trips_df

INVALID_ROUTES = [(None, 1), (2, None)]


def make_route_trips_df(spark, routes):
    return make_trips_df(
        spark, [make_trip(route=route) for route in [*routes, *INVALID_ROUTES]]
    )


def random_routes(seed, num_locations, num_routes):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_locations), rng.randrange(-2, num_locations))
        for _ in range(num_routes)
    ]


@pytest.mark.parametrize(
    "routes",
    [
        random_routes(1, 20, 90),
        [(1, 2), (2, 1), (3, 3), (4, 1), (4, 5)],
        [(0, leaf) for leaf in range(1, 9)],
    ],
    ids=["random", "cycle and traps", "dead ends"],
)
def test_flow_rank_matches_exact_pagerank(spark, routes):
    ids = sorted({node for route in routes for node in route})
    transitions = np.zeros((len(ids), len(ids)))
    for src, dst in routes:
        transitions[ids.index(src), ids.index(dst)] += 1
    departures = transitions.sum(axis=1)
    arrivals = transitions.sum(axis=0)
    transitions[departures == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transitions.T, np.full(len(ids), 0.15 / len(ids))
    )

    result = np.array(sorted(rows(zone_flow_rank(make_route_trips_df(spark, routes)))))
    assert (
        result[:, :3].tolist() == np.column_stack([ids, departures, arrivals]).tolist()
    )
    assert np.abs(result[:, 3] - scores).sum() < 1e-9


def test_travel_times_match_floyd_warshall(spark):
    rng = random.Random(2)
    chain = [(n, n + 1) for n in range(20, 40)] * 3
    route_minutes = [
        (route, rng.choice([1, 2, 3, 4.001, 0, -5]))
        for route in [*random_routes(3, 12, 500), *INVALID_ROUTES * 3]
    ] + [(route, 1) for route in chain]
    durations = defaultdict(list)
    for (src, dst), minutes in route_minutes:
        if None not in (src, dst) and src != dst and minutes > 0:
            durations[src, dst].append(minutes * 60)
    min_costs = {
        route: (math.ceil(sorted(seconds)[(len(seconds) - 1) // 2]), 1)
        for route, seconds in durations.items()
        if len(seconds) >= 3
    }
    for via, src, dst in itertools.product(range(-2, 41), repeat=3):
        if src != dst and (src, via) in min_costs and (via, dst) in min_costs:
            path_cost = tuple(
                map(sum, zip(min_costs[src, via], min_costs[via, dst], strict=True))
            )
            min_costs[src, dst] = min(min_costs.get((src, dst), path_cost), path_cost)

    trips_df = make_trips_df(
        spark,
        [make_trip(minutes=minutes, route=route) for route, minutes in route_minutes],
    )
    assert sorted(rows(zone_travel_times(trips_df))) == sorted(
        (*k, *v) for k, v in min_costs.items()
    )
    assert min_costs[20, 40] == (1200, 20)


def test_catchments_handle_long_chains_and_cycles(spark):
    chain = [(n, n + 1) for n in range(40)]
    cycle_with_tail = [(100 + n, 100 + (n + 1) % 13) for n in range(13)] + [(50, 107)]
    branching_routes = [(200, 201), (200, 201), (200, 199)]
    catchments_df = zone_catchments(
        make_route_trips_df(spark, chain + cycle_with_tail + branching_routes)
    )
    assert row_multiset(catchments_df, "catchment_id", "catchment_size") == {
        (0, 41): 41,
        (50, 14): 14,
        (200, 2): 2,
        (199, 1): 1,
    }


def max_modularity_gain(routes, membership):
    """Return the maximum modularity gain from moving one location or merging two communities."""
    edges = np.array([route for route in routes if route[0] != route[1]])
    ids, edges = np.unique(edges, return_inverse=True)
    _, labels = np.unique(
        [membership[location] for location in ids], return_inverse=True
    )

    def modularity(node_labels):
        endpoint_labels = node_labels[edges]
        internal_fraction = np.mean(endpoint_labels[:, 0] == endpoint_labels[:, 1])
        return internal_fraction - np.sum(
            (np.bincount(endpoint_labels.ravel()) / edges.size) ** 2
        )

    communities = range(labels.max() + 2)
    move_candidates = (
        np.where(ids == node, target, labels) for node in ids for target in communities
    )
    merge_candidates = (
        np.where(labels == a, b, labels)
        for a, b in itertools.combinations(communities, 2)
    )
    return max(
        map(modularity, itertools.chain(move_candidates, merge_candidates))
    ) - modularity(labels)


@pytest.mark.parametrize(
    "routes",
    [
        random_routes(4, 25, 80),
        [(n, (n + 1) % 24) for n in range(24)],
        [(1, 2), (3, 3)],
    ],
    ids=["random", "ring", "one edge"],
)
def test_communities_are_a_local_optimum(spark, routes):
    result = zone_communities(make_route_trips_df(spark, routes)).collect()
    membership = {row.locationid: row.community_id for row in result}
    degrees = Counter(
        node for route in routes if route[0] != route[1] for node in route
    )
    assert {row.locationid: row.trip_ends for row in result} == degrees
    assert all(
        label <= location and membership[label] == label
        for location, label in membership.items()
    )
    assert max_modularity_gain(routes, membership) <= 1e-5


def test_recovers_known_communities_regardless_of_partitioning(spark):
    cliques = [range(start, start + 6) for start in (10, 20, 30)]
    internal_edges = [
        pair for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    trips_df = make_route_trips_df(
        spark, [*internal_edges, (10, 21), (22, 33), (34, 15)]
    )
    expected = {location: clique[0] for clique in cliques for location in clique}
    for input_df in (trips_df, trips_df.repartition(5)):
        assert (
            dict(rows(zone_communities(input_df), "locationid", "community_id"))
            == expected
        )


def test_citywide_communities_are_a_local_optimum(medium):
    membership = dict(
        rows(zone_communities(medium.trips()), "locationid", "community_id")
    )
    assert 1 < len(set(membership.values())) < 30
    assert (
        max_modularity_gain(rows(medium.trips().select(*ROUTE).dropna()), membership)
        <= 1e-5
    )
