"""Tests that compare the graph analyses with reference implementations of standard algorithms."""

from __future__ import annotations

import heapq
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from ridelake.analytics import network
from ridelake.analytics.riders import linked_accounts
from ridelake.operators.graph.paths import shortest_paths
from tests.support import at, make_flat_trip, collect_sorted_rows, table

START = at("2020-03-08 01:58:00")


def flat_trips(spark, routes):
    """Build a DataFrame with one trip per (src, dst, seconds) route, plus trips with null station IDs."""
    rides = [
        make_flat_trip(str(START), str(START + timedelta(seconds=seconds)), a, b)
        for a, b, seconds in routes
    ]
    return table(
        spark,
        "flat_trips",
        [
            *rides,
            make_flat_trip(None, None, 1, None),
            make_flat_trip(None, None, None, 1),
            {},
        ],
    )


def generate_clustered_routes(seed, num_stations, num_rides, intra_cluster_prob=0.8):
    """Generate routes mostly within clusters of ten consecutive station IDs, with origins skewed toward station 0."""
    rng, routes = Random(seed), []
    for _ in range(num_rides):
        src = rng.choice([0, *rng.choices(range(num_stations), k=4)])
        dst = (
            src // 10 * 10 + rng.randrange(10)
            if rng.random() < intra_cluster_prob
            else rng.randrange(num_stations)
        )
        routes.append(
            (src, dst, rng.choice([-5, 0.5, 60, 120, 120.9, 180, 240, 100_000]))
        )
    return routes


def test_pagerank_matches_linear_system_solution(spark):
    dead_end = [(3, 99, 60)]
    spider_trap = [(4, -1, 60), (-1, -2, 60), (-2, -1, 60)]
    routes = [*generate_clustered_routes(1, 40, 400), *dead_end, *spider_trap]
    ids = sorted({station for route in routes for station in route[:2]})
    flows = np.zeros((len(ids), len(ids)))
    for src, dst, _ in routes:
        flows[ids.index(dst), ids.index(src)] += 1
    departures = flows.sum(axis=0)
    arrivals = flows.sum(axis=1)
    transition_matrix = np.where(
        departures > 0, flows / np.maximum(departures, 1), 1 / len(ids)
    )
    scores = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix, np.full(len(ids), 0.15 / len(ids))
    )

    actual = np.array(
        collect_sorted_rows(network.ranked_stations(flat_trips(spark, routes)))
    )
    assert actual == pytest.approx(
        np.column_stack([ids, scores, departures, arrivals]), rel=1e-6
    )


def test_shortest_paths_match_dijkstra(spark):
    long_path = [(a, b, 60) for a, b in pairwise([0, *range(100, 109)])] * 3
    routes = [*generate_clustered_routes(2, 40, 900), *long_path, *[(200, 201, 60)] * 3]
    durations = defaultdict(list)
    for src, dst, seconds in routes:
        if src != dst and seconds >= 1:
            durations[src, dst].append(int(seconds))
    costs = {
        route: statistics.median_low(values)
        for route, values in durations.items()
        if len(values) >= 3
    }
    expected_paths, queue = {}, [(0, 0, 0)]
    while queue:
        total_cost, hops, station = heapq.heappop(queue)
        if station not in expected_paths:
            expected_paths[station] = (station, 0, total_cost, hops)
            for (src, dst), cost in costs.items():
                if src == station:
                    heapq.heappush(queue, (total_cost + cost, hops + 1, dst))

    assert collect_sorted_rows(
        network.quickest_chains(flat_trips(spark, routes))
    ) == sorted(expected_paths.values())


@pytest.mark.usefixtures("as_if_large")
def test_shortest_paths_break_ties_by_fewest_hops(spark):
    edges_df = table(
        spark,
        "src bigint, dst bigint, cost bigint",
        [(1, 2, 5), (2, 3, 5), (1, 3, 10), (3, 1, 0)],
    )
    assert collect_sorted_rows(shortest_paths(edges_df, 1)) == [
        (1, 0, 0),
        (2, 5, 1),
        (3, 10, 1),
    ]


def modularity(edges, zone_by_station):
    zone_degrees = Counter(
        zone_by_station[station] for edge in edges for station in edge
    )
    intra_zone_count = sum(zone_by_station[a] == zone_by_station[b] for a, b in edges)
    return intra_zone_count / len(edges) - sum(
        (degree / (2 * len(edges))) ** 2 for degree in zone_degrees.values()
    )


def compute_greedy_modularity_zones(edges):
    """Repeatedly merge the two zones with the largest modularity gain until no merge improves modularity."""
    zone_by_station = {station: station for edge in edges for station in edge}
    while True:
        zone_degrees = Counter(
            zone_by_station[station] for edge in edges for station in edge
        )
        edge_counts = Counter(
            tuple(sorted((zone_by_station[a], zone_by_station[b]))) for a, b in edges
        )
        gains = [
            (
                2 * len(edges) * edge_counts[a, b] - zone_degrees[a] * zone_degrees[b],
                a,
                b,
            )
            for a, b in combinations(sorted(zone_degrees), 2)
        ]
        gain, target_zone, source_zone = max(gains, default=(0, 0, 0))
        if gain <= 0:
            return zone_by_station
        zone_by_station = {
            station: target_zone if zone == source_zone else zone
            for station, zone in zone_by_station.items()
        }


@pytest.mark.parametrize(
    "routes",
    [generate_clustered_routes(3, 60, 500), [(1, 2, 60), (3, 4, 60), (5, 5, 60)]],
    ids=["clustered", "two pairs"],
)
def test_zone_modularity_is_close_to_greedy_baseline(spark, routes):
    edges = [(a, b) for a, b, _ in routes if a != b]
    zones = collect_sorted_rows(network.service_zones(flat_trips(spark, routes)))
    zone_by_station = {station: zone for station, zone, _ in zones}

    assert {station: degree for station, _, degree in zones} == Counter(
        station for edge in edges for station in edge
    )
    assert all(
        zone_by_station[zone] == zone <= station
        for station, zone in zone_by_station.items()
    )
    assert modularity(edges, zone_by_station) >= 0.93 * modularity(
        edges, compute_greedy_modularity_zones(edges)
    )


@pytest.mark.usefixtures("at_any_size")
def test_accounts_are_linked_transitively(spark):
    # Card and phone numbers are synthetic.
    linked_rider_ids = Random(4).sample(range(100, 130), 30)
    accounts = [
        *(
            (rider, f"card {index // 2}", f"phone {(index + 1) // 2}")
            for index, rider in enumerate(linked_rider_ids)
        ),
        *((rider, "employer", None) for rider in [*range(200, 260), 200]),
        (1, "", None),
        (2, "", "same digits"),
        (3, "same digits", ""),
        (None, "employer", "phone 0"),
    ]
    trips_df = table(
        spark,
        "flat_trips",
        [dict(zip(("riderid", "cc_num", "phone_num"), row)) for row in accounts],
    )
    assert collect_sorted_rows(linked_accounts(trips_df)) == [
        *((rider, rider, 1, 1) for rider in (1, 2, 3)),
        *((rider, 100, 30, 30) for rider in range(100, 130)),
        *((rider, 200, 60, 61) for rider in range(200, 260)),
    ]


@pytest.mark.parametrize(
    "analysis",
    [
        network.ranked_stations,
        network.quickest_chains,
        network.service_zones,
        linked_accounts,
    ],
)
def test_returns_empty_result_without_valid_rides(spark, analysis):
    assert analysis(flat_trips(spark, [])).isEmpty()
