"""Test the graph algorithms against reference implementations."""

import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from curbline.frames import create_small_df
from curbline.operators import graphs
from curbline.queries import routes, routes_sql
from curbline.queries.shared_sql import ROUTED_TRIPS
from tests.builders import collect_row_counts
from tests.comparison import run_sql


def dijkstra(edges):
    """Return all-pairs shortest paths as (source, target, cost, legs), breaking ties by fewest legs."""
    adjacency = defaultdict(list)
    for source, target, cost in edges:
        adjacency[source].append((target, cost))
    paths = []
    for source in list(adjacency):
        visited, queue = set(), [(0, 0, source)]
        while queue:
            cost, legs, node = heapq.heappop(queue)
            if node not in visited:
                visited.add(node)
                paths += [(source, node, cost, legs)] if node != source else []
                for target, edge_cost in adjacency[node]:
                    heapq.heappush(queue, (cost + edge_cost, legs + 1, target))
    return paths


def exact_page_rank(edges):
    """Compute PageRank scores by solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[nodes.index(source), nodes.index(target)] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport_vector
    )
    return dict(zip(nodes, scores))


def fetch_sql_rows(archive, sql):
    return [tuple(row.values()) for row in run_sql(archive, sql).to_pylist()]


def generate_random_edges(seed):
    rng = random.Random(seed)
    pairs = {tuple(rng.sample(range(25), 2)) for _ in range(60)}
    return [(source, target, rng.randint(1, 4)) for source, target in sorted(pairs)]


LONG_CHAIN_WITH_COSTLY_SHORTCUT = [(n, n + 1, 1) for n in range(70)] + [
    (0, 70, 71),
    (0, 35, 35),
]


@pytest.mark.parametrize(
    "links", [generate_random_edges(1), LONG_CHAIN_WITH_COSTLY_SHORTCUT, []]
)
def test_shortest_paths(spark, links):
    paths_df = graphs.find_shortest_paths(
        create_small_df(spark, links, "src bigint, dst bigint, cost bigint")
    )
    assert collect_row_counts(paths_df) == Counter(dijkstra(links))


def test_fastest_routes_are_shortest_paths_over_observed_edges(spark, archive):
    edges = fetch_sql_rows(archive, routes_sql.ROUTE_EDGES)
    direct_costs = {edge[:2]: edge[2] for edge in edges}
    expected = Counter((*path, direct_costs.get(path[:2])) for path in dijkstra(edges))
    assert collect_row_counts(routes.fastest_zone_routes(spark, archive)) == expected


def test_connected_components_handle_long_chains_cycles_and_sinks(spark):
    chain_into_cycle = [(n, n + 1) for n in range(1, 60)] + [(60, 50)]
    sink_edges = [(102, 101), (100, 101), (101, None)]
    successors_df = create_small_df(
        spark,
        [*chain_into_cycle, *sink_edges, (-5, None)],
        "node bigint, successor bigint",
    )
    assert collect_row_counts(
        graphs.find_connected_components(successors_df), "component", "size"
    ) == Counter({(1, 60): 60, (100, 3): 3, (-5, 1): 1})


def test_pagerank_matches_exact_solution_at_default_tolerance(spark):
    edges_by_graph = {
        1: generate_random_edges(2),
        2: [(1, 2, 3), (2, 1, 1), (2, 2, 5), (2, 2**53 + 1, 1)],
    }
    rows = [(graph, *edge) for graph, edges in edges_by_graph.items() for edge in edges]
    edges_df = create_small_df(
        spark, rows, "graph int, src bigint, dst bigint, weight bigint"
    )
    ranked = graphs.compute_pagerank(edges_df, ["graph"]).collect()
    for graph, graph_edges in edges_by_graph.items():
        scores = {row.node: row.score for row in ranked if row.graph == graph}
        expected = exact_page_rank(graph_edges)
        assert scores.keys() == expected.keys()
        assert sum(abs(scores[node] - expected[node]) for node in expected) <= 1e-10
    assert {(2, 2, 7, 8), (2, 2**53 + 1, 0, 1)} <= {tuple(row)[:4] for row in ranked}


def test_pagerank_converges_on_extrapolation_corner_cases(spark):
    edges_by_graph = {
        "long cycle with a feeder": [(n, (n + 1) % 40, 1) for n in range(41)],
        "path": [(n, n + 1, 1) for n in range(30)],
        "star": [(n, 0, 1) for n in range(200)],
        "one link": [(1, 2, 1)],
        "one loop": [(1, 1, 1)],
    }
    rows = [(graph, *edge) for graph, edges in edges_by_graph.items() for edge in edges]
    edges_df = create_small_df(
        spark, rows, "graph string, src bigint, dst bigint, weight bigint"
    )
    ranked = graphs.compute_pagerank(edges_df, ["graph"]).collect()
    for graph, graph_edges in edges_by_graph.items():
        expected = exact_page_rank(graph_edges)
        errors = [
            abs(row.score - expected[row.node]) for row in ranked if row.graph == graph
        ]
        assert len(errors) == len(expected) and sum(errors) <= 1e-10, graph
    assert graphs.compute_pagerank(edges_df.limit(0), ["graph"]).collect() == []


def test_zone_flow_rank_matches_exact_pagerank_per_month(spark, archive):
    sql = f"""SELECT file_year, file_month, pulocationid, dolocationid, count(*)
        FROM {ROUTED_TRIPS} GROUP BY ALL"""
    edges_by_month = defaultdict(list)
    departures = Counter()
    arrivals = Counter()
    for year, month, origin, destination, trip_count in fetch_sql_rows(archive, sql):
        edges_by_month[year, month].append((origin, destination, trip_count))
        departures[year, month, origin] += trip_count
        arrivals[year, month, destination] += trip_count
    expected = {
        (*month, zone): (
            departures[*month, zone],
            arrivals[*month, zone],
            pytest.approx(score, abs=1e-9),
        )
        for month, edges in edges_by_month.items()
        for zone, score in exact_page_rank(edges).items()
    }
    assert {
        row[:3]: row[3:] for row in routes.zone_flow_rank(spark, archive).collect()
    } == expected
