"""Tests for PageRank against its exact linear-system solution, and community detection against sequential Louvain."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.operators.centrality import page_rank
from tallyhouse.operators.communities import detect_communities, sequential_louvain
from tallyhouse.plans.catalogue.browsing import product_centrality, product_communities
from tallyhouse.sources.workspace import Scratch
from tests.support import collect_rows, run_sql

TRANSITIONS_SQL = """
    SELECT product_id,
           CASE WHEN lead(event_time) OVER device <= event_time + INTERVAL 30 MINUTE
                THEN nullif(lead(product_id) OVER device, product_id) END
    FROM (SELECT DISTINCT event_id, device_id, event_time, product_id FROM activity_log)
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND product_id IS NOT NULL
    WINDOW device AS (PARTITION BY device_id ORDER BY event_time, event_id)
"""


def exact_pagerank(nodes, edges):
    node_index = {node: n for n, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[node_index[source], node_index[target]] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damped_transitions.T,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def assert_pagerank_matches_reference(spark, data_dir):
    transitions = collect_rows(run_sql(TRANSITIONS_SQL, data_dir))
    products = sorted({source for source, _ in transitions})
    edges = [(*pair, 1) for pair in transitions if pair[1] is not None]
    out_degree, in_degree = (Counter(edge[i] for edge in edges) for i in (0, 1))
    rows = sorted(collect_rows(product_centrality(spark, data_dir)))
    assert [row[:3] for row in rows] == [
        (product, in_degree[product], out_degree[product]) for product in products
    ]
    assert {row[0]: row[3] for row in rows} == pytest.approx(
        exact_pagerank(products, edges), rel=5e-4
    )
    assert sum(row[3] for row in rows) == pytest.approx(1, abs=1e-12)


def test_pagerank_on_sample_data(spark, samples):
    assert_pagerank_matches_reference(spark, str(samples / "sf0.01"))


def test_pagerank_on_edge_case_data_with_hot_keys(spark, as_if_large, awkward):
    assert_pagerank_matches_reference(spark, awkward)


def test_pagerank_handles_hub_cycle_dangling_and_isolated_nodes(spark):
    edges = [(n, 0, 1) for n in range(1, 20)] + [
        (0, 20, 3),
        (0, 22, 1),
        (20, 21, 1),
        (21, 20, 5),
    ]
    scores_df = page_rank(
        spark.range(24),
        spark.createDataFrame(edges, "a long, b long, n long"),
        tolerance=0.05,
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        exact_pagerank(range(24), edges), rel=0.05
    )


def test_pagerank_rejects_damping_of_one(spark):
    with pytest.raises(ValueError):
        page_rank(spark.range(1), spark.range(1).selectExpr("id", "id", "1"), damping=1)


def test_pagerank_iteration_shuffles_only_scores(spark, as_if_large, plans):
    edges_df = spark.createDataFrame(
        [(n % 7 * (n % 3), n % 20, 1) for n in range(100)],
        "a long, b long, weight long",
    )
    page_rank(spark.range(20), edges_df, tolerance=0.5)
    iteration_plans = [plan for plan in plans if "inflow" in plan]
    edge_scans = [
        re.search(r"SortMergeJoin(.*?)FileScan ([^\n]*)", plan, re.DOTALL)
        for plan in iteration_plans
    ]
    assert edge_scans and all(
        "Exchange" not in scan[1] and "Bucketed: true" in scan[2] for scan in edge_scans
    )


def modularity(edges, community):
    volumes = Counter(community[node] for edge in edges for node in edge)
    n_internal_edges = sum(community[a] == community[b] for a, b in edges)
    return n_internal_edges / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )


def to_bidirectional_edges(edges):
    return [(*endpoints, 1) for edge in edges for endpoints in (edge, edge[::-1])]


def test_sample_communities_are_connected_with_modularity_close_to_sequential_louvain(
    spark, samples
):
    transitions = collect_rows(
        run_sql(TRANSITIONS_SQL, data_dir := str(samples / "sf0.01"))
    )
    edges = [pair for pair in transitions if pair[1] is not None]
    rows = collect_rows(product_communities(spark, data_dir))
    degree = Counter(node for edge in edges for node in edge)
    community = {row[0]: row[2] for row in rows}
    assert sorted(row[:2] for row in rows) == sorted(
        {(product, degree[product]) for product, _ in transitions}
    )
    visited, internal_edges = set(community.values()), [
        (a, b)
        for a, b, _ in to_bidirectional_edges(edges)
        if community[a] == community[b]
    ]
    while frontier := {b for a, b in internal_edges if a in visited} - visited:
        visited |= frontier
    assert visited == set(community) and all(
        community[label] == label <= product for product, label in community.items()
    )
    assert modularity(edges, community) > 0.92 * modularity(
        edges, sequential_louvain(to_bidirectional_edges(edges))
    )


def test_recovers_planted_communities_over_multiple_levels_despite_shared_hub(spark):
    rng = random.Random(0)
    edges = [
        tuple(rng.sample(range(start, start + 20), 2))
        for start in range(0, 120, 20)
        for _ in range(200)
    ]
    edges += [(999, node) for node in range(120)]
    planted = {node: node - node % 20 for node in range(120)}
    sequential = sequential_louvain(to_bidirectional_edges(edges))
    assert (
        len({(planted[node], sequential[node]) for node in planted})
        == len(set(sequential.values()))
        == 6
    )
    with Scratch(spark, "test") as scratch:
        edges_df = spark.createDataFrame(
            [(*edge, 1) for edge in edges], "a long, b long, weight long"
        )
        assert (
            planted.items()
            <= dict(
                collect_rows(detect_communities(edges_df, scratch, max_last_links=40))
            ).items()
        )
