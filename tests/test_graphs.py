"""Tests for hierarchies, connected components and frequent pairs against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, floor, lit

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.hierarchy import find_roots, subtree_totals
from tallyhouse.operators.pairs import frequent_pairs
from tallyhouse.sources.workspace import Scratch
from tests.support import assert_same_rows, collect_rows


def create_df(spark, rows, *column_names):
    columns = [pa.array(values, pa.int64()) for values in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, names=column_names))


def shuffle_node_ids(parents, seed):
    """Return the same graph with random node IDs, so that results cannot depend on ID order."""
    ids = random.Random(seed).sample(range(-5_000, 5_000), len(parents) + 1)
    return {
        ids[node]: None if parent is None else ids[parent]
        for node, parent in parents.items()
    }


LOOP_STARTS_AND_SIZES = [(0, 1), (1, 2), (3, 4), (7, 6), (13, 37)]
HIERARCHIES = {
    "deep chain": shuffle_node_ids({n: n - 1 if n else None for n in range(300)}, 1),
    "loops of many lengths with tails": shuffle_node_ids(
        {
            start + n: start + (n + 1) % size
            for start, size in LOOP_STARTS_AND_SIZES
            for n in range(size)
        }
        | {n: n - 1 for n in range(50, 60)}
        | {60: 0, 61: 4, 62: 63},
        2,
    ),
    "random links": shuffle_node_ids(
        {n: random.Random(n).choice([None, *range(201)]) for n in range(200)}, 3
    ),
}


def trace_ancestors(node, parents):
    path = {}
    while node in parents and node not in path:
        path[node] = True
        node = parents[node]
    return list(path), node in path


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_find_roots(spark, shape):
    parents = HIERARCHIES[shape]
    paths = {node: trace_ancestors(node, parents) for node in parents}
    expected = [
        (n, None, None) if has_cycle else (n, path[-1], len(path) - 1)
        for n, (path, has_cycle) in paths.items()
    ]
    assert_same_rows(
        find_roots(
            create_df(spark, parents.items(), "node", "parent"), "node", "parent"
        ),
        expected,
    )


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_subtree_totals(spark, shape):
    parents = HIERARCHIES[shape]
    sizes, sums = Counter(), Counter()
    for node in parents:
        for ancestor in trace_ancestors(node, parents)[0]:
            sizes[ancestor] += 1
            sums[ancestor] += node * 10**12
    measures = {"size": lit(1), "sum": col("node") * 10**12}
    nodes_df = create_df(spark, parents.items(), "node", "parent").withColumns(measures)
    assert_same_rows(
        subtree_totals(nodes_df, "node", "parent", list(measures)),
        [(n, sizes[n], sums[n]) for n in parents],
    )


def test_connected_components_with_long_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = (
        [(n, n + 1) for n in range(1_000)]
        + [(-1, -n) for n in range(2, 500)]
        + [(9_999, 9_999), (5, None)]
    )
    edges += [
        (rng.randrange(2_000, 2_600), rng.randrange(2_000, 2_600)) for _ in range(300)
    ]
    expected_by_node = {}
    for a, b in edges:
        if b is not None and a != b:
            merged = expected_by_node.get(a, {a}) | expected_by_node.get(b, {b})
            expected_by_node |= dict.fromkeys(merged, merged)

    actual = defaultdict(list)
    with Scratch(spark, "test") as scratch:
        for node, component in collect_rows(
            connected_components(create_df(spark, edges, "a", "b"), scratch)
        ):
            actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, {frozenset(members) for members in expected_by_node.values()})
    )
    assert all(component in members for component, members in actual.items())


def reference_pair_counts(baskets, min_baskets):
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]


@pytest.mark.parametrize("min_baskets", [1, 2, 3, 5])
def test_frequent_pairs_are_exact_for_mixed_basket_sizes(spark, min_baskets):
    rng = random.Random(min_baskets)
    sizes = [50, 40, 40, 30, 12, 12, 9] + [rng.randint(1, 6) for _ in range(60)]
    baskets = [rng.sample(range(60), size) for size in sizes]
    basket_items_df = create_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket",
        "item",
    )
    pairs_df = frequent_pairs(
        basket_items_df, min_baskets, large_basket=5, block_items=4
    )
    assert_same_rows(pairs_df, reference_pair_counts(baskets, min_baskets))


def test_frequent_pairs_avoids_enumerating_two_full_catalogue_baskets(spark):
    # Enumerating both baskets would generate ten billion pairs.
    items_df = spark.range(100_000).toDF("item")
    large_baskets_df = items_df.select(explode(lit([-1, -2])).alias("basket"), "item")
    small_baskets_df = items_df.select(floor(col("item") / 2).alias("basket"), "item")
    pairs_df = frequent_pairs(large_baskets_df.union(small_baskets_df), 3)
    assert_same_rows(pairs_df, [(n, n + 1, 3, 3, 3) for n in range(0, 100_000, 2)])


def test_infrequent_candidate_pairs_are_pruned_before_materialization(
    spark, monkeypatch
):
    # Every item is in one full-catalogue basket and co-occurs with each of its neighbours in one small basket.
    baskets = [list(range(60)), *([n, (n + 1) % 60] for n in range(60)), [0, 1]]
    basket_items_df = create_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket",
        "item",
    )
    materialized_dfs, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: materialized_dfs.append(original_keep(scratch, df))
        or materialized_dfs[-1],
    )
    assert_same_rows(frequent_pairs(basket_items_df, 3), [(0, 1, 3, 4, 4)])
    assert_same_rows(materialized_dfs[-1].select("item_a", "item_b"), [(0, 1)])
