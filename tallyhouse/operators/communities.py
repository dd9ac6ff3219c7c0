"""Modularity-based community detection on a weighted graph, alternating local moves and graph contraction.

This is a parallel variant of the Louvain method (Blondel, Guillaume, Lambiotte and Lefebvre, 2008). In each iteration a
hash-based sample of nodes moves at once, each to the neighbouring community with the highest modularity gain. The rest
stay fixed so that neighbours don't oscillate. Contraction repeats until the graph is small or stops shrinking. Its few,
heavy nodes would overshoot if moved together, so the final graph is finished sequentially on the driver if it is small
enough. Finally the original nodes are moved again, and disconnected communities are split into connected components.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when, xxhash64

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.bucketed import Bucketed, Layout
from tallyhouse.sources.workspace import Scratch

_ITERATIONS_PER_LEVEL = 3
_MOVE_SAMPLE_PERCENT = 70
_MIN_SHRINK_RATIO = 0.01


def detect_communities(
    edges: DataFrame, scratch: Scratch, max_last_links: int = 100_000
) -> DataFrame:
    """Return each ``node`` of ``edges`` with its ``community``, labelled by the community's minimum node ID.

    ``edges`` has three columns: two different nodes and a positive integer weight. Edges are undirected and duplicates
    are summed. Every community is connected. The result is deterministic and reads from tables in ``scratch``.
    """
    edges = edges.toDF("a", "b", "weight")
    iteration_counter = count()
    bidirectional_edges = (
        edges.union(edges.select("b", "a", "weight"))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )
    graph, [n_edges, total_degree] = scratch.save_measured(
        bidirectional_edges, F.count("*"), F.sum("weight")
    )
    if not n_edges:
        return graph.select("a", "b").toDF("node", "community")

    def bucket_edges(level_edges: DataFrame) -> Bucketed:
        return Bucketed.write(
            level_edges.filter(col("a") != col("b")),
            scratch.folder(),
            Layout.of("b", level_edges),
        )

    def run_local_moves(level_edges: Bucketed, nodes: DataFrame) -> DataFrame:
        for _ in range(_ITERATIONS_PER_LEVEL):
            nodes = scratch.save(
                _move_nodes(level_edges, nodes, total_degree, next(iteration_counter))
            )
        return nodes

    base_edges = bucket_edges(graph)
    coarse_graph = graph
    levels = []
    while True:
        singletons = coarse_graph.groupBy(col("a").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        singletons = scratch.save(singletons.withColumn("community", col("node")))
        levels.append(
            run_local_moves(
                bucket_edges(coarse_graph) if levels else base_edges, singletons
            )
        )
        prev_n_edges = n_edges
        coarse_graph, [n_edges] = scratch.save_measured(
            _contract_graph(coarse_graph, levels[-1]), F.count("*")
        )
        if (
            n_edges <= max_last_links
            or n_edges > (1 - _MIN_SHRINK_RATIO) * prev_n_edges
        ):
            break
    if n_edges <= max_last_links:
        assignments = sequential_louvain(coarse_graph.collect())
        final_level = pa.table(
            {"node": list(assignments), "community": list(assignments.values())}
        )
        levels.append(graph.sparkSession.createDataFrame(final_level))

    nodes = levels.pop()
    for finer in reversed(levels):
        coarser = nodes.select(
            col("node").alias("community"), col("community").alias("coarser")
        )
        nodes = lookup_join(finer, coarser, ["community"]).select(
            "node", "degree", col("coarser").alias("community")
        )
    return _split_disconnected_communities(
        graph, run_local_moves(base_edges, scratch.save(nodes)), scratch
    )


def sequential_louvain(edges: Iterable[tuple]) -> dict:
    """Map each node to its community using standard Louvain. ``edges`` lists each weighted edge in both directions."""
    graph = defaultdict(Counter)
    for a, b, weight in edges:
        graph[a][b] += weight
    degrees = {node: graph[node].total() for node in sorted(graph)}
    community = {node: node for node in degrees}
    volumes = dict(degrees)
    total_degree = sum(degrees.values())
    converged = False
    while not converged:
        converged = True
        for node, degree in degrees.items():
            current, weight_to = community[node], Counter({community[node]: 0})
            for neighbour, weight in graph[node].items():
                weight_to[community[neighbour]] += weight * (neighbour != node)
            volumes[current] -= degree
            community[node] = best = max(
                weight_to,
                key=lambda c: (
                    weight_to[c] * total_degree - degree * volumes[c],
                    c == current,
                    c,
                ),
            )
            volumes[best] += degree
            converged &= best == current
    if len(set(community.values())) == len(community):
        return community
    coarser = sequential_louvain(
        (community[a], community[b], w) for a in graph for b, w in graph[a].items()
    )
    return {node: coarser[current] for node, current in community.items()}


def _move_nodes(
    edges: Bucketed, nodes: DataFrame, total_degree: int, iteration: int
) -> DataFrame:
    """Return ``nodes`` after one iteration of local moves. ``total_degree`` is the sum of all node degrees."""
    is_sampled = pmod(xxhash64(lit(iteration), "a"), lit(100)) < _MOVE_SAMPLE_PERCENT
    community_weights = (
        edges.lookup(nodes.select(col("node").alias("b"), "community"))
        .filter(is_sampled)
        .select("a", "community", "weight")
        .union(nodes.select("node", "community", lit(0)))
        .toDF("node", "target", "weight")
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("pull"))
    )
    volumes = nodes.groupBy(col("community").alias("target")).agg(
        F.sum("degree").alias("volume")
    )
    candidates = lookup_join(
        lookup_join(community_weights, volumes, ["target"]), nodes, ["node"]
    )
    is_current = col("target") == col("community")
    degree = col("degree")
    gain = col("pull") - degree / total_degree * (
        col("volume") - when(is_current, degree).otherwise(0)
    )
    return candidates.groupBy("node", "degree").agg(
        F.max(struct(gain, is_current, "target"))["target"].alias("community")
    )


def _with_communities(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in "ab":
        graph = lookup_join(
            graph,
            nodes.select("node", "community").toDF(endpoint, f"community_{endpoint}"),
            [endpoint],
        )
    return graph


def _contract_graph(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    return (
        _with_communities(graph, nodes)
        .groupBy("community_a", "community_b")
        .sum("weight")
        .toDF(*graph.columns)
    )


def _split_disconnected_communities(
    graph: DataFrame, nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    internal_edges = (
        _with_communities(graph, nodes)
        .filter(col("community_a") == col("community_b"))
        .select("a", "b")
    )
    components = nodes.join(
        connected_components(internal_edges, scratch), "node", "left"
    )
    components = scratch.save(
        components.select("node", coalesce("component", "node").alias("component"))
    )
    labels = components.groupBy("component").agg(F.min("node").alias("community"))
    return lookup_join(components, labels, ["component"]).select("node", "community")
