"""Connected components of graphs with arbitrarily long paths.

Components are found by randomized contraction: Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import Scratch


def group_by_shared_tokens(df: DataFrame, member_col: str, token_col: str) -> DataFrame:
    """Group the non-null members that share a token, directly or transitively. Null tokens don't link members.

    Each member gets ``group_id``, the minimum member ID in its group, and the group's ``n_members`` and ``n_tokens``.
    """
    with Scratch(df.sparkSession, "linked-groups") as scratch:
        member_tokens = scratch.save(
            df.filter(col(member_col).isNotNull())
            .select(member_col, token_col)
            .distinct()
        )
        # Link each token's members to its minimum member (the anchor), which connects them with one edge each.
        anchors = (
            member_tokens.filter(col(token_col).isNotNull())
            .groupBy(token_col)
            .agg(F.min(member_col).alias("anchor"))
        )
        edges = scratch.save(
            lookup_join(member_tokens, anchors, [token_col], "left").select(
                member_col, "anchor"
            )
        )
        components = connected_components(edges, scratch).toDF(member_col, "component")
        members = scratch.keep(
            edges.groupBy(member_col)
            # Count each token only at its anchor, so that it is counted once per group.
            .agg(count_if(col(member_col) == col("anchor")).alias("n_anchored"))
            .join(components, member_col, "left")
            .withColumn("component", coalesce("component", member_col))
        )
    groups = members.groupBy("component").agg(
        F.min(member_col).alias("group_id"),
        count("*").alias("n_members"),
        F.sum("n_anchored").alias("n_tokens"),
    )
    grouped = lookup_join(
        members.select(member_col, "component"), groups, ["component"]
    )
    return grouped.select(member_col, "group_id", "n_members", "n_tokens")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node`` and ``component`` for each node that the two-column ``edges`` connects to another node.

    A component is labelled with one of its nodes, not necessarily the minimum. In each iteration every node picks
    as its leader the first of itself and its neighbours in hash order, then merges into that leader's leader. The
    graph shrinks by a constant factor in expectation, so even a long chain takes a logarithmic number of
    increasingly cheap iterations. High-degree nodes are handled by partial aggregation and salted joins. The result
    reads from tables in ``scratch``.
    """
    graph, [n_edges] = scratch.save_measured(_normalize_edges(edges), count("*"))
    if not n_edges:
        return graph.toDF("node", "component")
    leader_maps: list[DataFrame] = []
    while n_edges:
        leaders = scratch.save(
            _compress_paths(_choose_leaders(graph, pass_no=len(leader_maps)))
        )
        with_leader_a = lookup_join(graph, leaders.toDF("a", "leader_a"), ["a"])
        with_leaders = lookup_join(
            with_leader_a, leaders.toDF("b", "leader_b"), ["b"], row_key=["a"]
        )
        prev_graph = graph
        graph, [n_edges] = scratch.save_measured(
            _normalize_edges(with_leaders.select("leader_a", "leader_b")), count("*")
        )
        scratch.discard(prev_graph)
        leader_maps.append(leaders)

    # Propagate labels back from the smallest graph: each node inherits its leader's component.
    components = leader_maps.pop().toDF("node", "component")
    for leaders in reversed(leader_maps):
        components = lookup_join(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order the endpoints so that ``a`` < ``b``, and deduplicate the edges."""
    endpoints = edges.toDF("a", "b").filter(col("a") != col("b"))
    return endpoints.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _compress_paths(leaders: DataFrame) -> DataFrame:
    """Point each node at its leader's leader, which roughly halves the number of iterations."""
    two_hop = lookup_join(leaders, leaders.toDF("leader", "its_leader"), ["leader"])
    return two_hop.select("node", col("its_leader").alias("leader"))


def _choose_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        # The first iteration orders by node ID, so a star centred on its minimum node collapses immediately.
        return xxhash64(lit(pass_no), node_col) if pass_no else col(node_col)

    first_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), first_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", sort_key("leader")).alias("leader")
    )
