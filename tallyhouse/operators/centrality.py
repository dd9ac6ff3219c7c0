"""PageRank on a weighted, directed graph, with a guaranteed error bound for every node."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.bucketed import Bucketed, Layout
from tallyhouse.sources.workspace import Scratch


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return ``node`` and ``score`` for ``nodes``, a single column of distinct values. The scores sum to 1.

    ``edges`` has three columns: source and target, both in ``nodes``, and a positive weight. With probability
    ``damping`` the random walk follows an edge, chosen by weight. Otherwise, or at a dangling node, it teleports.

    Each score has a relative error of at most ``tolerance``. In the exact solution, every node receives the same
    teleport mass. An estimate's implied teleport mass at a node is its score minus its inflow, and the relative gap
    between the largest and smallest of these bounds the error. Iteration stops once they agree, which is measured
    during each iteration's write. Every iteration is checkpointed to a table, so losing an executor costs only part
    of one. The edges are bucketed once by source, so an iteration shuffles only scores.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("The damping and the tolerance must lie between 0 and 1.")
    with Scratch(nodes.sparkSession, "page-rank") as scratch:
        state, [n_nodes] = scratch.save_measured(nodes.toDF("node"), count("*"))
        scores = state.withColumn("score", lit(1 / max(n_nodes, 1)))
        edges = edges.toDF("node", "target", "weight")
        transitions = Bucketed.write(
            _compute_transition_probabilities(edges, damping),
            scratch.folder(),
            Layout.of("node", edges),
        )
        teleport_mass = col("score") - col("inflow")
        for _ in range(_max_iterations(n_nodes, damping, tolerance)):
            prev_state = state
            state, [min_teleport, max_teleport, total_inflow] = scratch.save_measured(
                _with_inflow(scores, transitions),
                F.min(teleport_mass),
                F.max(teleport_mass),
                F.sum("inflow"),
            )
            scratch.discard(prev_state)
            scores = state.select(
                "node", (col("inflow") + (1 - total_inflow) / n_nodes).alias("score")
            )
            if max_teleport <= min_teleport * (1 + tolerance):
                break
        scratch.keep(state)
        return scores


def _compute_transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Return the damped transition probability of each edge as ``share``."""
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    probability = damping * col("weight") / col("total")
    return lookup_join(edges, out_weights, ["node"]).select(
        "node", "target", probability.alias("share")
    )


def _with_inflow(scores: DataFrame, transitions: Bucketed) -> DataFrame:
    """Return each node's ``score`` and its ``inflow``, the sum of the contributions from its incoming edges."""
    contributions = transitions.lookup(scores).select(
        col("target").alias("node"),
        lit(0.0).alias("score"),
        (col("score") * col("share")).alias("inflow"),
    )
    combined = contributions.unionByName(scores.withColumn("inflow", lit(0.0)))
    return combined.groupBy("node").agg(
        F.sum("score").alias("score"), F.sum("inflow").alias("inflow")
    )


def _max_iterations(n_nodes: int, damping: float, tolerance: float) -> int:
    """Return the iterations needed to bound the L1 error by ``tolerance`` times the minimum possible score."""
    return (
        math.ceil(math.log(tolerance * (1 - damping) / (2 * n_nodes), damping))
        if n_nodes
        else 0
    )
