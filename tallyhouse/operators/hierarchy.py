"""Traversal of parent-child hierarchies of any depth by pointer jumping.

Each iteration doubles the distance that a node's pointer spans, so depth d takes about log2(d) iterations over one
row per node. IDs must be unique. A node with a null or unknown parent is a root, and parent links may form cycles.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    isnull,
    least,
    when,
    zeroifnull,
)

from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import Scratch


def find_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``root_id`` and ``depth``. Both are null if the node is in a cycle or leads into one."""
    is_root = col("ancestor").isNull()
    at_root = col("at_root")
    initial_state = _build_parent_pointers(nodes, node_col, parent_col).select(
        "id",
        coalesce("ancestor", "id").alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("at_root"),
    )
    with Scratch(nodes.sparkSession, "roots") as scratch:
        # Each iteration writes only the nodes that were still unresolved. Resolved nodes are never rewritten.
        latest, [n_unresolved] = scratch.save_measured(
            initial_state, count_if(~at_root)
        )
        state, resolved_dfs, prev_n_unresolved = scratch.keep(latest), [], None
        # If an iteration resolves no nodes, none of the remaining nodes has a root.
        while n_unresolved and n_unresolved != prev_n_unresolved:
            prev_n_unresolved = n_unresolved
            resolved_dfs.append(latest.filter(at_root))
            latest, [n_unresolved] = scratch.save_measured(
                _jump_pointers(latest.filter(~at_root), state), count_if(~at_root)
            )
            state = reduce(DataFrame.union, resolved_dfs, scratch.keep(latest))
    return state.select(
        col("id").alias(node_col),
        when(at_root, col("ancestor")).alias("root_id"),
        when(at_root, col("depth")).alias("depth"),
    )


def subtree_totals(
    nodes: DataFrame, node_col: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum each of the integer ``measures`` over every node and all its descendants.

    This avoids an ancestor-descendant closure table, which would be quadratic in the depth. Instead each node adds
    its accumulated totals to the ancestor that it points at, then doubles its pointer distance.
    """
    # Use a wide type because totals in a cycle keep growing until they are replaced at the end.
    decimal_measures = [
        zeroifnull(name).cast("decimal(38,0)").alias(name) for name in measures
    ]
    with Scratch(nodes.sparkSession, "subtrees") as scratch:
        node_values = scratch.save(
            nodes.select(node_col, parent_col, *decimal_measures)
        )
        initial_state = _build_parent_pointers(
            node_values, node_col, parent_col, *measures
        ).withColumn("least_id", col("id"))
        state, [n_unresolved] = scratch.save_measured(initial_state, count("ancestor"))
        metrics = (
            count("ancestor"),
            count_if("was_target"),
            every(isnull("ancestor") | col("is_settled")),
        )
        span, n_targets, is_done = 1, None, False
        while not is_done:
            prev_state, prev_n_unresolved, prev_n_targets, span = (
                state,
                n_unresolved,
                n_targets,
                2 * span,
            )
            state, [n_unresolved, n_targets, labels_converged] = scratch.save_measured(
                _propagate_totals(state, measures), *metrics
            )
            scratch.discard(prev_state)
            # If no pointer moved past a root, all remaining pointers lead into cycles. They have traversed those once
            # the span reaches the unresolved count, or once the target count and the cycle labels stop changing.
            cycles_traversed = span >= n_unresolved or (
                n_targets == prev_n_targets and labels_converged
            )
            is_done = n_unresolved == 0 or (
                n_unresolved == prev_n_unresolved and cycles_traversed
            )
        cycle_totals = _compute_cycle_totals(
            state, node_values.withColumnRenamed(node_col, "id"), measures
        )
        totals = [
            coalesce(f"loop_{name}", name).cast("bigint").alias(name)
            for name in measures
        ]
        return scratch.keep(
            state.join(cycle_totals, "id", "left").select(
                col("id").alias(node_col), *totals
            )
        )


def _build_parent_pointers(
    nodes: DataFrame, node_col: str, parent_col: str, *extra_cols: str
) -> DataFrame:
    """Return ``id``, ``ancestor`` (the parent, or null if it doesn't exist) and ``extra_cols``."""
    known_ids = nodes.select(
        col(node_col).alias(parent_col), col(node_col).alias("ancestor")
    )
    children = nodes.select(col(node_col).alias("id"), parent_col, *extra_cols)
    return lookup_join(children, known_ids, [parent_col], "left").select(
        "id", "ancestor", *extra_cols
    )


def _jump_pointers(unresolved: DataFrame, state: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, replacing each unresolved node's pointer with its ancestor's."""
    ancestors = state.toDF("ancestor", "its_ancestor", "its_depth", "its_at_root")
    depth = col("depth") + col("its_depth")
    advanced = lookup_join(unresolved, ancestors, ["ancestor"]).select(
        "id", "its_ancestor", depth, "its_at_root"
    )
    return advanced.toDF(*state.columns)


def _filter_unresolved(state: DataFrame) -> DataFrame:
    return state.filter(col("ancestor").isNotNull())


def _propagate_totals(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Propagate totals one step. ``least_id`` is the minimum ID a pointer spans; in a cycle it becomes the label."""
    contributions = (
        _filter_unresolved(state)
        .groupBy(col("ancestor").alias("id"))
        .agg(
            count("*").alias("n_handing"),
            *(F.sum(name).alias(f"handed_{name}") for name in measures),
        )
    )
    ancestors = state.select("id", "ancestor", "least_id").toDF(
        "ancestor", "its_ancestor", "its_least_id"
    )
    least_id = least("least_id", "its_least_id")
    return (
        lookup_join(state, ancestors, ["ancestor"], "left")
        .join(contributions, "id", "left")
        .select(
            "id",
            col("its_ancestor").alias("ancestor"),
            *(
                (col(name) + zeroifnull(f"handed_{name}")).alias(name)
                for name in measures
            ),
            least_id.alias("least_id"),
            (least_id == col("least_id")).alias("is_settled"),
            col("n_handing").isNotNull().alias("was_target"),
        )
    )


def _compute_cycle_totals(
    state: DataFrame, node_values: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """For each node in a cycle, return the totals over the cycle and all nodes that lead into it."""
    target_totals = (
        _filter_unresolved(state)
        .select("id", "ancestor")
        .join(node_values.select("id", *measures), "id")
        .groupBy(col("ancestor").alias("id"))
        .agg(*(F.sum(name).alias(name) for name in measures))
        .join(state.select("id", "least_id"), "id")
    )
    cycle_totals = target_totals.groupBy("least_id").agg(
        *(F.sum(name).alias(f"loop_{name}") for name in measures)
    )
    return lookup_join(
        target_totals.select("id", "least_id"), cycle_totals, ["least_id"]
    ).drop("least_id")
