"""Merkle manifests for datasets: a root hash that commits to every row, and an inclusion proof for each row.

Rows are the leaves of one tree per group, and the group roots (subroots) are the leaves of a top-level tree. Each level
is a table of nodes indexed within their group. It is self-joined on each computed sibling index, and the first node of
each sibling set emits the parent. A join key identifies a single node, so a very large group causes no skew. Levels
shrink geometrically and each is materialised, so losing an executor only recomputes part of one level. Proofs are built
top-down, with each node passing its path to its few children.

A parent digest is the SHA-256 of its children's concatenated lower-case hex digests. Tables store the raw 32 bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from tallyhouse.llm.texts import quoted, exclude_columns
from tallyhouse.operators.ordered import Ordered, row_number
from tallyhouse.sources.workspace import Scratch

_OUTPUT_COLUMNS = ("leaf", "subroot", "root", "proof")
_PROOF_SCHEMA = "array<struct<before: binary, after: binary>>"


@dataclass(frozen=True)
class _MerkleLevel:
    """The nodes at one height, with sibling digests. Trees differ in height, so any level may hold roots (summits)."""

    nodes: DataFrame
    has_summits: bool


def record_digest(fields: Sequence[Column]) -> Column:
    """Return the hex SHA-256 of the concatenated fields, each encoded as ``<UTF-8 size>:<text>``, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    group: str = "source",
    order: str = "doc_id",
    arity: int = 3,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus each row's ``leaf`` hash of ``fields``, ``subroot``, ``root`` and ``proof``.

    Within a group, leaves are sorted by ``order``. Until only the subroot remains, every ``arity`` consecutive nodes
    are hashed into a parent, as is any shorter remainder, even a single node. Subroots are sorted by the UTF-8 bytes of
    their group. The proof lists the sibling digests ``before`` and ``after`` the row's node at each level, from leaf to
    root; verify it with ``compute_root_from_proof``.

    Nulls sort first in both ``group`` and ``order``. Ties in ``order`` are broken by leaf hash, and duplicate rows are
    separate leaves. Null and empty fields hash differently. Long text is hashed once and never shuffled. Empty input
    has no root and gives empty output. Output columns replace ``keep`` columns of the same name.
    """
    if arity < 2:
        raise ValueError("A tree needs an arity of at least 2.")
    passthrough_cols = {
        f"kept_{i}": name
        for i, name in enumerate(exclude_columns(keep, _OUTPUT_COLUMNS))
    }
    leaves = df.select(
        # Null-safe join key: the prefix distinguishes an empty group name from null.
        coalesce(concat(lit("="), quoted(group).cast("string")), lit("")).alias("tree"),
        quoted(order).alias("place"),
        unhex(record_digest(list(map(quoted, fields)))).alias("digest"),
        *(quoted(name).alias(alias) for alias, name in passthrough_cols.items()),
    )
    with Scratch(df.sparkSession, "manifest") as scratch:
        # Materialise so that the IDs used to break ties between duplicate rows stay stable.
        leaves = scratch.save(
            leaves.withColumn("row_no", monotonically_increasing_id())
        )
        levels = _build_levels(
            _add_node_index(leaves, ["place", "digest", "row_no"]).drop(
                "place", "row_no"
            ),
            arity,
            scratch,
        )
        level_roots = (
            level.nodes.filter("is_summit").select("tree", "digest")
            for level in levels
            if level.has_summits
        )
        subroots = reduce(DataFrame.union, level_roots).withColumnRenamed(
            "tree", "group"
        )
        top_levels = _build_levels(
            _add_node_index(
                scratch.save(subroots.withColumn("tree", lit(""))), ["group"]
            ),
            arity,
            scratch,
        )
        root = top_levels[-1].nodes.select(
            "tree",
            col("digest").alias("root"),
            array().cast(_PROOF_SCHEMA).alias("proof"),
        )
        subroot_proofs = scratch.keep(
            _with_proofs(top_levels, root, arity).select(
                col("group").alias("tree"),
                col("digest").alias("subroot"),
                "root",
                "proof",
            )
        )
        for level in levels:
            scratch.keep(level.nodes)
    leaf_proofs = _with_proofs(levels, subroot_proofs, arity)
    digests = (
        _to_hex(col(column)).alias(name)
        for column, name in zip(("digest", "subroot", "root"), _OUTPUT_COLUMNS)
    )
    return leaf_proofs.select(
        *(col(alias).alias(name) for alias, name in passthrough_cols.items()),
        *digests,
        "proof",
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a hex ``leaf`` and its proof. It matches the manifest only if the row is unchanged."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(
            concat(_to_hex(step["before"]), acc, _to_hex(step["after"])), 256
        ),
    )


def proof_digest(proof: Column) -> Column:
    """Return the hex SHA-256 of a proof's hex digests, concatenated from leaf to root and left to right."""
    return sha2(
        array_join(
            transform(
                proof, lambda step: _to_hex(concat(step["before"], step["after"]))
            ),
            "",
        ),
        256,
    )


def _to_hex(digests: Column) -> Column:
    return lower(F.hex(digests))


def _add_node_index(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    numbered = (
        Ordered.of(nodes, ["tree"], order_by).with_measures(index=row_number()).rows
    )
    return numbered.withColumn("index", col("index") - 1)


def _parent_index(arity: int) -> Column:
    return call_function("div", col("index"), lit(arity))


def _build_levels(nodes: DataFrame, arity: int, scratch: Scratch) -> list[_MerkleLevel]:
    """Build and materialise every level of the trees, bottom-up from ``nodes``."""
    levels = []
    while True:
        level, [n_nodes, n_roots] = scratch.save_measured(
            _with_siblings(nodes, arity), count("*"), count_if("is_summit")
        )
        levels.append(_MerkleLevel(level, has_summits=n_roots > 0 or not n_nodes))
        if n_roots == n_nodes:
            return levels
        nodes = level.filter(~col("is_summit") & (col("index") % arity == 0)).select(
            "tree",
            _parent_index(arity).alias("index"),
            unhex(sha2(_to_hex(concat("digest", "after")), 256)).alias("digest"),
        )


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the sibling digests ``before`` and ``after`` each node, and an ``is_summit`` flag marking tree roots."""
    index = col("index")
    joined = nodes
    empty_bytes = lit(b"")
    position = index % arity
    before, after = [], []
    for offset in range(1, arity):
        sibling_index = (
            index.bitwiseXOR(1)
            if arity == 2
            else index - position + (position + offset) % arity
        )
        sibling_col = f"sibling_{offset}"
        siblings = nodes.select(
            "tree", index.alias("sibling_index"), col("digest").alias(sibling_col)
        )
        joined = joined.withColumn("sibling_index", sibling_index).join(
            siblings, ["tree", "sibling_index"], "left"
        )
        digest = coalesce(sibling_col, empty_bytes)
        is_left_sibling = position + offset >= arity
        before.append(when(is_left_sibling, digest).otherwise(empty_bytes))
        after.append(when(is_left_sibling, empty_bytes).otherwise(digest))
    result = joined.select(
        *nodes.columns, concat(*before).alias("before"), concat(*after).alias("after")
    )
    return result.withColumn("is_summit", (index == 0) & (length("after") == 0))


def _with_proofs(
    levels: Sequence[_MerkleLevel], roots: DataFrame, arity: int
) -> DataFrame:
    """Return the leaves with the columns of their tree's row in ``roots``, extending ``proof`` down to each leaf."""
    inherited_cols = [name for name in roots.columns if name != "tree"]
    paths = levels[-1].nodes.join(roots, "tree", "left")
    for level in reversed(levels[:-1]):
        parents = paths.select(
            "tree", col("index").alias("parent_index"), *inherited_cols
        )
        paths = (
            level.nodes.filter(~col("is_summit"))
            .withColumn("parent_index", _parent_index(arity))
            # An inner join may broadcast a small level. A left join prevents that for leaves, keeping their partitions.
            .join(
                parents,
                ["tree", "parent_index"],
                "left" if level is levels[0] else "inner",
            )
            .withColumn("proof", concat(array(struct("before", "after")), "proof"))
            .drop("parent_index")
        )
        if level.has_summits:
            paths = paths.unionByName(
                level.nodes.filter("is_summit").join(roots, "tree", "left")
            )
    return paths
