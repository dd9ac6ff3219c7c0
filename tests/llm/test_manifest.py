"""Tests for the Merkle manifest against a pure-Python reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, replace

from tallyhouse.llm import corpus
from tallyhouse.llm.jobs import MANIFEST_FIELDS, audit_copies
from tallyhouse.llm.manifest import (
    build_manifest,
    compute_root_from_proof,
    proof_digest,
)
from tests.llm.support import create_documents_df, make_edge_case_rows, read_sample_rows
from tests.support import assert_same_rows

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = (row.get(name) for name in MANIFEST_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, arity):
    """Return the root and each leaf's proof path, as (left siblings, right siblings) per level."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, position in zip(paths, positions):
            start = position - position % arity
            path.append((nodes[start:position], nodes[position + 1 : start + arity]))
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], paths


def reference_manifest(rows, arity=3, copy=lambda row: row):
    """Return each row's ID, leaf hash, subroot, root, proof digest, and the root recomputed from `copy(row)`."""
    rows_by_source, result = defaultdict(list), []
    for row in (dict(zip(COLUMNS, row)) for row in rows):
        rows_by_source[row.get("source")].append(row)
    sorted_groups = [
        sorted(
            rows_by_source[source],
            key=lambda row: (row["doc_id"] is not None, row["doc_id"], leaf_of(row)),
        )
        for source in sorted(
            rows_by_source,
            key=lambda source: (source is not None, (source or "").encode()),
        )
    ]
    trees = [
        build_merkle_tree(list(map(leaf_of, group)), arity) for group in sorted_groups
    ]
    root, top_paths = (
        build_merkle_tree([subroot for subroot, _ in trees], arity)
        if rows
        else (None, [])
    )
    for group, (subroot, paths), top_path in zip(sorted_groups, trees, top_paths):
        for row, path in zip(group, paths):
            node_hash, siblings = leaf_of(copy(row)), []
            for left, right in path + top_path:
                node_hash = digest(*left, node_hash, *right)
                siblings = siblings + left + right
            result.append(
                (
                    row["doc_id"],
                    leaf_of(row),
                    subroot,
                    root,
                    digest(*siblings),
                    node_hash,
                )
            )
    return result


def summary(docs, arity):
    manifest = build_manifest(docs, MANIFEST_FIELDS, arity=arity)
    proof = col("proof")
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(proof),
        compute_root_from_proof(col("leaf"), proof),
    )


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_matches_reference_across_tree_shapes_with_skewed_source(
    spark, as_if_large, plans, arity
):
    sizes = {"hot": 40, "": 1, "Z": 2, "a": 3, "é": 4, "￮": 9, "\U0001f381": 10}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = random.Random(0).sample(range(-99, 99), len(sources))
    rows = [
        (doc_id, f"text {doc_id}", "en", source, 7)
        for doc_id, source in zip(ids, sources)
    ] + make_edge_case_rows()
    assert_same_rows(
        summary(create_documents_df(spark, rows), arity),
        reference_manifest(rows, arity),
    )
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", "".join(plans))


@pytest.mark.parametrize("rows", [[], [(1, "alone")]], ids=["no row", "one row"])
def test_handles_empty_and_single_leaf_trees(spark, rows):
    assert_same_rows(
        summary(create_documents_df(spark, rows), 3), reference_manifest(rows)
    )


def test_only_modified_sample_copies_fail_verification(spark, samples):
    docs = corpus.read(spark, str(samples / "sf0.01"), "documents")
    audit_df = audit_copies(
        docs.withColumn("leaf", replace("text", lit(" the "), lit(" a "))), "leaf"
    )
    expected = reference_manifest(
        read_sample_rows(samples, "documents", *COLUMNS),
        copy=lambda row: row | {"text": row["text"].replace(" the ", " a ")},
    )
    assert {row[3] == row[5] for row in expected} == {True, False}
    assert_same_rows(audit_df, [(*row, row[3] == row[5]) for row in expected])
