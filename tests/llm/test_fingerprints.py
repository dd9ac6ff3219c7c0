"""Tests for document fingerprints, using paragraph set differences as the reference."""

import random

from pyspark.sql.functions import array_except, col, size, sort_array

from tallyhouse.llm.fingerprints import (
    compare_versions,
    fingerprint,
    diff_fingerprints,
    paragraph_digests,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_physical_plan

VERSIONS_SCHEMA = "doc_id long, old string, new string"


def make_text(paragraph_ids):
    return "\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids)


def distinct_paragraphs(text):
    return {line for line in (text or "").split("\n") if words(line)}


def test_decoding_recovers_changed_paragraphs_and_retries_with_more_cells(spark):
    rng = random.Random(6)
    paragraph_counts = [rng.choices(range(40), k=3) for _ in range(150)] + [
        (5000, 1, 1),
        (9, 900, 700),
    ]
    text_pairs = [
        (make_text(range(-n_removed, n_shared)), make_text(range(n_shared + n_added)))
        for n_shared, n_removed, n_added in paragraph_counts
    ]
    text_pairs += [
        (old_text, new_text)
        for old_text in EDGE_CASE_TEXTS
        for new_text in (None, old_text, "a\n\na\nb")
    ]
    rows = [
        *((doc_id, *pair) for doc_id, pair in enumerate(text_pairs)),
        (None, "a", "a"),
        (None, "a", "a"),
    ]
    compared_df = compare_versions(
        with_conflicting_columns(create_df(spark, VERSIONS_SCHEMA, rows)),
        "old",
        "new",
        ["old", "new", "likeness"],
    )
    old_digests = paragraph_digests(col("old"))
    new_digests = paragraph_digests(col("new"))
    expected_removed, expected_added = (
        sort_array(array_except(*operands))
        for operands in ((old_digests, new_digests), (new_digests, old_digests))
    )
    results = compared_df.withColumns(
        {
            "gone": expected_removed,
            "come": expected_added,
            "own": fingerprint(col("old")),
        }
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        old_paragraphs = distinct_paragraphs(row.old)
        new_paragraphs = distinct_paragraphs(row.new)
        assert row.is_decoded and (row.removed, row.added) == (row.gone, row.come)
        assert row.likeness == (
            len(old_paragraphs & new_paragraphs) / len(old_paragraphs | new_paragraphs)
            if old_paragraphs | new_paragraphs
            else 1
        )
        assert row.fingerprint == row.own and (
            row.fingerprint == row.other_fingerprint
        ) == (old_paragraphs == new_paragraphs)
        assert len(words(row.fingerprint)) <= 48 and row.n_cells >= len(
            old_paragraphs ^ new_paragraphs
        )
    assert [
        row.n_cells for row in results if len(distinct_paragraphs(row.old)) > 5000
    ] == [48]


def test_stored_fingerprints_decode_small_diffs_and_flag_large_diffs_as_undecoded(
    spark,
):
    rows = [
        (1, make_text(range(300)), make_text(range(2, 303))),
        (2, make_text(range(300)), None),
        (3, None, ""),
    ]
    fingerprints_df = create_df(spark, VERSIONS_SCHEMA, rows).withColumns(
        {name: fingerprint(col(name)) for name in ("old", "new")}
    )
    diff_df = fingerprints_df.select(
        "doc_id", diff_fingerprints(col("old"), col("new")).alias("d")
    )
    diff_sizes_df = diff_df.select(
        "doc_id", size("d.removed"), size("d.added"), "d.is_decoded"
    )
    assert_same_rows(
        diff_sizes_df, [(1, 2, 3, True), (2, 0, 0, False), (3, 0, 0, True)]
    )


def test_handles_empty_input_and_avoids_shuffles_and_python_udfs(spark):
    assert (
        compare_versions(create_df(spark, VERSIONS_SCHEMA, []), "old", "new").collect()
        == []
    )
    versions_df = spark.range(3).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("old")
    )
    plan = get_physical_plan(compare_versions(versions_df, "old", "old"))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
