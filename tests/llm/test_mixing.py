"""Tests for source mixing against hand-computed targets and a reference that sorts each source."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tallyhouse.llm import mixing
from tallyhouse.llm.jobs import source_mix
from tallyhouse.llm.mixing import cyclic_weights, mix_sources
from tallyhouse.llm.texts import count_words
from tests.llm.support import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

DOC_SIZE_SCHEMA = "doc_id long, source string, n long"


def create_weights_df(spark, *rows):
    return create_df(spark, "source string, weight double", rows)


def totals_by_source(rows):
    """Return each source's target, sampled word count, and largest document size."""
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return {
        s: (group[0].target, sum(r.taken for r in group), max(r.size for r in group))
        for s, group in rows_by_source.items()
    }


def reference_targets(sizes):
    """Allocate all words by cyclic weights 1, 2, 3, capping each source at 3x its size and redistributing the excess."""
    weights, capped = {source: 1 + n % 3 for n, source in enumerate(sorted(sizes))}, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in weights.keys() - capped
        )
        targets = {
            source: capped.get(source, weight * words_per_weight)
            for source, weight in weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in sizes
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= newly_capped


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark, at_both_sizes):
    docs = create_df(
        spark,
        DOC_SIZE_SCHEMA,
        [
            (n, s)
            for n, s in enumerate(
                [None, "b", "B", "é", "", "b", "\U0001f381", "\uffff"]
            )
        ],
    )
    expected = zip(
        ["", "B", "b", "é", "\uffff", "\U0001f381", None],
        [1.0, 2.0, 3.0, 1.0, 2.0, 3.0, 1.0],
    )
    assert_same_rows(cyclic_weights(docs, (1, 2, 3)), list(expected))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, at_both_sizes):
    # The first allocation caps only "tiny"; redistributing its excess then caps "small" too.
    sizes = {"tiny": 10, "small": 90, "large": 600, None: 290, "unweighted": 10}
    rows = [(n, source, 1) for n, source in enumerate(Counter(sizes).elements())]
    weights = create_weights_df(
        spark, ("tiny", 1), ("small", 1), ("large", 1), (None, 1), ("absent", 5)
    )
    mixed_df = mix_sources(
        with_conflicting_columns(create_df(spark, DOC_SIZE_SCHEMA, rows)),
        weights,
        col("n"),
        keep=["source", "size"],
    )
    expected = {"tiny": 30, "small": 270, "large": 350, None: 350, "unweighted": 0}
    assert totals_by_source(mixed_df.collect()) == {
        source: (pytest.approx(n), n, 1) for source, n in expected.items()
    }


@pytest.mark.parametrize("bucket_bits", [12, 3])
def test_threshold_sampling_matches_full_sort_and_budgets_are_nested(
    spark, monkeypatch, bucket_bits
):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", bucket_bits)
    docs = create_df(
        spark, DOC_SIZE_SCHEMA, [(n, "ab"[n % 3 == 0], n * 7 % 50) for n in range(300)]
    )
    docs = docs.withColumn("order", shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4))
    budgets = (0.1, 0.5, 1.7)
    mixed_df = mix_sources(
        docs,
        create_weights_df(spark, ("a", 1), ("b", 1)),
        col("n"),
        budgets,
        keep=["source", "order"],
    )
    rows = sorted(
        (row for row in mixed_df.collect() if row.size), key=lambda row: row.order
    )
    assert all(row.copies_by_budget == sorted(row.copies_by_budget) for row in rows)
    for budget_index, budget in enumerate(budgets):
        for source_rows in (
            [row for row in rows if row.source == source] for source in "ab"
        ):
            full_passes, remaining = divmod(
                budget * sum(row.size for row in rows) / 2, source_rows[0].source_size
            )
            for row in source_rows:
                assert row.copies_by_budget[budget_index] == full_passes + (
                    2 * remaining >= row.size
                )
                remaining -= row.size


def test_handles_edge_case_rows(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    mixed_df = mix_sources(
        docs,
        cyclic_weights(docs, (1,)),
        count_words(col("text")),
        keep=["doc_id", "text"],
    )
    assert_same_rows(
        mixed_df.select("doc_id", "text", "taken"),
        [(n, text, len(words(text))) for n, text in make_edge_case_rows()],
    )


def test_handles_empty_input_and_null_or_negative_sizes(spark):
    for rows in ([], [(1, "a", None), (2, "a", -4)]):
        docs = create_df(spark, DOC_SIZE_SCHEMA, rows)
        mixed_df = mix_sources(docs, cyclic_weights(docs, (1, 2)), col("n"))
        assert_same_rows(
            mixed_df.select("size", "source_size", "target", "taken"),
            [(0, 0, 0.0, 0)] * len(rows),
        )


def test_sample_mix_approximates_targets_deterministically_without_python_udfs(
    spark, samples, plans, request
):
    data_dir = str(samples / "sf0.01")
    mixed_df = source_mix(spark, data_dir)
    rows = mixed_df.collect()
    sizes = {
        doc_id: len(words(text))
        for doc_id, text in read_sample_rows(samples, "documents", "doc_id", "text")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(
        abs(sampled - target) <= max_doc_size / 2
        for target, sampled, max_doc_size in totals_by_source(rows).values()
    )
    assert sum(
        target for target, *_ in totals_by_source(rows).values()
    ) == pytest.approx(sum(sizes.values()))
    expected = reference_targets(
        {
            row.source: sum(r.size for r in rows if r.source == row.source)
            for row in rows
        }
    )
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert {row.copies for row in rows} <= {0, 1, 2, 3}
    assert not any(
        operator in "".join([*plans, get_physical_plan(mixed_df)])
        for operator in ("Python", "Arrow", "NestedLoop")
    )
    request.getfixturevalue("as_if_large")
    assert_same_rows(source_mix(spark, data_dir), collect_rows(mixed_df))
