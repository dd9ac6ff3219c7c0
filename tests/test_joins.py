"""Tests for interval overlap, edit distance and Bloom filter joins against naive reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, nullif, xxhash64

from tallyhouse.operators.intervals import overlap_join
from tallyhouse.operators.membership import (
    BloomFilter,
    might_contain,
    bloom_filter_join,
)
from tallyhouse.operators.spelling import suggest_corrections
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.mark.parametrize("levels", [2, 7])
def test_overlap_join_returns_each_overlapping_pair_once(spark, at_both_sizes, levels):
    rng = random.Random(levels)

    def generate_intervals(n):
        starts = [
            rng.choice([50, rng.randint(0, 99), rng.randint(-99, 199)])
            for _ in range(n)
        ]
        ends = [
            rng.choice([None, start, start - 1, start + 1, start + rng.randint(0, 150)])
            for start in starts
        ]
        return [*zip(range(n), starts, ends), (n, None, 7)]

    left, right = generate_intervals(150), generate_intervals(90)
    input_dfs = map(
        spark.createDataFrame,
        (left, right),
        ("a int, a0 long, a1 long", "b int, b0 long, b1 long"),
    )
    joined_df = overlap_join(*input_dfs, ("a0", "a1"), ("b0", "b1"), levels).select(
        "a", "b"
    )
    left, right = (
        [
            (n, set(range(start, 999 if end is None else end)))
            for n, start, end in side[:-1]
        ]
        for side in (left, right)
    )
    assert "NestedLoop" not in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df,
        [
            (a, b)
            for a, left_points in left
            for b, right_points in right
            if left_points & right_points
        ],
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_closest_word(word, weights):
    candidates = (
        term
        for term in weights
        if abs(len(term) - len(word)) <= 2 and len(set(term) ^ set(word)) <= 4
    )
    scored_candidates = (
        (edit_distance(word, term), -weights[term], term) for term in candidates
    )
    n_edits, _, term = min(scored_candidates, default=(3, 0, ""))
    return (term, n_edits, weights[term]) if n_edits <= 2 else (None, None, None)


@pytest.mark.parametrize("longest_short", [0, 14])
def test_suggest_corrections_finds_closest_word_with_pattern_and_segment_matching(
    spark, as_if_large, longest_short
):
    rng = random.Random(0)
    alphabet = "abéè￮\U0001f381\U0001f382"
    lengths = rng.choices([1, 2, 4, 7, 13, 15, 16, 60], k=150)
    weights = {
        "".join(rng.choices(alphabet, k=length)): rng.randint(1, 2)
        for length in lengths
    }

    def add_typos(word):
        for _ in range(rng.randint(1, 4)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "", *alphabet])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    words = {add_typos(term) for term in [*weights] * 2} - {"", *weights}
    input_dfs = spark.createDataFrame(zip(words), "w string"), spark.createDataFrame(
        weights.items(), "w string, n long"
    )
    expected = [
        (word, *closest)
        for word in words
        if (closest := reference_closest_word(word, weights))[0]
    ]
    assert len(words) / 3 < len(expected) < len(words)
    assert_same_rows(
        suggest_corrections(*input_dfs, longest_short=longest_short), expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_in_spark_and_numpy(
    spark,
):
    hashes_df = spark.range(20_000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = BloomFilter.of(hashes_df.filter("id < 5000").select("hash"), 5_000)
    flagged_table = (
        bloom_filter.mark(hashes_df, "passes", col("hash")).toArrow().sort_by("id")
    )
    passes = flagged_table["passes"].to_numpy()
    assert passes[:5_000].all() and passes[5_000:].mean() < 0.01
    assert np.array_equal(
        might_contain(bloom_filter.to_array(), flagged_table["hash"].to_numpy()), passes
    )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_regular_join(spark, as_if_large, how):
    facts_df = spark.range(3_000).select(
        "id", nullif(greatest(col("id") - 1_000, lit(0)), lit(50)).alias("key")
    )
    lookup_df = spark.range(0, 5_000, 50).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert_same_rows(
        bloom_filter_join(facts_df, lookup_df, ["key"], how),
        collect_rows(facts_df.join(lookup_df, "key", how)),
    )
