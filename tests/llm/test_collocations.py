"""Tests for collocation mining, using a brute-force reference that counts and scores every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.jobs import expected_sql
from tallyhouse.llm import collocations, phrase_counts
from tallyhouse.llm.collocations import mine_collocations
from tallyhouse.llm.jobs import leading_phrases
from tallyhouse.operators import membership
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    random_words,
    read_sample_rows,
)
from tests.support import assert_matches_sql, assert_same_rows


def reference_collocations(rows, top=2000, min_count=100, max_words=5):
    counts_by_lang, result = defaultdict(Counter), []
    for _, text, lang in ((*row, None)[:3] for row in rows):
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for ngram_size in range(1, max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(ngram_size)))
                )
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subphrase_pairs = (
            (phrase, phrase[i:j])
            for phrase in candidates
            for j in range(len(phrase) + 1)
            for i in range(j)
            if j - i < len(phrase)
        )
        scored_phrases = []
        for phrase in candidates - {
            subphrase
            for parent, subphrase in subphrase_pairs
            if counts[parent] >= counts[subphrase]
        }:
            score, split = min(
                (
                    1000
                    * counts[phrase]
                    * total_words
                    // (counts[phrase[:k]] * counts[phrase[k:]]),
                    k,
                )
                for k in range(1, len(phrase))
            )
            scored_phrases.append(
                (
                    " ".join(phrase),
                    counts[phrase],
                    counts[phrase[:split]],
                    counts[phrase[split:]],
                    total_words,
                    score,
                )
            )
        scored_phrases.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored_phrases[:top], start=1)
        ]
    return result


def make_collocation_corpus():
    """Build a corpus with Zipf-distributed word frequencies and fixed phrases of up to seven words."""
    rng, rows = random.Random(2), []
    for lang in ("en", "de", None):
        vocabulary = ["The", "É", "é", "￮", "\U0001f381", *random_words(rng, 120)]
        weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
        fixed_phrases = [
            " ".join(
                rng.choices(vocabulary + random_words(rng, 200), k=rng.randint(2, 7))
            )
            for _ in range(30)
        ]
        for _ in range(60):
            words = rng.choices(
                vocabulary + fixed_phrases, weights + [0.02] * len(fixed_phrases), k=80
            )
            text = "".join(
                word + rng.choice([*" " * 20, "\t", ", ", "!\n", "\r"])
                for word in words
            )
            rows.append((len(rows), text, lang))
    return rows


@pytest.fixture
def expanded(monkeypatch):
    """Record how many root-word occurrences each search iteration expands."""
    occurrence_counts = []
    original_grow = collocations._PhraseSearch.grow

    def record_and_grow(search, roots_df):
        occurrence_counts.append(roots_df.agg(F.sum("count")).first()[0] or 0)
        return original_grow(search, roots_df)

    monkeypatch.setattr(collocations._PhraseSearch, "grow", record_and_grow)
    return occurrence_counts


def test_score_threshold_prunes_common_words_without_losing_phrases(spark, expanded):
    rows = make_collocation_corpus()
    expected = reference_collocations(rows, top=12, min_count=5)
    assert_same_rows(
        mine_collocations(
            create_documents_df(spark, rows), top=12, min_count=5, first_wave_words=250
        ),
        expected,
    )
    assert (
        len(expanded) == 3
        and expanded[-1] == 0
        and sum(expanded) < sum({row[6] for row in expected}) / 2
    )


def test_edge_case_rows_match_reference_with_saturated_membership_filters(
    spark, as_if_large, plans, monkeypatch
):
    monkeypatch.setattr(membership, "MAX_WORDS", 1)
    monkeypatch.setattr(phrase_counts, "_HASHES_AT_ONCE", 5_000)
    rows = (
        make_collocation_corpus()
        + make_edge_case_rows()
        + [(7, "ha " * 30, "und"), (8, "x y. " * 9, "")]
    )
    result_df = mine_collocations(
        create_documents_df(spark, rows),
        top=400,
        min_count=4,
        max_words=4,
        first_wave_words=4_000,
    )
    assert_same_rows(
        result_df, reference_collocations(rows, top=400, min_count=4, max_words=4)
    )
    assert not re.search("Cartesian|NestedLoop", "".join(plans))


def test_expands_branch_when_upper_bound_equals_score_threshold(spark, expanded):
    rows = [(1, "a b. " * 3 + "b. " * 3 + "c d. " * 6, "en")]
    result_df = mine_collocations(
        create_documents_df(spark, rows), top=1, min_count=3, first_wave_words=3
    )
    assert_same_rows(result_df, [("en", 1, "c d", 6, 6, 6, 21, 3500)])
    assert expanded == [3, 18]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**13 + 1
    total_words = 10**16 - 1
    prefix_count = 10**13 + 3
    suffix_count = 10**14 - 7
    score = collocations._score(
        *map(lit, (phrase_count, total_words, prefix_count, suffix_count))
    )
    assert spark.range(1).select(score).first()[
        0
    ] == 1000 * phrase_count * total_words // (prefix_count * suffix_count)


def test_sample_data_matches_reference(spark, samples):
    expected = reference_collocations(
        read_sample_rows(samples, "documents", "doc_id", "text", "lang")
    )
    assert expected
    assert_same_rows(
        result_df := leading_phrases(spark, str(samples / "sf0.01")), expected
    )
    assert_matches_sql(result_df, expected_sql(leading_phrases), samples / "sf0.01")


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "...")], [(1, "alone. " * 200)]],
    ids=["none", "empty", "words"],
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocations(create_documents_df(spark, rows)).collect() == []
