"""Tests for toxicity scoring: the segment scan against a reference implementation, and the model on held-out data."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import toxicity
from tallyhouse.llm.jobs import toxicity_scores
from tallyhouse.llm.toxicity import (
    maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    random_words,
    read_sample_rows,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for insults.
INSULTS = ["zork", "zunk", "zyx"]


def reference_segments(scores, start=0):
    """Find the highest-scoring segment (shortest on ties), then recurse to its left and right."""
    spans = [
        (sum(scores[i : j + 1]), i - j, i, j)
        for i in range(len(scores))
        for j in range(i, len(scores))
    ]
    best_score, _, first, last = max(spans, default=(0, 0, 0, 0))
    if best_score <= 0:
        return []
    right_segments = reference_segments(scores[last + 1 :], start + last + 1)
    return [
        *reference_segments(scores[:first], start),
        (start + first, start + last, best_score),
        *right_segments,
    ]


@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 3, 7]), max_size=40))
def test_maximal_segments_matches_reference(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert maximal_segments(hits, drift=1) == reference_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(2), []
    for n in range(200):
        words = random_words(rng, 80, "abcd")
        for _ in range(3 * (n % 5 == 0)):
            words.insert(rng.randrange(80), rng.choice(INSULTS))
        rows.append((n, " ".join(words)))
    # Duplicates of one toxic document must not cause its benign words to be learned as toxic.
    rows += [(n, "zork has many ordinary friends zunk") for n in range(200, 500)]
    labels = [(n, int(n % 5 == 0 or n >= 200)) for n in range(500)] + [
        (1, None),
        (None, 1),
        (0, 0),
        (1000, 1),
        (2, 7),
    ]
    return train_toxicity_model(
        create_documents_df(spark, rows + make_edge_case_rows()),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_finds_toxic_passage_offsets_in_long_text(spark, model):
    filler = " ".join(random_words(random.Random(3), 3000, "abcd"))
    first = "Zork ab ZUNK"
    second = "zyx, zyx"
    text = f"İ {filler} {first} {filler} {second} {filler}"
    rows = [(1, text), (2, filler), (3, "has many ordinary friends")]
    toxic_row, *clean_rows = sorted(
        score_toxicity(create_documents_df(spark, rows), model).collect()
    )
    assert [text[passage.start : passage.end] for passage in toxic_row.passages] == [
        first,
        second,
    ]
    assert toxic_row.score > 0.9 and all(
        row.score < 0.1 and not row.passages for row in clean_rows
    )


def test_unseen_word_form_matches_stem_of_rare_forms(spark):
    rng = random.Random(4)
    rows = [
        (
            n,
            " ".join(
                random_words(rng, 60, "abcd") + [f"grunk{n}", f"grunk{n}s"] * (n < 20)
            ),
        )
        for n in range(150)
    ]
    stem_model = train_toxicity_model(
        create_documents_df(spark, rows),
        create_df(spark, LABELS_SCHEMA, [(n, int(n < 20)) for n in range(150)]),
    )
    scored_df = score_toxicity(
        create_documents_df(
            spark, [(1, "ab grunkish grunked cd"), (2, "ab grunk grunted cd")]
        ),
        stem_model,
    )
    assert [row.score > 0.5 for row in sorted(scored_df.collect())] == [True, False]


def make_short_texts(n_texts, footer=()):
    """Generate (doc_id, text) rows where every fourth text contains one of 40 synthetic insults twice."""
    rng = random.Random(6)
    insults_per_doc = ([f"z{n % 160}"] * 2 * (n % 4 == 0) for n in range(n_texts))
    return [
        (n, " ".join([*random_words(rng, 90, "abcdef"), *insults, *footer]))
        for n, insults in enumerate(insults_per_doc)
    ]


def reference_scores(examples, texts):
    """Train on distinct (tokens, label) ``examples`` and score ``texts`` using ``reference_segments``."""
    toxic_counts, clean_counts = (
        Counter(
            t
            for tokens, example_label in examples
            if example_label == label
            for t in set(tokens)
        )
        for label in (1, 0)
    )
    toxic_fraction = toxic_counts.total() / (
        toxic_counts.total() + clean_counts.total()
    )

    def score_segments(tokens, excluded_toxic=0, excluded_clean=0):
        weights = (
            toxic_counts[t] > 1
            and toxicity._token_weight(
                toxic_counts[t] - excluded_toxic,
                clean_counts[t] - excluded_clean,
                toxic_fraction,
            )
            for t in tokens
        )
        scores = [weight or -0.05 for weight in weights]
        return (
            [score for *_, score in reference_segments(scores)]
            if max(scores) > 0
            else []
        )

    leave_one_out = [
        (score_segments(tokens, label, 1 - label), len(tokens), label)
        for tokens, label in examples
    ]
    clean_scores = [
        score for scores, _, label in leave_one_out if not label for score in scores
    ]
    rate = (len(clean_scores) + 1) / (
        sum(n_tokens for _, n_tokens, label in leave_one_out if not label) + 1
    )
    decay = (len(clean_scores) + 1) / (sum(clean_scores) + 1)

    def compute_evidence(scores, n_tokens):
        return math.log1p(
            sum(
                max(0, decay * score - math.log(rate * (n_tokens + 300)))
                for score in scores
            )
        )

    calibration_data = np.array(
        [
            (label, round(compute_evidence(scores, n_tokens), 2), 1)
            for scores, n_tokens, label in leave_one_out
        ],
        float,
    )
    intercept, slope = toxicity._fit_logistic_regression(*calibration_data.T)
    return [
        1
        / (
            1
            + math.exp(
                -intercept
                - slope * compute_evidence(score_segments(tokens), len(tokens))
            )
        )
        for tokens in texts
    ]


@pytest.mark.parametrize(
    "flipped", [False, True], ids=["as labelled", "held-out labels flipped"]
)
def test_job_matches_reference(spark, tmp_path, flipped):
    rows = [
        (n, " ".join(word[:5] for word in text.split()[60:]))
        for n, text in make_short_texts(2000)
    ]
    held_out_ids = {n for n, _ in rows if zlib.crc32(str(n).encode()) % 4 == 2}
    labels = {
        n: int((n % 4 == 0 and n % 100 != 0) != (flipped and n in held_out_ids))
        for n, _ in rows
    }
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, LABELS_SCHEMA, labels.items()).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    examples = [(text.split(), labels[n]) for n, text in rows if n not in held_out_ids]
    expected = reference_scores(examples, [text.split() for _, text in rows])
    assert min(expected) < 0.1 and max(expected) > 0.9
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)).select("doc_id", "score"),
        enumerate(expected),
    )


def test_downweights_near_duplicates_but_not_shared_footers(spark):
    rows = make_short_texts(200, footer=random_words(random.Random(7), 60))
    base_text = " ".join(random_words(random.Random(8), 200))
    rows += [(200 + n, f"{base_text} edit{n // 2}") for n in range(16)]
    tokenized = toxicity._tokenize_and_sketch(pa.array([text for _, text in rows]))
    examples = [
        (0, hash(text), sketch.tolist()) for text, sketch in zip(*tokenized.values())
    ]
    weights_df = toxicity._compute_near_duplicate_weights(
        create_df(spark, "toxic int, digest long, sketch array<long>", examples)
    )
    assert Counter(
        row.parts / toxicity._FIXED_POINT_SCALE for row in weights_df.collect()
    ) == {1: 200, 1 / 16: 8}


def test_lexicon_keeps_all_toxic_tokens_unless_limited_by_max_examples(spark):
    docs_df = create_documents_df(spark, make_short_texts(1600))
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(1600)]
    )
    insults = {f"z{n}" for n in range(0, 160, 4)}
    assert insults <= set(train_toxicity_model(docs_df, labels_df).lexicon.tokens)
    assert not insults & set(
        train_toxicity_model(docs_df, labels_df, max_examples=20).lexicon.tokens
    )


def test_edge_case_rows_get_minimum_score(spark, model):
    scored_rows = score_toxicity(
        create_documents_df(spark, make_edge_case_rows()),
        model,
        keep=["doc_id", "score"],
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and {
        row.score for row in scored_rows
    } == {model.probability(0)}
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 0)], 0, 0.3), ([(1, 1)], 0.7, 1)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, low, high):
    docs_df = create_documents_df(spark, [(1, "some words"), (2, "zork")])
    degenerate_model = train_toxicity_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels)
    )
    scores = {row.score for row in score_toxicity(docs_df, degenerate_model).collect()}
    assert len(scores) == 1 and low <= scores.pop() <= high


def test_precision_and_recall_on_held_out_documents(spark, samples):
    labels = dict(read_sample_rows(samples, "labels", "doc_id", "toxic", scale="sf0.1"))
    rows = toxicity_scores(spark, str(samples / "sf0.1")).collect()
    assert len(rows) == 10_000 and all(0 <= row.score <= 1 for row in rows)
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.9
