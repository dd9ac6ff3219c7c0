"""Tests for language identification: the forward algorithm against brute-force segmentation, and holdout accuracy."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import corpus, language
from tallyhouse.llm.jobs import document_languages
from tallyhouse.llm.language import (
    PieceTrie,
    identify_languages,
    log_likelihoods,
    split_words,
    train_language_model,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    random_words,
    read_sample_rows,
)
from tests.support import assert_same_rows

VOCABULARY = sorted(
    {bytes([byte]) for byte in range(256)}
    | {b" a", b"ab", b"aba", b"bab", b" abab", "aé".encode()}
)
WORDS = ["a", "abab", "ababababa", "baé", "c", "ab" * 7]


def segmentations(word):
    if not word:
        return [[]]
    prefixes = [piece for piece in VOCABULARY if word.startswith(piece)]
    return [
        [piece, *rest]
        for piece in prefixes
        for rest in segmentations(word[len(piece) :])
    ]


def log_forward(word_bytes, piece_probs):
    """Return the log probability of each byte prefix, summed over all of its segmentations."""
    log_probs = [0.0]
    for end in range(1, len(word_bytes) + 1):
        starts = (
            start
            for start in range(max(0, end - 16), end)
            if word_bytes[start:end] in piece_probs
        )
        log_probs.append(
            np.logaddexp.reduce(
                [
                    log_probs[start] + np.log(piece_probs[word_bytes[start:end]])
                    for start in starts
                ]
            )
        )
    return log_probs


def reference_expected_counts(word_bytes, piece_probs):
    forward = log_forward(word_bytes, piece_probs)
    piece_counts = Counter()
    backward = log_forward(
        word_bytes[::-1], {piece[::-1]: p for piece, p in piece_probs.items()}
    )[::-1]
    for piece, p in piece_probs.items():
        for start in (
            start
            for start in range(len(word_bytes))
            if word_bytes.startswith(piece, start)
        ):
            piece_counts[piece] += p * np.exp(
                forward[start] + backward[start + len(piece)] - forward[-1]
            )
    return piece_counts


def reference_tokenize(text):
    return [
        f" {word}".encode()
        for word in re.findall(r"[a-z\x80-\U0010ffff]+", text.lower())
    ]


def train_reference_model(texts, vocabulary):
    piece_probs = dict.fromkeys(vocabulary, 1 / len(vocabulary))
    for _ in range(3):
        piece_counts = Counter()
        for word, n in Counter(
            word for text in texts for word in reference_tokenize(text)
        ).items():
            piece_counts.update(
                {
                    piece: math.log1p(n) * count
                    for piece, count in reference_expected_counts(
                        word, piece_probs
                    ).items()
                }
            )
        piece_probs = {
            piece: 0.999 * piece_counts[piece] / piece_counts.total()
            + 0.001 / len(vocabulary)
            for piece in vocabulary
        }
    return piece_probs


@pytest.fixture
def tables():
    trie = PieceTrie(VOCABULARY)
    probabilities = np.zeros((trie.n_nodes, 2))
    probabilities[trie.piece_nodes] = (
        np.random.default_rng(0).random((len(VOCABULARY), 2)) / 10
    )
    return trie, probabilities, dict(zip(VOCABULARY, probabilities[trie.piece_nodes]))


def test_forward_algorithm_sums_over_all_segmentations(tables):
    trie, probabilities, piece_probs = tables
    paths_by_word = [segmentations(f" {word}".encode()) for word in WORDS]
    expected = [
        np.log(sum(math.prod(map(piece_probs.get, path)) for path in paths))
        for paths in paths_by_word
    ]
    assert log_likelihoods(
        pa.array(WORDS), trie.transitions(), probabilities
    ) == pytest.approx(np.array(expected))


def test_expected_counts_weight_segmentations_by_posterior(tables):
    trie, probabilities, piece_probs = tables
    expected = dict.fromkeys(VOCABULARY, 0.0)
    for word in WORDS:
        scored_paths = [
            (path, math.prod(piece_probs[piece][0] for piece in path))
            for path in segmentations(f" {word}".encode())
        ]
        for path, likelihood in scored_paths:
            for piece in path:
                expected[piece] += likelihood / sum(p for _, p in scored_paths)
    piece_counts = language._forward_backward(
        pa.array(WORDS), np.ones(len(WORDS)), trie.transitions(), probabilities[:, :1]
    )
    assert piece_counts[trie.piece_nodes] == pytest.approx(list(expected.values()))


@pytest.mark.parametrize(
    "word",
    [
        "достопримечательности",
        "日本語の文章には単語の間に空白がありません" * 9,
        "ab" * 700,
    ],
    ids=len,
)
def test_long_words_are_scored_and_counted_without_truncation(word):
    word_bytes = f" {word}".encode()
    vocabulary = sorted(
        {
            *VOCABULARY,
            *(word[n : n + size].encode() for n in range(20) for size in (1, 2, 5)),
        }
    )
    trie = PieceTrie(vocabulary)
    weights = np.random.default_rng(0).random(len(vocabulary)) / 1e6 + 4e-8
    probabilities = np.zeros((trie.n_nodes, 1))
    piece_probs = dict(zip(vocabulary, weights))
    probabilities[trie.piece_nodes, 0] = weights
    [[actual]] = log_likelihoods(pa.array([word]), trie.transitions(), probabilities)
    assert actual == pytest.approx(log_forward(word_bytes, piece_probs)[-1], rel=1e-12)
    piece_counts = language._forward_backward(
        pa.array([word]), np.ones(1), trie.transitions(), probabilities
    )
    assert piece_counts[trie.piece_nodes] == pytest.approx(
        list(
            map(
                reference_expected_counts(word_bytes, piece_probs).__getitem__,
                vocabulary,
            )
        )
    )


def test_training_and_scores_match_reference(spark):
    rng = random.Random(5)
    alphabets = {"aa": "aabé", "bb": "abbé"}
    rows = [
        (n, " ".join(random_words(rng, 12, alphabets[lang])), lang)
        for n, lang in enumerate(["aa", "aa", "bb"] * 2)
    ]
    rows.append((9, "Ab" * 40, "bb"))
    models = [
        train_reference_model(
            [text for _, text, label in rows if label == lang], VOCABULARY
        )
        for lang in alphabets
    ]
    models.append(dict.fromkeys(VOCABULARY, 1 / len(VOCABULARY)))
    texts = [
        " ".join(random_words(rng, n_words, "abé")) for n_words in (1, 1, 2, 3, 5)
    ] + ["abé" * 30]
    model = train_language_model(create_documents_df(spark, rows), VOCABULARY)
    for text, row in zip(
        texts,
        sorted(
            identify_languages(
                create_documents_df(spark, enumerate(texts)), model
            ).collect()
        ),
    ):
        log_joint = np.log([4 / 7, 3 / 7, 1e-3]) + [
            sum(log_forward(w, m)[-1] for w in reference_tokenize(text)) for m in models
        ]
        assert row.lang_pred == list(alphabets)[log_joint[:2].argmax()]
        assert row.score == pytest.approx(
            np.exp(log_joint[:2].max() - np.logaddexp.reduce(log_joint))
        )


def test_downsamples_only_languages_above_example_limit(spark):
    rows = [(n, chr(0x100 + n), "many") for n in range(64)] + [(99, "z", "few")]
    model = train_language_model(
        create_documents_df(spark, rows), VOCABULARY, max_examples_per_language=8
    )
    n_seen = dict(zip(model.languages, (model.probabilities > 1e-4).sum(axis=0)))
    assert n_seen["few"] == 2 and 4 <= n_seen["many"] <= 20


def test_holdout_labels_do_not_leak_into_training(spark):
    docs = create_documents_df(
        spark,
        [
            (n, " ".join(random_words(random.Random(n), 9)), "ab"[n % 2])
            for n in range(30)
        ],
    )
    relabelled_df = docs.withColumn(
        "lang", when(corpus.is_language_holdout(), "c").otherwise(col("lang"))
    )
    model = corpus.fit_corpus_language_model(docs)
    relabelled_model = corpus.fit_corpus_language_model(relabelled_df)
    assert model.languages == relabelled_model.languages and np.allclose(
        model.probabilities, relabelled_model.probabilities, atol=0
    )


def test_split_words_lowercases_and_splits_on_ascii_non_letters():
    distinct_words, indices, counts = split_words(
        pa.array(["skipped", "ÉA,b2c", "", "b"])[1:]
    )
    assert [word for word in distinct_words.take(indices).to_pylist() if word] == [
        "éa",
        "b",
        "c",
        "b",
    ]
    assert counts[0] == 3 and counts.sum() == len(indices)


def test_handles_edge_case_rows_and_tied_languages(spark):
    rng = random.Random(0)
    first_text, second_text = (
        " ".join(random_words(rng, 200, letters)) for letters in ("abcd", "uvwx")
    )
    training_rows = [
        (1, first_text, "aa"),
        (2, first_text, "ab"),
        (3, second_text, "xx"),
        (4, None, "xx"),
        (5, "q", None),
        (6, "q", "und"),
    ]
    model = train_language_model(create_documents_df(spark, training_rows), VOCABULARY)
    assert model.languages == ["aa", "ab", "xx"]
    rows = identify_languages(
        create_documents_df(spark, make_edge_case_rows()), model, keep=["text", "score"]
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    for text, predicted, score in rows:
        assert (predicted == "und") == (not any(map(str.isalpha, text or "")))
        assert score == 0 or predicted != "und"
    predictions = {
        text[:2]: (predicted, score)
        for text, predicted, score in rows
        if len(text or "") > 1000
    }
    assert predictions == {
        "ab": ("aa", pytest.approx(0.5, abs=1e-4)),
        "xx": ("xx", 1.0),
    }


def test_unseen_language_scores_near_zero(spark):
    rng = random.Random(1)
    model = train_language_model(
        create_documents_df(spark, [(1, " ".join(random_words(rng, 500)), "aa")]),
        VOCABULARY,
    )
    docs = create_documents_df(
        spark,
        [
            (1, " ".join(random_words(rng, 5))),
            (2, " ".join(random_words(rng, 5, "джзлп"))),
        ],
    )
    scores = [
        (row.lang_pred, row.score)
        for row in sorted(identify_languages(docs, model).collect())
    ]
    assert scores == [("aa", pytest.approx(1)), ("aa", pytest.approx(0))]


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(create_documents_df(spark, []), VOCABULARY)
    assert_same_rows(
        identify_languages(create_documents_df(spark, [(1, "words")]), model),
        [(1, "und", 0.0)],
    )
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_holdout_accuracy(spark, samples):
    labels = dict(read_sample_rows(samples, "documents", "doc_id", "lang"))
    rows = document_languages(spark, str(samples / "sf0.01")).collect()
    holdout_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(labels)
        and len(holdout_correct) > 150
        and np.mean(holdout_correct) >= 0.98
    )
