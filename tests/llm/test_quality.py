"""Tests for quality filtering against pure-Python reference metrics and hosts with known failure rates."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.jobs import quality_verdicts
from tallyhouse.llm.quality import METRIC_COLUMNS, fit_beta_prior, evaluate_quality
from tests.llm.support import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    random_words,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows

GOOD = " ".join(f"word{n}" for n in range(60))
BAD = "too short"


def reference_quality_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    metrics = (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return (
        doc_id,
        *metrics,
        len(tokens) < 50 or 100 * n_repeated_words > 50 * len(tokens),
    )


def test_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(7)
    texts = [
        "".join(
            rng.choices(["a", "A", "b", "#", " ", " ", "\n", "\r", "\x85", "🎁"], k=n)
        )
        for n in range(150)
    ]
    texts += [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        " ".join(random_words(rng, 5000, "ab")),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    quality_df = evaluate_quality(
        create_documents_df(spark, rows), col("source"), keep=["doc_id", "kept"]
    )
    assert_same_rows(
        quality_df.select("doc_id", *METRIC_COLUMNS, "base_failed"),
        [reference_quality_metrics(*row) for row in rows],
    )
    assert (
        evaluate_quality(create_documents_df(spark, []), col("source")).collect() == []
    )


def test_blocks_spam_host_but_not_small_or_null_hosts(spark, at_both_sizes):
    hosts = {f"usual{n}": (30, n % 8) for n in range(20)} | {
        "spam": (10, 90),
        "small": (1, 2),
        None: (1, 50),
    }
    pages = [
        (text, host)
        for host, (n_good, n_bad) in hosts.items()
        for text in [GOOD] * n_good + [BAD] * n_bad
    ]
    docs = create_documents_df(
        spark, [(n, text, None, host) for n, (text, host) in enumerate(pages)]
    )
    rows = evaluate_quality(docs, col("source"), keep=["source"]).collect()
    assert {row.source for row in rows if row.host_blocked} == {"spam"}
    assert Counter(row.source for row in rows if row.kept) == {
        h: n_good for h, (n_good, _) in hosts.items() if h != "spam"
    }
    rates = {row.source: row.host_failure_rate for row in rows}
    assert rates[None] is None and rates["small"] < 0.55 and 0.85 < rates["spam"] < 0.9


def test_smoothed_failure_rates_and_filtering_match_reference(spark):
    rng = random.Random(9)
    rates = [rng.betavariate(2, 3) for _ in range(60)]
    failures_by_host = {
        f"host{n}": [rng.random() < rate for _ in range(rng.randint(1, 30))]
        for n, rate in enumerate(rates)
    }
    observed_rates = list(map(statistics.fmean, failures_by_host.values()))
    sampling_noise = statistics.fmean(
        1 / len(failures) for failures in failures_by_host.values()
    )
    mean = statistics.fmean(observed_rates)
    prior_strength = (1 - sampling_noise) / (
        statistics.variance(observed_rates) / (mean * (1 - mean)) - sampling_noise
    ) - 1
    smoothed_rates = {
        host: (sum(failures) + mean * prior_strength) / (len(failures) + prior_strength)
        for host, failures in failures_by_host.items()
    }
    pages = [
        (host, failed)
        for host, failures in failures_by_host.items()
        for failed in failures
    ]
    assert any(smoothed_rates[host] > 0.6 and not failed for host, failed in pages)
    docs = create_documents_df(
        spark,
        [
            (n, BAD if failed else GOOD, None, host)
            for n, (host, failed) in enumerate(pages)
        ],
    )
    expected = [
        (n, smoothed_rates[host], not failed and smoothed_rates[host] <= 0.6)
        for n, (host, failed) in enumerate(pages)
    ]
    assert_same_rows(
        evaluate_quality(docs, col("source")).select(
            "doc_id", "host_failure_rate", "kept"
        ),
        expected,
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(8)
    rates = [rng.betavariate(2, 8) for _ in range(3000)]
    host_counts = [
        (n := rng.randint(5, 60), sum(rng.random() < rate for _ in range(n)))
        for rate in rates
    ]
    assert fit_beta_prior(
        create_df(spark, "n_docs long, n_failed long", host_counts)
    ) == pytest.approx((2, 8), rel=0.15)


def test_keeps_clean_sample_documents_without_python_udfs(spark, samples, plans):
    quality_df = quality_verdicts(spark, str(samples / "sf0.01"))
    expected = [
        reference_quality_metrics(*row)
        for row in read_sample_rows(samples, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        quality_df.select("doc_id", *METRIC_COLUMNS, "base_failed"), expected
    )
    labels = dict(read_sample_rows(samples, "labels", "doc_id", "quality"))
    passing_base = [
        row
        for row in quality_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert len(passing_base) > 300 and all(
        row.kept == labels[row.doc_id] for row in passing_base
    )
    assert not any(
        operator in "".join(plans) for operator in ("Python", "Arrow", "NestedLoop")
    )
