"""Quality filters for documents and their source hosts, using only native DataFrame operations.

Metrics are computed once per row and checked against the rules. Failures are then aggregated by host.
Each host's failure rate is shrunk towards the mean across hosts using an empirical Bayes beta prior, so three bad
pages don't block a small host while three thousand do. All documents from a blocked host are rejected, including
those that pass the rules.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    flatten,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
)

from tallyhouse.llm.texts import (
    WORD_PATTERN,
    bind_once,
    quoted,
    exclude_columns,
    extract_words,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import Scratch

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_VERDICT_COLUMNS = (
    "base_failed",
    "kept",
    "failed_rules",
    "host_failure_rate",
    "host_blocked",
)

# Minimum and maximum prior strength, as an equivalent number of documents, regardless of the variance between hosts.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document metrics and for a host's smoothed failure rate."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.25
    word_length: tuple[float, float] = (2.0, 20.0)
    max_host_failure_rate: float = 0.6

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the metric columns. The first two are the base rules."""
        n_words = col("n_words")
        word_chars = col("word_chars")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeated_percent * n_words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "word_length": ~word_chars.between(
                self.word_length[0] * n_words, self.word_length[1] * n_words
            ),
        }


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of ``METRIC_COLUMNS``, all 0 for a null or empty text.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by a repeated trigram.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit("[#*$%&|<>]")),
            bind_once(
                lines,
                lambda bound_lines: size(bound_lines)
                - size(array_distinct(bound_lines)),
            ),
            when(size(words) > 3, _count_repeated_words(words)).otherwise(0),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return bind_once(extract_words(text), build_metrics)


def evaluate_quality(
    docs: DataFrame,
    host: Column,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, the ``METRIC_COLUMNS`` of each full text, and document and ``host`` check results.

    ``failed_rules`` lists the rules that the text fails, and ``base_failed`` is true if it is too short or repetitive.
    ``host_failure_rate`` is the host's smoothed rate. A document is ``kept`` if it passes every rule and its host isn't
    ``host_blocked``. A null or empty text is too short. A document with a null host has a null rate and is evaluated
    on the document rules only. Duplicate rows are preserved and each is counted. Output columns replace ``keep``
    columns of the same name. Empty input gives empty output. A text of n words takes O(n log n) time, and is never
    shuffled unless its column is in ``keep``.
    """
    keep_cols = exclude_columns(keep, METRIC_COLUMNS + _VERDICT_COLUMNS)
    failures = rules.failures()
    metrics_df = docs.select(
        *(quoted(name).alias(f"kept_{index}") for index, name in enumerate(keep_cols)),
        host.cast("string").alias("host"),
        inline(array(compute_text_metrics(quoted(text)))),
    ).withColumn(
        "failed_rules",
        array_compact(array(*(when(f, lit(name)) for name, f in failures.items()))),
    )
    with Scratch(docs.sparkSession, "quality") as scratch:
        metrics_df = scratch.keep(metrics_df)
        host_stats = scratch.keep(
            metrics_df.filter(col("host").isNotNull())
            .groupBy("host")
            .agg(
                count("*").alias("n_docs"),
                count_if(size("failed_rules") > 0).alias("n_failed"),
            )
        )
    alpha, beta = fit_beta_prior(host_stats)
    rates = host_stats.select(
        "host",
        ((col("n_failed") + alpha) / (col("n_docs") + alpha + beta)).alias("rate"),
    )
    is_blocked = coalesce(col("rate") > rules.max_host_failure_rate, lit(False))
    return lookup_join(metrics_df, rates, ["host"], "left").select(
        *(col(f"kept_{index}").alias(name) for index, name in enumerate(keep_cols)),
        *METRIC_COLUMNS,
        (failures["too_short"] | failures["repetitive"]).alias("base_failed"),
        ((size("failed_rules") == 0) & ~is_blocked).alias("kept"),
        "failed_rules",
        col("rate").alias("host_failure_rate"),
        is_blocked.alias("host_blocked"),
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates, by the method of moments on ``n_failed / n_docs``.

    Hosts are weighted equally, so a very large one doesn't dominate the prior. Sampling variance is subtracted.
    """
    rate = col("n_failed") / col("n_docs")
    n_hosts, mean, variance, sampling_noise = host_stats.agg(
        count("*"), avg(rate), var_samp(rate), avg(1 / col("n_docs"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if n_hosts < 2 or not 0 < mean < 1 or sampling_noise >= 1:
        # The variance between hosts can't be estimated, so fall back to the weakest prior.
        return (mean or 0.0) * min_strength, (1 - (mean or 0.0)) * min_strength
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    return mean * strength, (1 - mean) * strength


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicates adjacent in O(n log n) time."""
    n_trigrams = size(words) - 2
    columns = [
        F.slice(words, offset, n_trigrams).alias(name)
        for offset, name in enumerate("abc", start=1)
    ]
    trigrams = sort_array(
        arrays_zip(*columns, sequence(lit(0), n_trigrams - 1).alias("at"))
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_next(index: Column) -> Column:
            left = sorted_trigrams[index]
            right = sorted_trigrams[index + 1]
            return (
                (left["c"] == right["c"])
                & (left["b"] == right["b"])
                & (left["a"] == right["a"])
            )

        def get_word_positions(index: Column) -> Column:
            return array(
                *(
                    sorted_trigrams[index + step]["at"] + offset
                    for step in (0, 1)
                    for offset in range(3)
                )
            )

        duplicate_indices = F.filter(
            sequence(lit(0), size(sorted_trigrams) - 2), equals_next
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return bind_once(trigrams, count_covered_words)
