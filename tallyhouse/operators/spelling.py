"""Exact lookup of the closest vocabulary word by edit distance, without a cross join.

Two words are within d edits if inserting or substituting d wildcards in each can produce the same pattern. All words
that share a pattern match equally well, so the vocabulary is reduced to its best word per pattern before the join.
This avoids join fan-out even among thousands of words of one or two characters.

A long word has too many patterns. However, d edits leave one of its d + 1 segments intact and shift it by at most d,
and long segments are selective. Long words are therefore joined on segments, then verified by Levenshtein distance.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    levenshtein,
    lit,
    overlay,
    sequence,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from tallyhouse.operators.membership import BloomFilter
from tallyhouse.operators.skew import grid_join, lookup_join
from tallyhouse.sources.workspace import Scratch

_WILDCARD = "\x00"
_SEGMENT_KEYS = ["length", "segment_no", "segment"]


def suggest_corrections(
    words: DataFrame, vocabulary: DataFrame, max_edits: int = 2, longest_short: int = 14
) -> DataFrame:
    """Return ``word``, ``suggestion``, ``n_edits`` and ``weight`` for words within ``max_edits`` of a vocabulary word.

    ``words`` has one column, of distinct out-of-vocabulary words. ``vocabulary`` has two: distinct words and their
    weights. Both are read several times, and no word may contain a NUL. An edit inserts, deletes or replaces a code
    point. Ties are broken by highest weight, then lexicographically. ``longest_short`` is the maximum word length
    matched by patterns rather than segments, and does not affect the result.
    """
    words = words.toDF("word")
    vocabulary = vocabulary.toDF("suggestion", "weight")
    is_short = F.length("word") <= longest_short
    short_vocabulary = vocabulary.filter(
        F.length("suggestion") <= longest_short + max_edits
    )
    long_vocabulary = vocabulary.filter(
        F.length("suggestion") > longest_short - max_edits
    )
    with Scratch(words.sparkSession, "spelling") as scratch:
        candidates = _match_by_patterns(
            words.filter(is_short), short_vocabulary, max_edits, scratch
        )
        candidates = candidates.union(
            _match_by_segments(words.filter(~is_short), long_vocabulary, max_edits)
        )
        best = candidates.groupBy("word").agg(F.min("offer").alias("offer"))
        weight = (-col("offer.lightness")).alias("weight")
        return scratch.keep(
            best.select("word", "offer.suggestion", "offer.n_edits", weight)
        )


def _suggestion_struct(n_edits: Column) -> Column:
    """Build a struct that sorts the best suggestion first: fewest edits, then highest weight, then by word."""
    return struct(
        n_edits.alias("n_edits"), (-col("weight")).alias("lightness"), "suggestion"
    )


def _match_by_patterns(
    words: DataFrame, vocabulary: DataFrame, max_edits: int, scratch: Scratch
) -> DataFrame:
    word_patterns, [n_patterns] = scratch.save_measured(
        _explode_patterns(words, "word", max_edits).drop("n_edits"), count("*")
    )
    bloom_filter = BloomFilter.of(word_patterns.select(xxhash64("pattern")), n_patterns)
    vocabulary_patterns = bloom_filter.mark(
        _explode_patterns(vocabulary, "suggestion", max_edits),
        "is_wanted",
        xxhash64("pattern"),
    )
    best = (
        vocabulary_patterns.filter("is_wanted")
        .groupBy("pattern")
        .agg(F.min(_suggestion_struct(col("n_edits"))).alias("offer"))
    )
    return lookup_join(word_patterns, best, ["pattern"]).select("word", "offer")


def _explode_patterns(df: DataFrame, word_col: str, max_edits: int) -> DataFrame:
    """Explode each word into every ``pattern`` with 1 to ``max_edits`` wildcards, counted in ``n_edits``."""
    # Slot 2i is the gap before character i, and slot 2i + 1 is that character. Wildcards are added right to left.
    slot, levels = col("slot"), []
    patterns = df.withColumns(
        {"pattern": col(word_col), "slot": 2 * F.length(word_col)}
    )
    for n_edits in range(1, max_edits + 1):
        patterns = patterns.withColumn(
            "slot", explode(sequence(lit(0), slot - slot % 2))
        )
        with_wildcard = overlay(
            "pattern", lit(_WILDCARD), shiftright(slot, 1) + 1, slot % 2
        )
        patterns = patterns.withColumn("pattern", with_wildcard)
        levels.append(
            patterns.select(*df.columns, "pattern", lit(n_edits).alias("n_edits"))
        )
    return reduce(DataFrame.union, levels)


def _match_by_segments(
    words: DataFrame, vocabulary: DataFrame, max_edits: int
) -> DataFrame:
    length = col("length")
    segment_no = col("segment_no")
    start, end = (
        floor(length * (segment_no + offset) / (max_edits + 1)).cast("int")
        for offset in (0, 1)
    )

    def explode_around(centre: Column) -> Column:
        return explode(sequence(centre - max_edits, centre + max_edits))

    segment_numbers = explode(sequence(lit(0), lit(max_edits)))
    vocabulary_segments = (
        vocabulary.withColumn("length", F.length("suggestion"))
        .withColumn("segment_no", segment_numbers)
        .withColumn(
            "segment", xxhash64(substring("suggestion", start + 1, end - start))
        )
    )
    word_segments = (
        words.withColumn("length", explode_around(F.length("word")))
        .withColumn("segment_no", segment_numbers)
        .withColumn("start", explode_around(start))
        .filter(col("start") >= 0)
        .withColumn(
            "segment", xxhash64(substring("word", col("start") + 1, end - start))
        )
    )
    pairs = grid_join(word_segments, vocabulary_segments, _SEGMENT_KEYS).withColumn(
        "n_edits", levenshtein("word", "suggestion", max_edits)
    )
    return pairs.filter(col("n_edits") >= 0).select(
        "word", _suggestion_struct(col("n_edits"))
    )
