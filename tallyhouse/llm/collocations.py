"""Mine the top collocations per language using best-first branch and bound over the phrase prefix tree.

A phrase that occurs a times in n words scores 1000 * a * n / (l * r) at its lowest-scoring split, where l and r are
the counts of the two parts. Since a <= r, a prefix with count l gives an upper bound of 1000 * n / l on the score of
all its extensions. Each branch inherits the tightest bound among its prefixes, which is that of its first word.

The frequent words seed the search and are expanded in rounds (the ``wave`` column), highest bound first. Each round
extends its phrases one word at a time while they remain frequent, then scores them exactly. The score of the last
phrase in a language's top-k is its pruning threshold. Branches with a bound below it are pruned, those that could tie
are kept, and the search ends when none remain. In a large corpus, the most common words, which start most phrases,
are therefore never expanded.
"""

from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.llm.phrase_counts import (
    BLOCK_WRITE_OPTIONS,
    count_phrases,
    count_words,
    count_frequent_extensions,
    phrase_hash,
    build_word_blocks,
)
from tallyhouse.llm.texts import quoted
from tallyhouse.operators.membership import BloomFilter
from tallyhouse.operators.ordered import Ordered, row_number
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import Scratch

NO_LANGUAGE = "und"
SCORE_SCALE = 1000

_RESULT_SCHEMA = (
    "lang string, rank long, phrase string, a long, l long, r long, n long, score long"
)
_PHRASE_KEY = ["lang", "phrase"]
# Words are bucketed by count into tiers spanning a factor of 2^(1/4), and each tier is expanded in a single round.
# Each round covers _ROUND_GROWTH_FACTOR times more text than the previous one.
_TIERS_PER_DOUBLING = 4
_ROUND_GROWTH_FACTOR = 8
_MAX_ROUNDS = 4


def mine_collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    top: int = 2000,
    min_count: int = 100,
    max_words: int = 5,
    first_wave_words: int = 20_000_000,
) -> DataFrame:
    """Return the ``top`` phrases per language that have 2 to ``max_words`` words and at least ``min_count`` occurrences.

    ASCII letters are lower-cased, words are split on spaces and tabs, and phrases never cross a line break or any of
    ``.,;:!?``. The output has ``lang``, ``rank``, ``phrase``, the phrase count ``a``, the counts ``l`` and ``r`` at the
    lowest-scoring split (the first on ties), the language's word count ``n``, and the exact, floored ``score``. Phrases
    that occur only within a single longer candidate are excluded. Score ties are broken by descending count, then by
    phrase in byte order.

    The first round covers at least ``first_wave_words`` words per language, since a smaller round would not justify
    its corpus scans. This setting does not affect the result.

    A null language becomes ``und``, null text is treated as empty, duplicate rows are each counted, and other columns
    are ignored. Empty input gives empty output. A very long text forms one block, held in memory by a single task.
    """
    if top < 1 or min_count < 1 or max_words < 2:
        raise ValueError(
            "top and min_count must be at least 1, and max_words at least 2."
        )
    texts = docs.select(
        coalesce(quoted(lang).cast("string"), lit(NO_LANGUAGE)).alias("lang"),
        quoted(text).alias("text"),
    ).filter(isnotnull("text"))
    with Scratch(docs.sparkSession, "collocations") as scratch:
        blocks = scratch.save(build_word_blocks(texts), BLOCK_WRITE_OPTIONS)
        vocabulary = scratch.save(count_words(blocks))
        seeds, [n_seeds, last_round] = scratch.save_measured(
            _select_seed_words(vocabulary, min_count, first_wave_words),
            F.count("*"),
            F.max("wave"),
        )
        top_k = docs.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0)
        if not n_seeds:
            return top_k
        search = _PhraseSearch(
            blocks,
            _broadcast_bloom_filter(seeds.select("hash"), n_seeds),
            min_count,
            max_words,
            scratch,
        )
        counts = seeds.select(*_PHRASE_KEY, "count")
        for round_idx in range(last_round + 1):
            round_seeds = _prune_seed_words(
                seeds.filter(col("wave") == round_idx), top_k, top
            )
            if (frequent_phrases := search.grow(round_seeds)) is not None:
                counts = counts.union(frequent_phrases.select(*counts.columns))
                candidates = _select_candidates(
                    frequent_phrases, round_seeds, max_words
                )
                if last_round:
                    counts = search.with_remainders(candidates, counts)
                top_k = scratch.save(
                    _top_phrases(
                        _score_candidates(candidates, counts).unionByName(
                            top_k.drop("rank")
                        ),
                        top,
                    )
                )
        return scratch.keep(top_k)


@dataclass(frozen=True)
class _PhraseSearch:
    """Runs the corpus scans for each search round."""

    blocks: DataFrame
    frequent_words: Broadcast
    min_count: int
    max_words: int
    scratch: Scratch

    def grow(self, seeds: DataFrame) -> DataFrame | None:
        """Return all frequent phrases that start with a word in ``seeds``, with exact counts, or None if none exist."""
        prefixes, prefix_filters = seeds, []
        n_prefixes, n_occurrences = seeds.agg(F.count("*"), F.sum("count")).first()
        while n_prefixes:
            prefix_filters.append(
                _broadcast_bloom_filter(prefixes.select("hash"), n_prefixes)
            )
            if len(prefix_filters) == self.max_words:
                break
            extensions = count_frequent_extensions(
                self.blocks,
                prefix_filters,
                self.frequent_words,
                self.min_count,
                n_occurrences,
            )
            prefixes, [n_prefixes, n_occurrences] = self.scratch.save_measured(
                extensions, F.count("*"), F.sum("count")
            )
        return self._counted(prefix_filters) if len(prefix_filters) > 1 else None

    def with_remainders(self, candidates: DataFrame, counts: DataFrame) -> DataFrame:
        """Add the candidates' missing suffixes to ``counts``, since they may be on branches that are never expanded."""
        suffixes = (
            _split_phrases(candidates)
            .select("lang", col("rest").alias("phrase"))
            .distinct()
        )
        missing, [n_words, max_length] = self.scratch.save_measured(
            suffixes.join(counts, _PHRASE_KEY, "left_anti").withColumn(
                "words", split("phrase", " ")
            ),
            F.sum(size("words")),
            F.max(size("words")),
        )
        if not n_words:
            return counts
        prefix_hashes = transform(
            "words", lambda _, i: phrase_hash(col("lang"), F.slice("words", 1, i + 1))
        )
        suffix_counts = self._counted(
            [_broadcast_bloom_filter(missing.select(explode(prefix_hashes)), n_words)]
            * max_length,
            missing,
        )
        return counts.union(suffix_counts.select(*counts.columns))

    def _counted(
        self, prefix_filters: list[Broadcast], targets: DataFrame | None = None
    ) -> DataFrame:
        counts = count_phrases(self.blocks, prefix_filters).filter(
            col("count") >= self.min_count
        )
        return self.scratch.save(
            counts
            if targets is None
            else counts.join(targets, _PHRASE_KEY, "left_semi")
        )


def _broadcast_bloom_filter(hashes: DataFrame, n_hashes: int) -> Broadcast:
    return hashes.sparkSession.sparkContext.broadcast(
        BloomFilter.of(hashes, n_hashes).to_array()
    )


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """Compute the floored collocation score. Exact for counts below 10^17."""
    a, n, left, right = (count.cast("decimal(17,0)") for count in (a, n, left, right))
    return call_function("div", a * n * SCORE_SCALE, left * right)


def _select_seed_words(
    vocabulary: DataFrame, min_count: int, first_wave_words: int
) -> DataFrame:
    """Return the frequent words with their ``hash``, language total ``n``, score ``bound`` and round (``wave``)."""
    count, n = col("count"), col("n")
    tier = when(count >= min_count, floor(log2(count) * _TIERS_PER_DOUBLING))
    tiered = vocabulary.withColumn("tier", tier)
    # Each language has at most a few hundred tiers. Infrequent words have a null tier and sort last.
    tier_window = Window.partitionBy("lang").orderBy(asc_nulls_last("tier"))
    preceding = F.sum(count).over(tier_window) - count
    first_round_size = greatest(
        lit(first_wave_words), n / _ROUND_GROWTH_FACTOR ** (_MAX_ROUNDS - 1)
    )
    round_idx = sum(
        (preceding >= first_round_size * _ROUND_GROWTH_FACTOR**i).cast("int")
        for i in range(_MAX_ROUNDS - 1)
    )
    tiers = (
        tiered.groupBy("lang", "tier")
        .agg(F.sum(count).alias("count"))
        .withColumn("n", F.sum(count).over(Window.partitionBy("lang")))
        .select("lang", "tier", "n", round_idx.alias("wave"))
    )
    return lookup_join(
        tiered.filter(count >= min_count), tiers, ["lang", "tier"]
    ).withColumns(
        {
            "hash": phrase_hash(col("lang"), array("phrase")),
            "bound": _score(lit(1), n, count, lit(1)),
        }
    )


def _prune_seed_words(seeds: DataFrame, top_k: DataFrame, top: int) -> DataFrame:
    """Keep the seed words whose phrases could still beat or tie the last score in their language's top-k."""
    thresholds = top_k.filter(col("rank") == top).select(
        "lang", col("score").alias("bar")
    )
    return lookup_join(seeds, thresholds, ["lang"], "left").filter(
        col("bound") >= zeroifnull("bar")
    )


def _select_candidates(
    phrases: DataFrame, seeds: DataFrame, max_words: int
) -> DataFrame:
    """Return this round's phrases, excluding fragments of longer ones.

    The join on ``seeds`` removes Bloom filter false positives that belong to other rounds.
    """
    words = split("phrase", " ")
    standalone = phrases.filter(~col("is_fragment") | (size(words) == max_words))
    with_seed = standalone.select(
        *_PHRASE_KEY, col("count").alias("a"), words[0].alias("root")
    )
    return lookup_join(
        with_seed,
        seeds.select("lang", col("phrase").alias("root"), "n"),
        ["lang", "root"],
    ).drop("root")


def _split_phrases(phrases: DataFrame) -> DataFrame:
    """Explode each phrase into one row per split point ``k``, with the ``k``-word prefix ``first`` and suffix ``rest``."""
    words, k = split("phrase", " "), col("k")
    parts = {"first": F.slice(words, 1, k), "rest": F.slice(words, k + 1, size(words))}
    splits = phrases.withColumn("k", explode(sequence(lit(1), size(words) - 1)))
    return splits.withColumns(
        {name: array_join(part, " ") for name, part in parts.items()}
    )


def _score_candidates(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    splits = lookup_join(
        _split_phrases(candidates), counts.toDF("lang", "first", "l"), ["lang", "first"]
    )
    splits = lookup_join(splits, counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    scored_split = struct(
        _score(*map(col, ("a", "n", "l", "r"))).alias("score"), "k", "l", "r"
    )
    min_splits = splits.groupBy(*_PHRASE_KEY, "a", "n").agg(
        F.min(scored_split).alias("cut")
    )
    return min_splits.select(*_PHRASE_KEY, "a", "cut.l", "cut.r", "n", "cut.score")


def _top_phrases(scored: DataFrame, top: int) -> DataFrame:
    negated = scored.withColumns({"minus_score": -col("score"), "minus_a": -col("a")})
    ranked = Ordered.of(
        negated, ["lang"], ["minus_score", "minus_a", "phrase"]
    ).with_measures(rank=row_number())
    return ranked.rows.filter(col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
