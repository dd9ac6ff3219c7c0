"""A BM25-weighted inverted index with exact top-k retrieval for batches of queries.

Joining queries to the index by term would pair every query that contains a common term with most of the documents.
Instead, the top postings of each term give every query a lower bound on the scores of its results. This threshold
identifies the non-essential terms, which can't produce a result on their own, and the minimum weight a posting of an
essential term needs. Only those postings are fetched, and the non-essential terms are looked up for the remaining
candidates. This is MaxScore pruning (Turtle and Flood, "Query evaluation: strategies and optimizations", 1995), and it
never drops a result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.skew import grid_join, lookup_join
from tallyhouse.sources.workspace import Scratch

# k1 controls term frequency saturation, and b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

# Scores that are equal to this many decimals are tied, so bounds need a margin larger than the last decimal place.
SCORE_DECIMALS = 6
_SCORE_MARGIN = 2 * 10.0**-SCORE_DECIMALS

# Each term's postings are bucketed into tiers by weight, so that a join can fetch only the high-weight ones.
_NUM_WEIGHT_TIERS = 32


def build_inverted_index(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Build one posting per ``word`` and ``item``. ``documents`` has two columns: a unique id and an array of words.

    ``weight`` is the word's contribution to the item's score, ``rarity`` is its inverse document frequency (IDF), and
    ``tier`` increases with the weight. Empty documents count towards the corpus statistics. The result depends on
    tables in ``scratch``.
    """
    doc_length = size("words")
    corpus, [n_docs, avg_doc_length] = scratch.save_measured(
        documents.toDF("item", "words"), count("*"), avg(doc_length)
    )
    term_freqs = scratch.save(
        corpus.select(
            "item", doc_length.alias("length"), explode("words").alias("word")
        )
        .groupBy("word", "item", "length")
        .agg(count("*").alias("n_uses"))
    )
    doc_freq = count("*")
    idf = term_freqs.groupBy("word").agg(
        log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * col("length") / (avg_doc_length or 1.0)
    )
    weight = (
        col("rarity") * (BM25_K1 + 1) * col("n_uses") / (col("n_uses") + length_norm)
    )
    postings = lookup_join(term_freqs, idf, ["word"]).select(
        "word", "item", "rarity", weight.alias("weight")
    )
    return postings.withColumn("tier", _weight_tier(col("weight")))


def search_top_k(
    queries: DataFrame, index: DataFrame, k: int, scratch: Scratch
) -> DataFrame:
    """Return the top ``k`` items for each query, as ``search``, ``item``, ``score`` and the 1-based rank ``place``.

    ``queries`` has two columns: a unique id and an array of words, in which duplicates count once. Ties are broken by
    ascending item, and a query with no matches produces no rows. The result depends on tables in ``scratch``.
    """
    terms = scratch.save(compute_term_bounds(queries, index, k, scratch))
    candidates = scratch.save(find_candidate_items(terms, index))
    probes = lookup_join(
        candidates.drop("weight"),
        terms.filter("is_minor").select("search", "word"),
        ["search"],
    )
    non_essential_postings = lookup_join(
        probes, index.select("word", "item", "weight"), ["word", "item"]
    )
    scores = (
        candidates.unionByName(non_essential_postings.drop("word"))
        .groupBy("search", "item")
        .agg(F.sum("weight").alias("score"))
    )
    return top_k(
        scores,
        ["search"],
        [F.round("score", SCORE_DECIMALS).desc(), "item"],
        k,
        "place",
    )


def compute_term_bounds(
    queries: DataFrame, index: DataFrame, k: int, scratch: Scratch
) -> DataFrame:
    """Return each query's indexed terms, with pruning bounds derived from a score that ``k`` items are known to reach.

    ``is_minor`` flags the non-essential terms, which together can't reach that threshold. An item can be pruned if its
    posting for a term weighs less than ``least_weight``, or if its essential terms sum to less than ``least_sum``.
    """
    query_terms = queries.toDF("search", "words").select(
        "search", explode(array_distinct("words")).alias("word")
    )
    matching_postings = lookup_join(
        index, query_terms.select("word").distinct(), ["word"], "left_semi"
    )
    top_postings = (
        top_k(matching_postings, ["word"], [desc("weight"), "item"], k, "place")
        .groupBy("word", "rarity")
        .agg(
            F.max("weight").alias("best"),
            collect_list(struct("item", "weight")).alias("leaders"),
        )
    )
    terms = scratch.save(lookup_join(query_terms, top_postings, ["word"]))
    partial_scores = (
        terms.select("search", inline("leaders"))
        .groupBy("search", "item")
        .agg(F.sum("weight").alias("reached"))
    )
    kth_scores = top_k(
        partial_scores, ["search"], [desc("reached")], k, "place"
    ).filter(col("place") == k)

    threshold = zeroifnull("reached") - _SCORE_MARGIN
    max_weight = col("best")
    query_window = Window.partitionBy("search")
    cumulative_window = query_window.orderBy("best", "word").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        terms.drop("leaders")
        .join(kth_scores.select("search", "reached"), "search", "left")
        .withColumn("is_minor", F.sum(max_weight).over(cumulative_window) < threshold)
        .select(
            *("search", "word", "rarity", "best", "is_minor"),
            (threshold - (F.sum(max_weight).over(query_window) - max_weight)).alias(
                "least_weight"
            ),
            (
                threshold
                - F.sum(when(col("is_minor"), max_weight).otherwise(0.0)).over(
                    query_window
                )
            ).alias("least_sum"),
        )
    )


def find_candidate_items(terms: DataFrame, index: DataFrame) -> DataFrame:
    """Return each query's candidate items, with the summed ``weight`` of their essential terms."""
    min_tier = _weight_tier(greatest(least("least_weight", "best"), lit(0.0)))
    tier = explode(sequence(min_tier, _weight_tier(col("best")))).alias("tier")
    probes = terms.filter(~col("is_minor")).select(
        "search", "word", "least_weight", "least_sum", tier
    )
    return (
        grid_join(
            probes, index.select("word", "tier", "item", "weight"), ["word", "tier"]
        )
        .filter(col("weight") >= col("least_weight"))
        .groupBy("search", "item", "least_sum")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") >= col("least_sum"))
        .drop("least_sum")
    )


def _weight_tier(weight: Column) -> Column:
    return floor(weight / col("rarity") / (BM25_K1 + 1) * _NUM_WEIGHT_TIERS).cast("int")
