"""Full-text catalogue search and spelling suggestions for visitors' search queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    count_distinct,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    split,
    zeroifnull,
)

from tallyhouse.functions.text import normalize_unicode
from tallyhouse.functions.urls import (
    param_name,
    param_value,
    extract_query,
    split_query_params,
)
from tallyhouse.operators.retrieval import search_top_k, build_inverted_index
from tallyhouse.operators.spelling import suggest_corrections
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import Scratch, resolve_store_folder

SEARCH_PARAMETER = "q"


def search_catalogue(
    spark: SparkSession, data_dir: str, store: str | None = None, n_results: int = 10
) -> DataFrame:
    """Build and store an inverted index of the catalogue, then rank the top products for each visitor query.

    A product matches if its title or description contains any query term, and is scored with BM25. Scores equal to
    six decimal places are ordered by product ID. A query with no matches gets one row with ``list_rank`` 0 and a null
    product, which exposes gaps in the catalogue. ``n_events`` is the number of events containing the query.
    """
    index = StoredTable(
        spark, f"{resolve_store_folder(spark, store, 'catalogue-search')}/index"
    )
    tokens = tokenize_search_text(concat_ws(" ", "title", "description"))
    with Scratch(spark, "catalogue-search") as scratch:
        products = read_table(spark, data_dir, "products").select("product_id", tokens)
        # Sorting improves compression and lets readers skip most pages when filtering on a few terms.
        index.replace(
            build_inverted_index(products, scratch).sortWithinPartitions("word", "tier")
        )
        queries = visitor_searches(read_table(spark, data_dir, "activity_log"))
        # Queries can be thousands of characters long, so use a surrogate key. Materialize to keep the IDs stable.
        queries = scratch.keep(
            queries.withColumn("search", monotonically_increasing_id())
        )
        query_terms = queries.select("search", split("search_text", " "))
        matches = scratch.keep(
            search_top_k(query_terms, index.read(), n_results, scratch)
        )
    return queries.join(matches, "search", "left").select(
        "search_text",
        zeroifnull("place").alias("list_rank"),
        "n_events",
        col("item").alias("product_id"),
        "score",
    )


def suggest_spellings(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest catalogue word for each search term that appears in no title or description.

    Uses Levenshtein distance (single-character insertions, deletions and substitutions). Ties are broken by highest
    product count, then by code point order. Terms with no candidate within ``max_edits`` are returned with nulls.
    ``n_events`` is the number of events in which the term was searched for.
    """
    product_tokens = read_table(spark, data_dir, "products").select(
        tokenize_search_text(concat_ws(" ", "title", "description"))
    )
    product_terms = product_tokens.toDF("words").select(
        explode(array_distinct("words")).alias("word")
    )
    query_terms = _extract_search_terms(
        read_table(spark, data_dir, "activity_log")
    ).select("event_id", explode("words"))
    term_counts = (
        query_terms.toDF("event_id", "word")
        .groupBy("word")
        .agg(count_distinct("event_id").alias("n_events"))
    )
    with Scratch(spark, "spellings") as scratch:
        vocabulary = scratch.save(product_terms.groupBy("word").count())
        unknown_terms = scratch.keep(term_counts.join(vocabulary, "word", "left_anti"))
        corrections = suggest_corrections(
            unknown_terms.select("word"), vocabulary, max_edits
        )
    return unknown_terms.join(
        corrections.withColumnRenamed("weight", "n_products"), "word", "left"
    )


def visitor_searches(events: DataFrame) -> DataFrame:
    """Count distinct events (``n_events``) per query (``search_text``, the search parameter's space-joined tokens).

    A URL may contain multiple queries. Queries with no tokens are skipped.
    """
    return (
        _extract_search_terms(events)
        .groupBy(array_join("words", " ").alias("search_text"))
        .agg(count_distinct("event_id").alias("n_events"))
        .filter(col("search_text") != "")
    )


def _extract_search_terms(events: DataFrame) -> DataFrame:
    url_params = events.filter(col("page_url").contains("?")).select(
        "event_id",
        explode(split_query_params(extract_query(col("page_url")))).alias("piece"),
    )
    search_params = url_params.filter(param_name(col("piece")) == SEARCH_PARAMETER)
    return search_params.select(
        "event_id", tokenize_search_text(param_value(col("piece"))).alias("words")
    )


def tokenize_search_text(text: Column) -> Column:
    """Split ``text`` into lowercase, NFKC-normalized alphanumeric tokens. Null input returns null."""
    return regexp_extract_all(lower(normalize_unicode(text)), lit(r"[\p{L}\p{N}]+"), 0)
