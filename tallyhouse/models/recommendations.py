"""Next-product recommendations for each buyer.

Accounts and products are embedded in a shared space by reciprocal averaging: an account's embedding is the mean of
its products' embeddings, and a product's is the mean of its buyers'. A few iterations from a random initialization
leave the dominant co-purchase patterns, as in a truncated SVD. Accounts are clustered by embedding direction, and
each is recommended its taste cluster's most popular products, falling back to best sellers if there are too few.

The full purchase history is used. Every step is a join and an aggregation that is linear in the number of
purchases: histories are never self-joined, and no account is scored against the whole catalogue.
"""

import json
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    count,
    explode,
    flatten,
    from_json,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.ordered import Ordered, row_number
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.bucketed import Bucketed, Layout
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import Scratch, resolve_store_folder

EMBEDDING_DIM = 24
NUM_ITERATIONS = 3
# The embeddings of this many best sellers serve as the cluster centroids.
NUM_TASTE_CLUSTERS = 128
# Embeddings are fixed-point integers, so their sums, and hence the recommendations, don't depend on row order.
FIXED_POINT_SCALE = 10**6


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    cutoff: datetime = datetime(2024, 4, 15),
    list_length: int = 5,
) -> DataFrame:
    """Train on checkouts before ``cutoff``, then store and return a ranked list of unpurchased products per buyer."""
    checkouts = (
        read_table(spark, data_dir, "checkouts")
        .filter(
            col("account_id").isNotNull()
            & (col("placed_at") < timestamp_literal(cutoff))
        )
        .select("checkout_id", "account_id", "placed_at")
    )
    lines = (
        read_table(spark, data_dir, "checkout_lines")
        .filter(col("product_id").isNotNull() & (col("quantity") > 0))
        .select("checkout_id", "product_id")
    )
    purchases = (
        lookup_join(lines, checkouts, ["checkout_id"])
        .select("account_id", "product_id")
        .distinct()
    )
    output_table = StoredTable(
        spark, f"{resolve_store_folder(spark, store, 'recommendations')}/lists"
    )
    with Scratch(spark, "recommendations") as scratch:
        output_table.replace(_recommend(scratch.save(purchases), list_length, scratch))
    return output_table.read()


def _recommend(purchases: DataFrame, list_length: int, scratch: Scratch) -> DataFrame:
    """Build ranked recommendations from distinct (``account_id``, ``product_id``) pairs.

    An account gets fewer than ``list_length`` only if it has bought nearly every product that has any sales.
    """
    buyer_counts = purchases.groupBy("product_id").agg(
        (-count("*")).alias("minus_buyers")
    )
    sales_ranking = Ordered.of(
        buyer_counts, [], ["minus_buyers", "product_id"]
    ).with_measures(sales_rank=row_number())
    best_sellers = scratch.save(sales_ranking.rows)
    clusters = scratch.save(_assign_taste_clusters(purchases, best_sellers, scratch))
    numbered = (
        Ordered.of(purchases, ["account_id"], ["product_id"])
        .with_measures(number=row_number())
        .rows
    )
    histories = scratch.save(lookup_join(numbered, clusters, ["account_id"]))

    # Count the buyers of a cluster's centroid product as members too, so that even small clusters have enough data.
    centroids = best_sellers.withColumnRenamed("sales_rank", "taste").filter(
        col("taste") <= NUM_TASTE_CLUSTERS
    )
    members = clusters.union(
        purchases.join(broadcast(centroids), "product_id").select("account_id", "taste")
    ).distinct()
    member_purchases = lookup_join(purchases, members, ["account_id"])
    cluster_counts = member_purchases.groupBy("taste", "product_id").agg(
        (-count("*")).alias("minus_fans")
    )
    popularity = scratch.save(
        cluster_counts.join(
            best_sellers.select("product_id", "sales_rank"), "product_id"
        )
    )
    cluster_ranking = (
        Ordered.of(popularity, ["taste"], ["minus_fans", "sales_rank"])
        .with_measures(taste_rank=row_number())
        .rows
    )

    # For an account with n purchased products, the top n + list_length of a ranking are enough to fill its list.
    row_num = col("number")
    ranks = explode(
        sequence(
            when(row_num == 1, row_num).otherwise(row_num + list_length),
            row_num + list_length,
        )
    )
    cluster_candidates = lookup_join(
        histories.select("account_id", "taste", ranks.alias("taste_rank")),
        cluster_ranking,
        ["taste", "taste_rank"],
    )
    fallback_candidates = lookup_join(
        histories.select("account_id", ranks.alias("sales_rank")),
        best_sellers,
        ["sales_rank"],
    )
    candidates = (
        cluster_candidates.unionByName(fallback_candidates, allowMissingColumns=True)
        .groupBy("account_id", "product_id")
        .agg(
            F.min("taste_rank").alias("taste_rank"),
            F.min("sales_rank").alias("sales_rank"),
        )
        .join(purchases, ["account_id", "product_id"], "left_anti")
    )
    ranked = top_k(
        candidates,
        ["account_id"],
        [asc_nulls_last("taste_rank"), "sales_rank"],
        list_length,
        "list_rank",
    )
    return ranked.select("account_id", "list_rank", "product_id")


def _assign_taste_clusters(
    purchases: DataFrame, best_sellers: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign each account a ``taste`` cluster: the sales rank of the best seller with the most similar embedding."""
    signs = transform(
        sequence(lit(1), lit(EMBEDDING_DIM)),
        lambda dim: pmod(xxhash64(dim, "product_id"), lit(2)) * 2 - 1,
    )
    products = best_sellers.select(
        "product_id",
        transform(signs, lambda sign: sign * FIXED_POINT_SCALE).alias("place"),
    )
    # Bucket the purchases once by each join key, so the per-iteration joins with the embeddings don't shuffle them.
    by_product, by_account = (
        Bucketed.write(purchases, scratch.folder(), Layout.of(key, purchases))
        for key in ("product_id", "account_id")
    )
    for _ in range(NUM_ITERATIONS):
        accounts = _average_embeddings(by_product, products, "account_id")
        products = scratch.save(_average_embeddings(by_account, accounts, "product_id"))
    cluster_weights = _compute_cluster_weights(
        products.join(best_sellers, "product_id")
    )

    def similarity(weights: Column) -> Column:
        return aggregate(
            zip_with(weights, "place", lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    similarities = transform(
        from_json(lit(json.dumps(cluster_weights)), "array<array<double>>"), similarity
    )
    scored = _average_embeddings(by_product, products, "account_id").withColumn(
        "near", similarities
    )
    return scored.select(
        "account_id", array_position("near", array_max("near")).alias("taste")
    )


def _average_embeddings(
    purchases: Bucketed, embeddings: DataFrame, group_col: str
) -> DataFrame:
    """Join purchases to ``embeddings`` on the bucket key and average the embedding (``place``) per ``group_col``."""
    means = [
        call_function("div", F.sum(col("place")[dim]), count("*"))
        for dim in range(EMBEDDING_DIM)
    ]
    return (
        purchases.lookup(embeddings)
        .groupBy(group_col)
        .agg(array(*means).alias("place"))
    )


def _compute_cluster_weights(products: DataFrame) -> list[list[float]]:
    """Return a weight vector per cluster whose dot product with an account's embedding gives their similarity.

    Averaging stretches the space along its dominant component, so similarity is measured after whitening.
    Components with near-zero variance are dropped.

    Only the second moments and the best sellers' embeddings, both of fixed size, are collected to the driver.
    """
    outer_product = flatten(
        transform("place", lambda a: transform("place", lambda b: a * b))
    )
    moments = np.zeros(EMBEDDING_DIM**2)
    terms = products.select(
        "minus_buyers", posexplode(outer_product).alias("cell", "term")
    )
    weighted_term = -col("minus_buyers").cast("decimal(18,0)") * col("term").cast(
        "decimal(18,0)"
    )
    for cell, total in terms.groupBy("cell").agg(F.sum(weighted_term)).collect():
        moments[cell] = total
    inverse_moments = np.linalg.pinv(
        moments.reshape(EMBEDDING_DIM, EMBEDDING_DIM), rcond=1e-4, hermitian=True
    )
    centroid_rows = sorted(
        products.filter(col("sales_rank") <= NUM_TASTE_CLUSTERS)
        .select("sales_rank", "place")
        .collect()
    )
    centroids = np.array([embedding for _, embedding in centroid_rows], float).reshape(
        -1, EMBEDDING_DIM
    )
    norms = np.sqrt(
        np.abs((centroids @ inverse_moments * centroids).sum(axis=1, keepdims=True))
    )
    return (centroids @ inverse_moments / np.maximum(norms, 1e-12)).tolist()
