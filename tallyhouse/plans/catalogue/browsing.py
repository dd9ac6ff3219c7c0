"""Graph analysis of visitors' product-to-product transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.nulls import drop_null_rows
from tallyhouse.operators.centrality import page_rank
from tallyhouse.operators.communities import detect_communities
from tallyhouse.operators.ordered import Ordered, lead_row
from tallyhouse.sources.catalog import read_deduplicated
from tallyhouse.sources.workspace import Scratch, materialize


def product_centrality(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = timedelta(minutes=30),
    damping: float = 0.85,
) -> DataFrame:
    """Compute each product's PageRank in the graph of browsing transitions.

    A transition is two consecutive events from one device, for different products, at most ``gap`` apart. Events are
    deduplicated, and those without a device, product or timestamp are dropped. Every product in the remaining events
    gets a row with its incoming and outgoing transition counts, even if it is not in the catalogue. Scores sum to 1,
    and each is accurate to within 0.05%.
    """
    transitions = materialize(
        count_transitions(_read_product_events(spark, data_dir), gap), "product-steps"
    )
    edges = drop_null_rows(transitions, "next_id")
    zero, n_steps = lit(0), col("n_steps")
    outgoing = transitions.select(
        "product_id",
        zero.alias("n_in"),
        when(isnotnull("next_id"), n_steps).otherwise(zero),
    )
    weighted_degrees = (
        outgoing.union(edges.select("next_id", n_steps, zero))
        .toDF("product_id", "n_in", "n_out")
        .groupBy("product_id")
        .agg(F.sum("n_in").alias("n_moves_in"), F.sum("n_out").alias("n_moves_out"))
    )
    scores = page_rank(transitions.select("product_id").distinct(), edges, damping)
    return weighted_degrees.join(
        scores.withColumnRenamed("node", "product_id"), "product_id"
    )


def product_communities(
    spark: SparkSession, data_dir: str, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Detect communities of products browsed together, even when best sellers connect most of the graph.

    Uses the transitions from ``product_centrality`` as undirected edges. Communities are chosen to contain more
    transitions than expected from product popularity alone. Each is connected and identified by its lowest product ID;
    a product with no transitions forms a singleton community.
    """
    with Scratch(spark, "product-communities") as scratch:
        transitions = scratch.save(
            count_transitions(_read_product_events(spark, data_dir), gap)
        )
        communities = detect_communities(
            drop_null_rows(transitions, "next_id"), scratch
        ).toDF("product_id", "community_id")
        edge_weight = when(isnull("next_id"), 0).otherwise(col("n_steps"))
        endpoint = explode(array_compact(array("product_id", "next_id")))
        endpoints = transitions.select(
            endpoint.alias("product_id"), edge_weight.alias("n")
        )
        products = (
            endpoints.groupBy("product_id")
            .agg(F.sum("n").alias("n_moves"))
            .join(communities, "product_id", "left")
        )
        return scratch.keep(
            products.withColumn("community_id", coalesce("community_id", "product_id"))
        )


def count_transitions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Count transitions from ``product_id`` to ``next_id``, which is null for events with no outgoing transition."""
    ordered_events = Ordered.of(events, ["device_id"], ["event_time", "event_id"])
    is_within_gap = col("after.event_time") <= col("event_time") + lit(gap)
    next_id = when(
        is_within_gap & (col("after.product_id") != col("product_id")),
        col("after.product_id"),
    )
    return (
        ordered_events.with_measures(after=lead_row("event_time", "product_id"))
        .rows.groupBy("product_id", next_id.alias("next_id"))
        .agg(count("*").alias("n_steps"))
    )


def _read_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_deduplicated(
        spark,
        data_dir,
        "activity_log",
        "event_id",
        "device_id",
        "event_time",
        "product_id",
    )
    return drop_null_rows(events, "device_id", "event_time", "product_id")
