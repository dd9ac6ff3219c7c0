"""Streaming joins of purchases to the product catalogue and to preceding clicks. Events are deduplicated first."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, zeroifnull

from tallyhouse.functions.nulls import drop_null_rows
from tallyhouse.functions.times import to_calendar_date, micros_between
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.temporal import interval_join
from tallyhouse.sources.catalog import read_table, stream_table
from tallyhouse.sources.stored import MergeOnReadTable, collect_distinct_days
from tallyhouse.sources.workspace import resolve_store_folder
from tallyhouse.streaming.running import DeduplicatedEventStore, run_streams

CATEGORY_SALES_SCHEMA = (
    "event_date date, category_id bigint, n_purchases bigint, list_cents bigint"
)
CONVERSIONS_SCHEMA = "click_id bigint, purchase_id bigint, account_id bigint, product_id bigint, lag_micros bigint"


def purchases_by_category(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the purchase count and total list price per day and product category.

    Purchases are priced using the catalogue at processing time. Purchases of unknown products have a null category.
    """
    folder = resolve_store_folder(spark, store, "category-purchases")
    purchases = (
        stream_table(spark, data_dir, "activity_log")
        .filter((col("event_type") == "purchase") & col("event_time").isNotNull())
        .select(
            "event_id", "product_id", to_calendar_date("event_time").alias("event_date")
        )
    )
    totals = MergeOnReadTable(
        spark, f"{folder}/totals", _aggregate_sales, CATEGORY_SALES_SCHEMA
    )

    def update_totals(new_purchases: DataFrame, batch_id: int) -> None:
        products = read_table(spark, data_dir, "products").select(
            "product_id", "category_id", "price_cents"
        )
        # Pre-aggregate to one row per product and day, so that best sellers don't skew the join.
        daily_sales = new_purchases.groupBy("event_date", "product_id").agg(
            count("*").alias("n_purchases")
        )
        list_cents = (col("n_purchases") * zeroifnull("price_cents")).alias(
            "list_cents"
        )
        priced = daily_sales.join(products, "product_id", "left")
        totals.merge(
            priced.select("event_date", "category_id", "n_purchases", list_cents),
            batch_id,
        )

    run_streams(
        folder,
        purchases=DeduplicatedEventStore(
            purchases, f"{folder}/seen", "event_date"
        ).writer(update_totals),
    )
    categories = read_table(spark, data_dir, "categories").select(
        "category_id", "category_name"
    )
    return lookup_join(totals.read(), categories, ["category_id"], "left").select(
        "event_date", "category_id", "category_name", "n_purchases", "list_cents"
    )


def click_conversions(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    span: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Join each click to every purchase of the same product by the same account within ``span`` after it.

    Spark's stream-stream join must either drop late rows or keep unbounded state. Instead, both sides are stored in
    a table partitioned by day, and each batch is joined only with the partitions within ``span`` of its events.
    """
    folder = resolve_store_folder(spark, store, "conversions")
    events = (
        drop_null_rows(
            stream_table(spark, data_dir, "activity_log"),
            "account_id",
            "product_id",
            "event_time",
        )
        .filter(col("event_type").isin("click", "purchase"))
        .select("event_id", "account_id", "product_id", "event_type", "event_time")
        .withColumn("event_date", to_calendar_date("event_time"))
    )
    event_store = DeduplicatedEventStore(events, f"{folder}/seen", "event_date")
    conversions = MergeOnReadTable(spark, f"{folder}/pairs", schema=CONVERSIONS_SCHEMA)

    def update_conversions(new_events: DataFrame, batch_id: int) -> None:
        if not event_store.table.exists():
            conversions.merge(
                _join_clicks_to_purchases(new_events, new_events, span), batch_id
            )
            return
        time = col("event_time")
        days_in_span = explode(
            sequence(
                to_calendar_date(time - lit(span)), to_calendar_date(time + lit(span))
            )
        )
        stored_events = event_store.table.read(
            collect_distinct_days(new_events.select(days_in_span.alias("day")), "day")
        )
        new_click_pairs = _join_clicks_to_purchases(
            new_events, stored_events.unionByName(new_events), span
        )
        conversions.merge(
            new_click_pairs.union(
                _join_clicks_to_purchases(stored_events, new_events, span)
            ),
            batch_id,
        )

    run_streams(folder, conversions=event_store.writer(update_conversions))
    return conversions.read()


def _aggregate_sales(sales: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_purchases", "list_cents")]
    return sales.groupBy("event_date", "category_id").agg(*sums)


def _join_clicks_to_purchases(
    click_source: DataFrame, purchase_source: DataFrame, span: timedelta
) -> DataFrame:
    """Interval-join the clicks in ``click_source`` to the purchases in ``purchase_source``."""
    join_keys = ["account_id", "product_id"]

    def select_events(events: DataFrame, event_type: str) -> DataFrame:
        columns = [
            col("event_id").alias(f"{event_type}_id"),
            col("event_time").alias(f"{event_type}_time"),
        ]
        return events.filter(col("event_type") == event_type).select(
            *join_keys, *columns
        )

    clicks = select_events(click_source, "click")
    purchases = select_events(purchase_source, "purchase")
    joined = interval_join(
        clicks, purchases, join_keys, "click_time", "purchase_time", span
    )
    lag = micros_between(col("click_time"), col("purchase_time"))
    return joined.select("click_id", "purchase_id", *join_keys, lag.alias("lag_micros"))
