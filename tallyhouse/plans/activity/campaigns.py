"""Multi-touch attribution of purchases to traffic sources."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.nulls import drop_null_rows
from tallyhouse.functions.numbers import hundredths, to_wide_decimal
from tallyhouse.functions.times import EPOCH, timestamp_literal
from tallyhouse.functions.urls import get_query_param
from tallyhouse.operators.trailing import trailing_window_stats
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.workspace import Scratch


def campaign_attribution(
    spark: SparkSession, data_dir: str, span: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return purchase value per traffic source using linear attribution, which splits a purchase equally among touches.

    A touch is a view or click whose URL has a ``utm_source``. It is credited for the account's purchases up to ``span``
    later. ``n_converted`` counts the touches with at least one such purchase. Direct purchases, which have no touch,
    are attributed to the null source.

    Two window passes avoid joining touches to purchases: the first counts the touches before each purchase, and the
    second sums the purchase shares after each touch.
    """
    is_touch = col("source").isNotNull()
    window_count = col("span_rows")
    with Scratch(spark, "attribution") as scratch:
        events = scratch.save(_read_touches_and_purchases(spark, data_dir))
        with_touch_counts = trailing_window_stats(
            events, ["account_id"], "event_time", "event_id", span, counts=is_touch
        )
        share = (
            to_wide_decimal(col("cents")) / greatest(window_count, lit(1)) / 100
        ).cast("decimal(24,12)")
        with_shares = scratch.keep(
            with_touch_counts.select(
                *events.columns,
                share.alias("share"),
                (window_count == 0).alias("is_direct")
            )
        )
    # Reverse the time axis so that a trailing window covers the purchases after each touch.
    time_reversed = with_shares.withColumn(
        "event_time",
        timestamp_literal(EPOCH) - (col("event_time") - timestamp_literal(EPOCH)),
    )
    attributed = trailing_window_stats(
        time_reversed,
        ["account_id"],
        "event_time",
        "event_id",
        span,
        counts=~is_touch,
        amount="share",
    )
    return (
        attributed.filter(is_touch | col("is_direct"))
        .groupBy("source")
        .agg(
            count("source").alias("n_touches"),
            count_if(is_touch & (window_count > 0)).alias("n_converted"),
            F.sum(when(is_touch, col("span_sum")).otherwise(col("share")))
            .cast("double")
            .alias("credited_value"),
        )
    )


def _read_touches_and_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated touches, with ``source``, and purchases, with ``cents`` (0 for a missing or corrupt value)."""
    event_type = col("event_type")
    source = when(
        event_type.isin("view", "click"), get_query_param(col("page_url"), "utm_source")
    )
    cents = when(event_type == "purchase", zeroifnull(hundredths(col("event_value"))))
    return (
        drop_null_rows(
            read_table(spark, data_dir, "activity_log"), "account_id", "event_time"
        )
        .filter((event_type == "purchase") | col("page_url").contains("utm_source="))
        .select(
            "event_id",
            "account_id",
            "event_time",
            source.alias("source"),
            cents.alias("cents"),
        )
        .filter(isnotnull("source") | isnotnull("cents"))
        .distinct()
    )
