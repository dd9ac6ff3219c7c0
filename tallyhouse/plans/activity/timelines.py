"""Per-account event timelines, ordered by event time and then by event id.

Redelivered events are deduplicated, and events with a null account or time are excluded.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.nulls import drop_null_rows
from tallyhouse.functions.numbers import (
    hundredths,
    fixed_point_to_double,
    to_wide_decimal,
)
from tallyhouse.functions.times import micros_between
from tallyhouse.operators.ordered import Ordered, lead_row, lag_row
from tallyhouse.operators.temporal import asof_join
from tallyhouse.operators.trailing import trailing_window_stats
from tallyhouse.sources.catalog import read_deduplicated

HOUR = timedelta(hours=1)


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the account's previous event id and the microseconds to the previous and next events."""
    timeline = Ordered.of(
        _read_events(spark, data_dir), ["account_id"], ["event_time", "event_id"]
    )
    event_time = col("event_time")
    return timeline.with_measures(
        before=lag_row("event_id", "event_time"), after=lead_row("event_time")
    ).rows.select(
        "event_id",
        "account_id",
        event_time,
        col("before.event_id").alias("previous_event_id"),
        micros_between(col("before.event_time"), event_time).alias(
            "micros_since_previous"
        ),
        micros_between(event_time, col("after.event_time")).alias("micros_until_next"),
    )


def running_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its account's exact running total, and its event count and value over the trailing hour.

    Values are rounded to two decimal places. Missing or corrupt values count as 0.
    """
    events = _read_events(spark, data_dir, "event_value").select(
        "event_id",
        "account_id",
        "event_time",
        to_wide_decimal(hundredths(col("event_value"))).alias("cents"),
    )
    return trailing_window_stats(
        events, ["account_id"], "event_time", "event_id", HOUR, amount="cents"
    ).select(
        "event_id",
        "account_id",
        fixed_point_to_double(col("sum_so_far"), 2).alias("running_value"),
        col("span_rows").alias("hour_events"),
        fixed_point_to_double(col("span_sum"), 2).alias("hour_value"),
    )


def clicks_before_purchases(
    spark: SparkSession, data_dir: str, span: timedelta = HOUR
) -> DataFrame:
    """Return each purchase with the account's click count and first and last click times in the trailing ``span``."""
    event_type = col("event_type")
    events = _read_events(spark, data_dir, "event_type").filter(
        event_type.isin("click", "purchase")
    )
    return trailing_window_stats(
        events,
        ["account_id"],
        "event_time",
        "event_id",
        span,
        asks=event_type == "purchase",
        counts=event_type == "click",
    ).select(
        col("event_id").alias("purchase_id"),
        "account_id",
        col("event_time").alias("purchase_time"),
        col("span_rows").alias("n_clicks"),
        col("span_first").alias("first_click_time"),
        col("span_last").alias("last_click_time"),
    )


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the account's latest click at or before it, with no lookback limit, or nulls if none."""
    event_type = col("event_type")
    purchases = (
        _read_events(spark, data_dir, "event_type")
        .filter(event_type == "purchase")
        .drop("event_type")
    )
    clicks = (
        _read_events(spark, data_dir, "event_type", "product_id")
        .filter(event_type == "click")
        .drop("event_type")
    )
    return asof_join(
        purchases, clicks, ["account_id"], "event_time", "event_id", into="click"
    ).select(
        col("event_id").alias("purchase_id"),
        "account_id",
        col("event_time").alias("purchase_time"),
        col("click.event_id").alias("click_id"),
        col("click.event_time").alias("click_time"),
        col("click.product_id").alias("click_product_id"),
    )


def next_steps(
    spark: SparkSession, data_dir: str, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute transition counts and probabilities between consecutive event types, ignoring events with a null type.

    ``next_type`` is null at the end of a session, when no event follows within ``gap``.
    """
    events = drop_null_rows(_read_events(spark, data_dir, "event_type"), "event_type")
    timeline = Ordered.of(events, ["account_id"], ["event_time", "event_id"])
    session_continues = col("after.event_time") <= col("event_time") + lit(gap)
    return (
        timeline.with_measures(after=lead_row("event_time", "event_type"))
        .rows.groupBy(
            "event_type",
            when(session_continues, col("after.event_type")).alias("next_type"),
        )
        .agg(count("*").alias("n_steps"))
        .withColumn(
            "share",
            col("n_steps") / F.sum("n_steps").over(Window.partitionBy("event_type")),
        )
    )


def _read_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    events = read_deduplicated(
        spark,
        data_dir,
        "activity_log",
        "event_id",
        "account_id",
        "event_time",
        *columns
    )
    return drop_null_rows(events, "account_id", "event_time")
