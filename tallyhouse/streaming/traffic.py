"""Streaming event counts by event time. Redelivered rows are not deduplicated, so they are counted again.

State holds one row per window and event type, so it is bounded by the time range and no watermark is needed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, window

from tallyhouse.functions.times import micros_between
from tallyhouse.sources.catalog import stream_table
from tallyhouse.sources.workspace import resolve_store_folder
from tallyhouse.streaming.running import (
    StreamingAggregate,
    run_streams,
    write_parquet_stream,
)


def hourly_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count rows per event type in one-hour tumbling windows."""
    store_dir = resolve_store_folder(spark, store, "hourly-counts")
    counts_df = (
        _stream_timestamped_events(spark, data_dir)
        .groupBy(window("event_time", "1 hour"), "event_type")
        .agg(count("*").alias("n_rows"))
        .select(_window_bound("start"), "event_type", _window_bound("end"), "n_rows")
    )
    aggregate = StreamingAggregate(
        counts_df, f"{store_dir}/counts", ["window_start", "event_type"]
    )
    run_streams(store_dir, counts=aggregate.writer())
    return aggregate.read()


def sliding_traffic(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count rows and errors in one-hour windows that slide every 15 minutes.

    The stream counts each row once, in a 15-minute tumbling window. Each sliding window then sums four of those.
    """
    store_dir = resolve_store_folder(spark, store, "sliding-traffic")
    quarter_hour_counts_df = (
        _stream_timestamped_events(spark, data_dir)
        .groupBy(window("event_time", "15 minutes"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col("event_type") == "error").alias("n_errors"),
        )
        .select(col("window.start").alias("quarter"), "n_rows", "n_errors")
    )
    aggregate = StreamingAggregate(
        quarter_hour_counts_df, f"{store_dir}/quarters", ["quarter"]
    )
    run_streams(store_dir, quarters=aggregate.writer())
    return (
        aggregate.read()
        .groupBy(window("quarter", "1 hour", "15 minutes"))
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_errors").alias("n_errors"))
        .select(_window_bound("start"), _window_bound("end"), "n_rows", "n_errors")
    )


def late_arrivals(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    grace: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Count on-time and late rows per hourly window. A row is late if received more than ``grace`` after the window ends.

    Late rows are also written in full to the ``late_rows`` directory. Lateness depends only on a row's own
    timestamps. A watermark would make it depend on read order, and would drop the late rows.
    """
    store_dir = resolve_store_folder(spark, store, "late-arrivals")
    events_df = _stream_timestamped_events(spark, data_dir).withColumn(
        "window", window("event_time", "1 hour")
    )
    cutoff_time = col("window.end") + lit(grace)
    is_late = col("received_at") > cutoff_time
    counts_df = events_df.groupBy(_window_bound("start")).agg(
        count_if(~is_late).alias("n_on_time"),
        count_if(is_late).alias("n_late"),
        F.max(when(is_late, micros_between(cutoff_time, col("received_at")))).alias(
            "max_late_micros"
        ),
    )
    aggregate = StreamingAggregate(counts_df, f"{store_dir}/counts", ["window_start"])
    run_streams(
        store_dir,
        counts=aggregate.writer(),
        late_rows=write_parquet_stream(
            events_df.filter(is_late).drop("window"), f"{store_dir}/late_rows"
        ),
    )
    return aggregate.read()


def _window_bound(side: str) -> Column:
    return col(f"window.{side}").alias(f"window_{side}")


def _stream_timestamped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "activity_log").filter(
        col("event_time").isNotNull()
    )
