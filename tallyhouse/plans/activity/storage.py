"""Stored tables built from the activity log, either partitioned by day or clustered by time and value."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from tallyhouse.functions.times import to_calendar_date, timestamp_literal
from tallyhouse.operators.increments import filter_new_rows
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.clustered import ClusteredTable
from tallyhouse.sources.stored import StoredTable, collect_distinct_days
from tallyhouse.sources.workspace import resolve_store_folder

# Predefined range queries on the clustered log. Ranges are half-open: [start, end).
LOOKUPS = {
    "by_time": {"event_time": (datetime(2024, 4, 6, 18), datetime(2024, 4, 8, 6))},
    "by_value": {"event_value": (100.0, 500.0)},
    "by_both": {
        "event_time": (datetime(2024, 3, 18), datetime(2024, 4, 1)),
        "event_value": (10.0, 50.0),
    },
}


def archive_events(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    day: date = date(2024, 3, 15),
) -> DataFrame:
    """Archive deduplicated events with all columns, partitioned by event date, and read back only partition ``day``.

    Events with a null time get their own partition. Only events missing from the archive are appended, so the log can
    be batched or replayed, and events later dropped from the log remain archived.
    """
    archive = StoredTable(
        spark,
        f"{resolve_store_folder(spark, store, 'archive')}/events",
        day_column="event_date",
    )
    events = read_table(spark, data_dir, "activity_log").withColumn(
        "event_date", to_calendar_date("event_time")
    )
    archive.append(filter_new_rows(events, archive, "event_id", "event_date"))
    return archive.read(days=[day.isoformat()]).select(
        "event_id",
        "event_date",
        "account_id",
        "event_type",
        "event_time",
        "received_at",
        "page_url",
    )


def cluster_events(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Cluster the log by time and value to enable data skipping on either or both, then run ``LOOKUPS`` against it.

    Events are deduplicated and stored with all columns, including events with a null or non-finite value. The result
    has one row per lookup and matching event. The ``skipping`` table records how many files and rows each lookup skips.
    """
    folder = resolve_store_folder(spark, store, "clustered-events")
    events = ClusteredTable(spark, f"{folder}/events", ["event_time", "event_value"])
    events.replace(read_table(spark, data_dir, "activity_log"), "event_id")
    StoredTable(spark, f"{folder}/skipping").replace(events.skipping(LOOKUPS))
    columns = ("event_id", "account_id", "event_type", "event_time", "event_value")
    results = (
        events.lookup(ranges).select(lit(name).alias("lookup_name"), *columns)
        for name, ranges in LOOKUPS.items()
    )
    return reduce(DataFrame.union, results)


def daily_activity(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    delivery_start: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Incrementally update the stored event and account counts per day and event type with the latest batch.

    The batch is all events received at or after ``delivery_start``. ``n_added`` counts the events from the last batch
    that affected the day. If the summary doesn't exist yet, it is first backfilled from all earlier events.
    """
    summary = StoredTable(
        spark,
        f"{resolve_store_folder(spark, store, 'daily-activity')}/summary",
        day_column="event_date",
    )
    events = read_table(spark, data_dir, "activity_log")
    if not summary.exists():
        summary.replace(
            summarize_days(
                events.filter(col("received_at") < timestamp_literal(delivery_start)),
                delivery_start,
            )
        )
    refresh_days(summary, events, delivery_start)
    return summary.read()


def refresh_days(
    summary: StoredTable, events: DataFrame, delivery_start: datetime
) -> None:
    """Recompute and overwrite only the date partitions that have newly delivered events.

    Distinct account counts are not additive, so each affected partition is rebuilt in full. This also makes the
    refresh idempotent.
    """
    event_time = col("event_time")
    new_events = events.filter(
        (col("received_at") >= timestamp_literal(delivery_start))
        & event_time.isNotNull()
    )
    affected_days = collect_distinct_days(
        new_events.select(to_calendar_date(event_time).alias("event_date")),
        "event_date",
    )
    if affected_days:
        day_literals = [lit(day).cast("date") for day in affected_days]
        # A plain lower bound is pushed down to the scan, where it skips the files of older days.
        lower_bound = array_min(array(*day_literals)).cast("timestamp_ntz")
        affected_events = events.filter(
            (event_time >= lower_bound)
            & to_calendar_date(event_time).isin(day_literals)
        )
        summary.replace_days(summarize_days(affected_events, delivery_start))


def summarize_days(events: DataFrame, delivery_start: datetime) -> DataFrame:
    """Count distinct events, accounts and events received at or after ``delivery_start``, per day and event type."""
    is_added = col("received_at") >= timestamp_literal(delivery_start)
    return (
        events.filter(col("event_time").isNotNull())
        .withColumns(
            {"event_date": to_calendar_date("event_time"), "is_added": is_added}
        )
        .select("event_id", "account_id", "event_type", "event_date", "is_added")
        .distinct()
        .groupBy("event_date", "event_type")
        .agg(
            count("*").alias("n_events"),
            count_distinct("account_id").alias("n_accounts"),
            count_if("is_added").alias("n_added"),
        )
    )
