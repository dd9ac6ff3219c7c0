"""Health monitoring for the activity feed, with alerts that are raised once and never retracted."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hour,
    isnull,
    lead,
    lit,
    nullifzero,
    sequence,
    sqrt,
    unix_date,
    when,
    zeroifnull,
)

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.sources.catalog import SCHEMAS, stream_table
from tallyhouse.sources.stored import MergeOnReadTable
from tallyhouse.sources.workspace import resolve_store_folder
from tallyhouse.streaming.running import cached, run_streams

# An hour raises an alert if its error count exceeds the expected count by this many standard deviations.
ALERT_DEVIATIONS = 3

_HOUR = timedelta(hours=1)
_SUM_COLUMNS = ("n_rows", "n_unusable", "n_errors")
_COUNTS_SCHEMA = "hour_start timestamp_ntz, n_rows bigint, n_unusable bigint, n_errors bigint, last_arrival timestamp_ntz"
_PUBLISHED_SCHEMA = """hour_start timestamp_ntz, n_rows bigint, n_unusable bigint, n_errors bigint, usual_share double,
    is_alert boolean"""


def feed_health(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    wait: timedelta = timedelta(hours=1),
    memory: timedelta = timedelta(days=7),
) -> DataFrame:
    """Publish row, invalid-row and error counts and an alert flag for each arrival hour, once, when it is final.

    An hour is final once a row has been received ``wait`` after its end. Hours are closed only after all available
    input is counted, so file order and batch size don't affect the result. If a later run reads a row for a closed
    hour, the full row goes to the ``late_rows`` table and is counted in ``n_late_rows``, leaving the hour unchanged.
    Hours without rows are published with zero counts, so both an outage and the catch-up after it are visible.

    ``usual_share`` is the baseline error rate over the ``memory`` lookback window before the hour. If that window has
    no rows, it is null and no alert is raised.
    """
    folder = resolve_store_folder(spark, store, "feed-health")
    counts = MergeOnReadTable(
        spark, f"{folder}/counts", _aggregate_by_hour, _COUNTS_SCHEMA
    )
    published = MergeOnReadTable(spark, f"{folder}/hours", schema=_PUBLISHED_SCHEMA)
    late_rows = late_rows_table(spark, folder)
    last_closed = published.read().agg(F.max("hour_start")).first()[0]
    is_open = col("received_at") >= timestamp_literal(
        last_closed + _HOUR if last_closed else datetime.min
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if counts.has_batch(batch_id):
            return
        with cached(batch_df):
            if last_closed and not batch_df.filter(~is_open).isEmpty():
                late_rows.merge(batch_df.filter(~is_open), batch_id)
            counts.merge(
                batch_df.filter(is_open).select(_row_count_columns()), batch_id
            )

    run_streams(
        folder,
        hours=stream_table(spark, data_dir, "activity_log").writeStream.foreachBatch(
            update_counts
        ),
    )
    flagged = _flag_anomalies(_fill_missing_hours(counts.read()), memory)
    flagged = flagged.filter(col("hour_start") + lit(_HOUR + wait) <= col("now"))
    newly_closed = flagged.filter(
        col("hour_start") > timestamp_literal(last_closed or datetime.min)
    )
    published.merge(newly_closed.drop("now", "last_arrival"))
    if not late_rows.exists():
        return published.read().withColumn("n_late_rows", lit(0).cast("bigint"))
    late_counts = (
        late_rows.read().groupBy(_arrival_hour()).agg(count("*").alias("n_late_rows"))
    )
    defaults = dict.fromkeys((*_SUM_COLUMNS, "n_late_rows"), 0) | {"is_alert": False}
    return published.read().join(late_counts, "hour_start", "full").fillna(defaults)


def late_rows_table(spark: SparkSession, store: str) -> MergeOnReadTable:
    """Return the table of rows that ``feed_health`` read after their hour, or a later one, had been published."""
    return MergeOnReadTable(spark, f"{store}/late_rows", schema=SCHEMAS["activity_log"])


def _arrival_hour() -> Column:
    received_at = col("received_at")
    return (
        received_at.cast("date").cast("timestamp_ntz") + lit(_HOUR) * hour(received_at)
    ).alias("hour_start")


def _row_count_columns() -> list[Column]:
    return [
        _arrival_hour(),
        lit(1).cast("bigint").alias("n_rows"),
        (isnull("event_time") | isnull("event_type"))
        .cast("bigint")
        .alias("n_unusable"),
        col("event_type").eqNullSafe("error").cast("bigint").alias("n_errors"),
        col("received_at").alias("last_arrival"),
    ]


def _aggregate_by_hour(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    return counts.groupBy("hour_start").agg(
        *sums, F.max("last_arrival").alias("last_arrival")
    )


def _fill_missing_hours(hours: DataFrame) -> DataFrame:
    """Fill gaps between hours with zero counts. With one row per hour, the unpartitioned window stays small."""
    start, step = col("hour_start"), col("step")
    n_missing = (lead(start).over(Window.orderBy(start)) - start).cast(
        "bigint"
    ) / _HOUR.seconds - 1
    return (
        hours.withColumn("n_silent", zeroifnull(n_missing.cast("int")))
        .withColumn("step", explode(sequence(lit(0), "n_silent")))
        .withColumns(
            {name: when(step == 0, col(name)).otherwise(0) for name in _SUM_COLUMNS}
        )
        .withColumn("hour_start", start + lit(_HOUR) * step)
        .select(*hours.columns)
    )


def _flag_anomalies(hours: DataFrame, memory: timedelta) -> DataFrame:
    """Add ``usual_share``, ``is_alert`` and ``now``, the latest arrival time overall.

    With one row per hour, the unpartitioned windows stay small.
    """
    epoch_hour = unix_date(col("hour_start").cast("date")) * 24 + hour("hour_start")
    lookback = Window.orderBy(epoch_hour).rangeBetween(-(memory // _HOUR), -1)
    n_rows = col("n_rows")
    n_baseline = nullifzero(F.sum("n_rows").over(lookback))
    # Smooth with a pseudocount of 0.5 so that an error-free history doesn't make every error trigger an alert.
    error_rate = (F.sum("n_errors").over(lookback) + 0.5) / (n_baseline + 1)
    # The baseline rate is itself an estimate, which increases the variance when the history is short.
    stddev = sqrt(n_rows * error_rate * (1 - error_rate) * (1 + n_rows / n_baseline))
    return hours.withColumns(
        {
            "usual_share": error_rate,
            "is_alert": coalesce(
                col("n_errors") > n_rows * error_rate + ALERT_DEVIATIONS * stddev,
                lit(False),
            ),
            "now": F.max("last_arrival").over(Window.partitionBy()),
        }
    )
