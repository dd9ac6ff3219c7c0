"""Counts and sums over a trailing time window, at a cost independent of the number of rows in the window.

A sliding window frame is re-aggregated for every row, and a self-join produces every row pair, so both take quadratic
time on a burst of events. Here every result is a running aggregate, or the difference of two.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, when, zeroifnull

from tallyhouse.functions.nulls import drop_null_rows
from tallyhouse.functions.times import (
    EPOCH,
    MICROSECOND,
    micros_between,
    timestamp_literal,
)
from tallyhouse.operators.ordered import (
    Ordered,
    forward_fill,
    backward_fill,
    running_sum,
)
from tallyhouse.operators.skew import HotKeys, find_hot_keys

# Sweep-line event types, in processing order for equal timestamps: window exit, window entry, query.
_LEAVES, _ENTERS, _ASKS = range(3)


def trailing_window_stats(
    df: DataFrame,
    on: Sequence[str],
    time: str,
    row_id: str,
    span: timedelta,
    *,
    asks: Column | None = None,
    counts: Column | None = None,
    amount: str | None = None,
) -> DataFrame:
    """For each row matching ``asks``, aggregate the rows with the same key matching ``counts`` in the trailing ``span``.

    Both predicates default to all rows, and the window includes both ends. Adds ``span_rows``, the timestamps
    ``span_first`` and ``span_last``, ``span_sum`` of the integer or decimal ``amount``, and ``sum_so_far``, the running
    total of ``amount`` over the ``asks`` rows by time and ``row_id``. Rows with a null key or time are dropped.
    """
    flagged = drop_null_rows(df, *on, time).withColumns(
        {
            "_asks": lit(True) if asks is None else asks,
            "_counts": lit(True) if counts is None else counts,
            "_amount": col(amount) if amount else lit(0),
            "_at": micros_between(timestamp_literal(EPOCH), col(time)),
        }
    )
    hot = find_hot_keys(flagged, on, [row_id])
    stats = _aggregate_with_frames(
        flagged.filter(~hot.holds(on)), on, time, row_id, span // MICROSECOND
    )
    if hot:
        hot_stats = _aggregate_with_sweep_line(
            flagged.filter(hot.holds(on)), on, time, row_id, span // MICROSECOND, hot
        )
        stats = stats.unionByName(hot_stats)
    time_bounds = [
        when(col("span_rows") > 0, col(name)).alias(name)
        for name in ("span_first", "span_last")
    ]
    return stats.select(
        *df.columns, "span_rows", *time_bounds, "span_sum", "sum_so_far"
    )


def _aggregate_with_frames(
    df: DataFrame, on: Sequence[str], time: str, row_id: str, span_micros: int
) -> DataFrame:
    """Aggregate keys that fit in one task. Every frame starts unbounded, so Spark evaluates it incrementally."""
    key_window = Window.partitionBy(*on)
    start = Window.unboundedPreceding
    to_current_row = key_window.orderBy("_at", row_id).rowsBetween(
        start, Window.currentRow
    )
    to_current_time = key_window.orderBy("_at").rangeBetween(start, Window.currentRow)
    before_span = key_window.orderBy("_at").rangeBetween(start, -span_micros - 1)
    from_span_start = key_window.orderBy(desc("_at")).rangeBetween(start, span_micros)

    def when_counted(column: Column) -> Column:
        return when(col("_counts"), column)

    def sum_over_span(column: Column) -> Column:
        total = F.sum(when_counted(column))
        return zeroifnull(total.over(to_current_time)) - zeroifnull(
            total.over(before_span)
        )

    return (
        df.withColumn(
            "sum_so_far",
            zeroifnull(F.sum(when(col("_asks"), col("_amount"))).over(to_current_row)),
        )
        .withColumns(
            {
                "span_rows": sum_over_span(lit(1)),
                "span_sum": sum_over_span(col("_amount")),
            }
        )
        .withColumn("span_last", F.max(when_counted(col(time))).over(to_current_time))
        .withColumn("span_first", F.min(when_counted(col(time))).over(from_span_start))
        .filter("_asks")
    )


def _aggregate_with_sweep_line(
    df: DataFrame,
    on: Sequence[str],
    time: str,
    row_id: str,
    span_micros: int,
    hot: HotKeys,
) -> DataFrame:
    """Aggregate hot keys. Counted rows become entry and exit events, so the timeline can be partitioned at any row."""
    event_type = col("_step")
    amount = col("_amount")
    timeline = (
        df.withColumn("_step", explode(lit([_LEAVES, _ENTERS, _ASKS])))
        .filter(when(event_type == _ASKS, col("_asks")).otherwise(col("_counts")))
        .withColumn(
            "_at",
            col("_at") + when(event_type == _LEAVES, span_micros + 1).otherwise(0),
        )
    )
    running_stats = Ordered.of_hot(
        timeline, on, ["_at", "_step", row_id], hot.times(3)
    ).with_measures(
        sum_so_far=running_sum(when(event_type == _ASKS, amount)),
        span_rows=running_sum(
            when(event_type == _ENTERS, 1).when(event_type == _LEAVES, -1)
        ),
        span_sum=running_sum(
            when(event_type == _ENTERS, amount).when(event_type == _LEAVES, -amount)
        ),
        span_last=forward_fill(when(event_type == _ENTERS, col(time))),
        # Rows exit in FIFO order, so the next exit event belongs to the earliest row in the window.
        span_first=backward_fill(when(event_type == _LEAVES, col(time))),
    )
    return running_stats.rows.filter(event_type == _ASKS).drop("_step")
