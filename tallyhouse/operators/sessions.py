"""Sessionization and funnel analysis that can be updated incrementally with late-arriving events."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.times import format_duration
from tallyhouse.operators.skew import lookup_join

START, END = "session_start", "last_event_time"


def build_partial_sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggregations: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events into one partial session per key and tumbling window of length ``gap``, for ``merge_sessions``.

    A key's events within one window always belong to the same session. Even for a hot key, the number of partial
    sessions is bounded by the number of windows.
    """
    return (
        events.groupBy(*keys, F.window(time_col, format_duration(gap)))
        .agg(
            F.min(time_col).alias(START),
            F.max(time_col).alias(END),
            *(agg.alias(name) for name, agg in aggregations.items()),
        )
        .drop("window")
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge partial or existing sessions that are at most ``gap`` apart, summing their remaining columns."""
    metric_cols = [
        column for column in sessions.columns if column not in (*keys, START, END)
    ]
    window = Window.partitionBy(*keys).orderBy(START)
    max_previous_end = F.max(END).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_previous_end.isNull() | (
        col(START) > max_previous_end + lit(gap)
    )
    return (
        sessions.withColumn("_opened", when(is_new_session, col(START)))
        .withColumn(START, F.max("_opened").over(window))
        .groupBy(*keys, START)
        .agg(
            F.max(END).alias(END),
            *(F.sum(column).alias(column) for column in metric_cols),
        )
    )


def funnel(
    events: DataFrame, key: str, time_col: str, step_col: str, steps: Sequence[str]
) -> DataFrame:
    """Return one row per key that completed the first of ``steps``, with a ``<step>_time`` column for each step.

    Each column holds the earliest time of that step strictly after the previous step, or null if there is none.
    """

    def get_step_events(step: str) -> DataFrame:
        return events.filter(col(step_col) == step).select(key, time_col)

    step_times = progress = (
        get_step_events(steps[0])
        .groupBy(key)
        .agg(F.min(time_col).alias(f"{steps[0]}_time"))
    )
    for previous_step, step in pairwise(steps):
        eligible_events = lookup_join(get_step_events(step), step_times, [key]).filter(
            col(time_col) > col(f"{previous_step}_time")
        )
        step_times = eligible_events.groupBy(key).agg(
            F.min(time_col).alias(f"{step}_time")
        )
        progress = progress.join(step_times, key, "left")
    return progress


def funnel_candidates(
    events: DataFrame, key: str, time_col: str, step_col: str, steps: Sequence[str]
) -> DataFrame:
    """Return the distinct events that could still affect the ``funnel`` result when late data arrives.

    A late event can only move a step earlier, so events after their step's current time can safely be dropped.
    """
    progress = funnel(events, key, time_col, step_col, steps)
    step_time = coalesce(
        *(when(col(step_col) == step, col(f"{step}_time")) for step in steps)
    )
    return (
        lookup_join(events, progress, [key], "left")
        .filter(step_time.isNull() | (col(time_col) <= step_time))
        .select(*events.columns)
        .distinct()
    )
