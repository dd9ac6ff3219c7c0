"""Streaming sessionization and purchase funnels per account.

A row that arrives days late can still merge two sessions or move a funnel step earlier. To handle that, Spark's
keyed state would have to hold a high-volume account's history in a single task. Instead, the state is kept as rows
of a stored table, which can be aggregated and appended to in parallel.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, when

from tallyhouse.functions.nulls import drop_null_rows
from tallyhouse.operators.sessions import (
    funnel,
    funnel_candidates,
    merge_sessions,
    build_partial_sessions,
)
from tallyhouse.sources.catalog import stream_table
from tallyhouse.sources.stored import MergeOnReadTable
from tallyhouse.sources.workspace import resolve_store_folder
from tallyhouse.streaming.running import cached, run_streams

SESSIONS_SCHEMA = """
    account_id bigint, session_start timestamp_ntz, last_event_time timestamp_ntz, n_rows bigint, n_purchases bigint"""
FUNNEL_STEPS = ("view", "click", "purchase")


def account_sessions(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return each account's sessions, including open ones. A session ends after more than ``gap`` of inactivity."""
    folder = resolve_store_folder(spark, store, "sessions")
    sessions = MergeOnReadTable(
        spark,
        f"{folder}/sessions",
        lambda df: merge_sessions(df, ["account_id"], gap),
        SESSIONS_SCHEMA,
    )
    counts = {
        "n_rows": count("*"),
        "n_purchases": count_if(col("event_type") == "purchase"),
    }

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        sessions.merge(
            build_partial_sessions(batch_df, ["account_id"], "event_time", gap, counts),
            batch_id,
        )

    run_streams(
        folder,
        sessions=_stream_account_events(spark, data_dir).writeStream.foreachBatch(
            update_sessions
        ),
    )
    return sessions.read()


def purchase_funnel(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """For each account with a view, return its first view, first click after that, and first purchase after the click.

    Only events that could still become one of those steps are retained between batches.
    """
    folder = resolve_store_folder(spark, store, "funnel")
    step_events = _stream_account_events(spark, data_dir).filter(
        col("event_type").isin(*FUNNEL_STEPS)
    )
    funnel_args = ("account_id", "event_time", "event_type", FUNNEL_STEPS)
    candidates = MergeOnReadTable(
        spark,
        f"{folder}/progress_events",
        lambda df: funnel_candidates(df, *funnel_args),
        step_events.schema.toDDL(),
    )

    def update_candidates(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as events:
            candidates.merge(events, batch_id)

    run_streams(folder, funnel=step_events.writeStream.foreachBatch(update_candidates))
    stage = coalesce(
        *(when(isnotnull(f"{step}_time"), step) for step in reversed(FUNNEL_STEPS))
    )
    return funnel(candidates.read(), *funnel_args).withColumn("stage", stage)


def _stream_account_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = stream_table(spark, data_dir, "activity_log").select(
        "account_id", "event_time", "event_type"
    )
    return drop_null_rows(events, "account_id", "event_time")
