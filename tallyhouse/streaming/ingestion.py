"""Streaming ingestion into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from tallyhouse.functions.times import to_calendar_date
from tallyhouse.plans.accounts.changes import account_changes, latest_changes
from tallyhouse.sources.catalog import stream_table
from tallyhouse.sources.stored import MergeOnReadTable
from tallyhouse.sources.workspace import resolve_store_folder
from tallyhouse.streaming.running import (
    DeduplicatedEventStore,
    run_streams,
    read_parquet_output,
    write_parquet_stream,
)


def ingest_events(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append incoming rows unchanged to ``events``, or to ``quarantine`` if their event time or type is null.

    Returns the row counts of both tables and the number of distinct stored events, per arrival date.
    """
    folder = resolve_store_folder(spark, store, "ingest")
    events = stream_table(spark, data_dir, "activity_log")
    is_valid = col("event_time").isNotNull() & col("event_type").isNotNull()
    run_streams(
        folder,
        events=write_parquet_stream(events.filter(is_valid), f"{folder}/events"),
        quarantine=write_parquet_stream(
            events.filter(~is_valid), f"{folder}/quarantine"
        ),
    )
    received_date = to_calendar_date("received_at").alias("received_date")
    stored = read_parquet_output(events, f"{folder}/events").select(
        received_date, col("event_id").alias("stored_id")
    )
    quarantined = read_parquet_output(events, f"{folder}/quarantine").select(
        received_date
    )
    return (
        stored.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("received_date")
        .agg(
            count("stored_id").alias("n_stored"),
            count_if(isnull("stored_id")).alias("n_quarantined"),
            count_distinct("stored_id").alias("n_events"),
        )
    )


def deduplicate_events(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append each event to the ``events`` table exactly once, no matter how often or how late it is redelivered."""
    folder = resolve_store_folder(spark, store, "deduplicate")
    columns = ["event_id", "account_id", "event_type", "event_time", "received_at"]
    events = stream_table(spark, data_dir, "activity_log").select(*columns)
    event_store = DeduplicatedEventStore(
        events.withColumn("received_date", to_calendar_date("received_at")),
        f"{folder}/events",
        "received_date",
    )
    run_streams(folder, events=event_store.writer())
    return event_store.table.read().select(*columns)


def upsert_accounts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert each account's latest change into the ``accounts`` table.

    A deleted account is kept as a tombstone, so that an older change arriving out of order can't restore it.
    """
    folder = resolve_store_folder(spark, store, "upsert")
    changes = account_changes(stream_table(spark, data_dir, "account_updates"))
    accounts = MergeOnReadTable(
        spark, f"{folder}/accounts", latest_changes, changes.schema.toDDL()
    )
    run_streams(folder, accounts=changes.writeStream.foreachBatch(accounts.merge))
    return accounts.read()
