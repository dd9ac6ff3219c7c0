"""Tests for streaming jobs under incremental input, restarts and injected failures."""

import os
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs import expected_sql
from tallyhouse.sources import catalog
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming import health, ingestion, journeys, purchases, traffic
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_input_file,
    run_sql,
)

STREAMS = [
    *(traffic.hourly_counts, traffic.sliding_traffic, traffic.late_arrivals),
    *(ingestion.ingest_events, ingestion.deduplicate_events, ingestion.upsert_accounts),
    *(journeys.account_sessions, journeys.purchase_funnel),
    *(purchases.purchases_by_category, purchases.click_conversions),
]
NOON = datetime(2024, 3, 15, 12)


def name_of(job):
    return job.__name__


def write_input_batch(data_dir, rows_by_table, batch_index):
    """Write a third of the streaming rows, not ordered by time. The first batch also writes the catalogue tables."""
    for name in ("activity_log", "account_updates"):
        write_input_file(data_dir, name, rows_by_table[name][batch_index::3])
    for name in ("products", "categories") if batch_index == 0 else ():
        write_input_file(data_dir, name, rows_by_table[name])
    return str(data_dir)


def simulate_crash_before_commit(store_dir):
    """Delete each checkpoint's latest commit to simulate a crash after a batch is written but before it is committed."""
    for commits_dir in Path(store_dir).glob("progress/*/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def make_event(event_id, event_type, offset_minutes):
    timestamp = NOON + timedelta(minutes=offset_minutes)
    ids = {"event_id": event_id, "account_id": 1, "product_id": 1}
    return ids | {
        "event_type": event_type,
        "event_time": timestamp,
        "received_at": timestamp,
    }


def run_after(job, spark, folder, *events):
    """Write the events to a new input file and resume the job from its checkpoint."""
    return job(
        spark, write_input_file(folder, "activity_log", events), folder / "store"
    )


@pytest.mark.parametrize("job", STREAMS, ids=name_of)
def test_restarts_and_batch_replay_are_idempotent(spark, awkward_rows, tmp_path, job):
    data_dir = tmp_path / "data"
    store_dir = tmp_path / "store"
    for batch_index in range(3):
        result_df = job(
            spark, write_input_batch(data_dir, awkward_rows, batch_index), store_dir
        )
        assert_matches_sql(result_df, expected_sql(job), data_dir)
        if batch_index == 1:
            simulate_crash_before_commit(store_dir)


@pytest.mark.parametrize(
    "job", [purchases.purchases_by_category, purchases.click_conversions], ids=name_of
)
def test_failure_between_table_writes_does_not_double_count(
    spark, awkward_rows, tmp_path, monkeypatch, job
):
    data_dir = tmp_path / "data"
    store_dir = tmp_path / "store"
    job(spark, write_input_batch(data_dir, awkward_rows, 0), store_dir)
    original_append = StoredTable.append

    def fail_to_record_seen_events(table, df, batch_id=None):
        if "event_id" in df.columns:
            raise OSError("storage went away")
        original_append(table, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "append", fail_to_record_seen_events)
        job(spark, write_input_batch(data_dir, awkward_rows, 1), store_dir)
    assert_matches_sql(
        job(spark, str(data_dir), store_dir), expected_sql(job), data_dir
    )


def test_backlog_is_processed_in_bounded_batches(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(catalog, "MAX_BYTES_PER_BATCH", 1)
    job = ingestion.deduplicate_events
    assert_matches_sql(job(spark, awkward, tmp_path), expected_sql(job), awkward)
    assert len(list(tmp_path.glob("progress/events/commits/[0-9]*"))) == 3


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    ingestion.deduplicate_events(
        spark,
        write_input_file(tmp_path, "activity_log", [make_event(1, "view", 0)]),
        tmp_path / "store",
    )
    write_input_file(tmp_path, "activity_log", [make_event(2, "view", 0)])
    os.utime(tmp_path / "activity_log.parquet/part-001.parquet", (0, 0))
    assert (
        ingestion.deduplicate_events(spark, str(tmp_path), tmp_path / "store").count()
        == 2
    )


@pytest.mark.parametrize("job", [*STREAMS, health.feed_health], ids=name_of)
def test_stream_without_input_files_returns_no_rows(spark, tmp_path, job):
    for name in ("activity_log", "account_updates", "products", "categories"):
        Path(catalog.table_path(tmp_path, name)).mkdir()
    assert job(spark, str(tmp_path)).collect() == []


def test_side_outputs_preserve_full_rows(spark, awkward, tmp_path):
    ingestion.ingest_events(spark, awkward, tmp_path / "ingest")
    traffic.late_arrivals(spark, awkward, tmp_path / "late")
    predicates_by_output = {
        "ingest/events": "event_time IS NOT NULL AND event_type IS NOT NULL",
        "ingest/quarantine": "event_time IS NULL OR event_type IS NULL",
        "late/late_rows": "received_at > date_trunc('hour', event_time) + INTERVAL 70 MINUTE",
    }
    for output_dir, predicate in predicates_by_output.items():
        expected = run_sql(f"FROM activity_log WHERE {predicate}", awkward)
        assert_same_rows(spark.read.parquet(str(tmp_path / output_dir)), expected)


def test_late_event_merges_two_sessions(spark, tmp_path):
    initial_events = [make_event(1, "view", 0), make_event(2, "purchase", 60)]
    assert (
        run_after(journeys.account_sessions, spark, tmp_path, *initial_events).count()
        == 2
    )
    merged_df = run_after(
        journeys.account_sessions, spark, tmp_path, make_event(3, "view", 30)
    )
    assert_same_rows(merged_df, [(1, NOON, NOON + timedelta(hours=1), 3, 1)])


def test_late_view_moves_funnel_earlier_and_evicts_later_events_from_state(
    spark, tmp_path
):
    steps = [
        "click",
        "purchase",
        "view",
        "click",
        "purchase",
        "view",
        "click",
        "purchase",
    ]
    initial_events = [make_event(n, step, n) for n, step in enumerate(steps)]
    run_after(journeys.purchase_funnel, spark, tmp_path, *initial_events)
    assert StoredTable(spark, tmp_path / "store/progress_events").read().count() == 5
    funnel_df = run_after(
        journeys.purchase_funnel, spark, tmp_path, make_event(9, "view", -1)
    )
    assert_same_rows(
        funnel_df,
        [
            (
                1,
                NOON - timedelta(minutes=1),
                NOON,
                NOON + timedelta(minutes=1),
                "purchase",
            )
        ],
    )
    assert StoredTable(spark, tmp_path / "store/progress_events").read().count() == 3


def test_finalised_hour_is_emitted_once_and_late_rows_go_to_side_output(
    spark, tmp_path
):
    run = partial(run_after, health.feed_health, spark, tmp_path)
    assert_same_rows(run(make_event(1, "view", 0), make_event(2, "view", 119)), [])
    noon_metrics = (NOON, 4, 0, 3, None, False)
    assert_same_rows(
        run(*(make_event(n, "error", 59) for n in (3, 4, 5)), make_event(6, None, 120)),
        [(*noon_metrics, 0)],
    )
    simulate_crash_before_commit(tmp_path / "store")
    other_hours = [(NOON + timedelta(hours=1), 1, 0, 0, 3.5 / 5, False, 0)]
    other_hours += [(NOON + timedelta(hours=2), 1, 1, 0, 3.5 / 6, False, 0)]
    other_hours += [(NOON - timedelta(hours=2), 0, 0, 0, None, False, 1)]
    assert_same_rows(
        run(
            make_event(1, "view", 0),
            make_event(8, "error", -90),
            make_event(7, "view", 240),
        ),
        [(*noon_metrics, 1), *other_hours],
    )
    simulate_crash_before_commit(tmp_path / "store")
    assert_same_rows(run(), [(*noon_metrics, 1), *other_hours])
    late_df = health.late_rows_table(spark, tmp_path / "store").read()
    assert_same_rows(
        late_df.select("event_id", "event_type"), [(1, "view"), (8, "error")]
    )


def test_outage_emits_empty_hours_and_backfill_is_counted_as_late(spark, tmp_path):
    run = partial(run_after, health.feed_health, spark, tmp_path)
    hours = [NOON + timedelta(hours=n) for n in range(3)]
    columns = ["hour_start", "n_rows", "n_late_rows"]
    assert_same_rows(
        run(make_event(1, "view", 0), make_event(2, "view", 240)).select(columns),
        zip(hours, [1, 0, 0], [0, 0, 0]),
    )
    backfilled_df = run(
        make_event(3, "view", 1), make_event(4, "view", 61), make_event(5, "view", 62)
    )
    assert_same_rows(backfilled_df.select(columns), zip(hours, [1, 0, 0], [1, 2, 0]))


@pytest.mark.parametrize("batch_bytes", [1, 2**30], ids=["three batches", "one batch"])
def test_backlog_metrics_and_alerts_are_independent_of_batch_size(
    spark, tmp_path, monkeypatch, batch_bytes
):
    # The baseline error rate of 20% raises no alert. The rate spikes to 50% in the third hour.
    n_errors = [20, 20, 50, 20, 20, 20]
    rows = [
        make_event(n, "error" if n < n_errors[hour] else "view", 60 * hour)
        for hour in range(6)
        for n in range(100)
    ]
    for file_rows in (rows[400:], rows[:400:2], rows[1:400:2]):
        write_input_file(tmp_path, "activity_log", file_rows)
    monkeypatch.setattr(catalog, "MAX_BYTES_PER_BATCH", batch_bytes)
    baseline_rates = [None, 20.5 / 101, 40.5 / 201, 90.5 / 301]
    expected = [
        (NOON + timedelta(hours=n), 100, 0, n_errors[n], baseline_rates[n], n == 2, 0)
        for n in range(4)
    ]
    assert_same_rows(health.feed_health(spark, str(tmp_path)), expected)


def test_conversions_from_multiple_batches_are_compacted_into_one_directory(
    spark, tmp_path, monkeypatch
):
    for n in range(4):
        write_input_file(
            tmp_path,
            "activity_log",
            [
                make_event(2 * n, "click", 120 * n),
                make_event(2 * n + 1, "purchase", 120 * n + 1),
            ],
        )
    monkeypatch.setattr(catalog, "MAX_BYTES_PER_BATCH", 1)
    conversions_df = purchases.click_conversions(spark, str(tmp_path))
    assert (
        conversions_df.count() == 4
        and len({Path(file).parent for file in conversions_df.inputFiles()}) == 1
    )
