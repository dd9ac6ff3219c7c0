"""Tests for the unpaid checkouts stream: timers, state and side output across restarts and micro-batches."""

from datetime import datetime, timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import expected_sql
from tallyhouse.sources import catalog
from tallyhouse.streaming.deadlines import (
    MAX_CAPTURES,
    OUTPUT_TABLES,
    read_pending_entries,
    read_emitted_entries,
    unpaid_checkouts,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_input_file,
    collect_rows,
)
from tests.test_streams import simulate_crash_before_commit

NOON = datetime(2024, 3, 15, 12)


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def make_checkout(checkout_id, minutes):
    return {
        "checkout_id": checkout_id,
        "placed_at": minutes_after_noon(minutes),
        "total_cents": 100,
    }


def make_capture(payment_id, checkout_id, minutes, cents):
    keys = {"payment_id": payment_id, "checkout_id": checkout_id}
    return keys | {
        "payment_kind": "capture",
        "paid_at": minutes_after_noon(minutes),
        "amount_cents": cents,
    }


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def run(spark, tmp_path, store):
    def write_inputs_and_run(checkouts, payments):
        write_input_file(tmp_path, "checkouts", checkouts)
        return unpaid_checkouts(
            spark, write_input_file(tmp_path, "payments", payments), store
        )

    return write_inputs_and_run


def test_timers_emit_alerts_and_evict_state_and_late_rows_are_counted(
    spark, tmp_path, run, store
):
    def collect_keys(entries_df):
        return sorted(collect_rows(entries_df.select("checkout_id", "payment_id")))

    unpaid_df = run(
        [make_checkout(1, 0), make_checkout(2, 1), make_checkout(3, 2)],
        [make_capture(10, 1, -1, 60), make_capture(11, 2, 2, 30)],
    )
    assert (
        unpaid_df.count() == 3
        and read_emitted_entries(spark, store, *OUTPUT_TABLES).isEmpty()
    )
    assert collect_keys(read_pending_entries(spark, store)) == [
        (1, 0),
        (1, 10),
        (2, 0),
        (2, 11),
        (3, 0),
    ]

    # Checkouts alone don't advance the watermark, because the payments stream may just be lagging.
    run(
        [make_checkout(4, 20)], [make_capture(12, 1, 8, 40), make_capture(11, 2, 2, 30)]
    )
    assert read_emitted_entries(spark, store, *OUTPUT_TABLES).isEmpty()

    run([make_checkout(4, 20)], [make_capture(13, 4, 21, 100)])
    expected_alerts = [(2, 30), (3, 0)]
    assert_same_rows(
        read_emitted_entries(spark, store, "alerts").select(
            "checkout_id", "captured_cents"
        ),
        expected_alerts,
    )
    assert collect_keys(read_pending_entries(spark, store)) == [(4, 0), (4, 13)]

    simulate_crash_before_commit(tmp_path / "store")
    unpaid_df = run(
        [make_checkout(5, 3)],
        [
            make_capture(11, 2, 2, 30),
            make_capture(14, 2, 9.5, 70),
            make_capture(15, 3, 4, 100),
        ],
    )
    assert_same_rows(
        unpaid_df,
        [
            (2, minutes_after_noon(9), 100, 30, 1, 70),
            (5, minutes_after_noon(11), 100, 0, 0, 0),
        ],
    )
    assert collect_keys(read_emitted_entries(spark, store, "set_aside")) == [
        (2, 11),
        (2, 14),
        (3, 15),
        (5, 0),
    ]
    assert_same_rows(
        read_emitted_entries(spark, store, "alerts").select(
            "checkout_id", "captured_cents"
        ),
        expected_alerts,
    )


def test_hot_checkout_has_bounded_state_and_is_spread_across_tasks(spark, run, store):
    unpaid_df = run(
        [make_checkout(1, 0) | {"total_cents": 5000}],
        [make_capture(n, 1, 1, 1) for n in range(3000)],
    )
    assert_same_rows(unpaid_df, [(1, minutes_after_noon(8), 5000, 3000, 0, 0)])
    assert read_pending_entries(spark, store).count() <= 1 + MAX_CAPTURES
    assert len(read_emitted_entries(spark, store, "set_aside").inputFiles()) > 4


def test_consecutive_checkout_ids_share_state_keys_to_limit_python_calls(
    spark, run, store
):
    ids = range(5000)
    assert (
        run(
            [make_checkout(n, 0) for n in ids],
            [make_capture(n, n, 1, 100) for n in ids[::2]],
        ).count()
        == 2500
    )
    assert read_pending_entries(spark, store).count() == 7500
    assert (
        spark.read.format("statestore").load(f"{store}/progress/entries").count() <= 5
    )


def test_edge_case_rows_sharing_a_state_key_are_evaluated_per_checkout(
    spark, run, store
):
    totals = {-1: 100, 1: None, 2: 0, 3: 100, 4: 100, 5: 100, 2**62 + 1: 2**62 + 1}
    checkouts = [
        make_checkout(n, 0) | {"total_cents": total} for n, total in totals.items()
    ]
    payments = [
        make_capture(10, 3, 1, None),
        make_capture(11, 4, 8, 60),
        make_capture(12, 4, 9, 40),
        make_capture(13, 5, -1, 100),
    ]
    payments += [
        make_capture(14, None, 1, 100),
        make_capture(15, 6, 1, 100),
        make_capture(16, 2**62 + 1, 1, 2**62),
    ]
    run(checkouts * 2, payments * 2)
    unpaid_df = run([make_checkout(7, 60)], [*payments, make_capture(17, 7, 60, 100)])

    expected_alerts = [(-1, 0), (3, 0), (4, 60), (2**62 + 1, 2**62)]
    assert_same_rows(
        read_emitted_entries(spark, store, "alerts").select(
            "checkout_id", "captured_cents"
        ),
        expected_alerts,
    )
    assert_same_rows(
        read_emitted_entries(spark, store, "set_aside").select("payment_id"),
        [(12,), (15,)],
    )
    assert_same_rows(
        read_pending_entries(spark, store).select("checkout_id", "payment_id"),
        [(7, 0), (7, 17)],
    )
    late_captures = {4: (1, 40)}
    assert_same_rows(
        unpaid_df,
        [
            (n, minutes_after_noon(8), totals[n], cents, *late_captures.get(n, (0, 0)))
            for n, cents in expected_alerts
        ],
    )


@pytest.mark.parametrize(
    ("order", "ids_per_state"),
    [((0, 1, 2), 1), ((2, 0, 1), 64)],
    ids=["in order", "shuffled"],
)
def test_result_is_independent_of_batching_and_arrival_order(
    spark, samples, tmp_path, monkeypatch, store, order, ids_per_state
):
    for table_name, time_col in (("checkouts", "placed_at"), ("payments", "paid_at")):
        table = pq.read_table(samples / "sf0.001" / f"{table_name}.parquet").sort_by(
            time_col
        )
        for part in order:
            write_input_file(
                tmp_path,
                table_name,
                table[len(table) * part // 3 : len(table) * (part + 1) // 3],
            )
    monkeypatch.setattr(catalog, "MAX_BYTES_PER_BATCH", 1)
    unpaid_df = unpaid_checkouts(
        spark, str(tmp_path), store, ids_per_state=ids_per_state
    )
    assert_matches_sql(unpaid_df, expected_sql(unpaid_checkouts), tmp_path)
    assert read_pending_entries(spark, store).count() < len(table) / 10
    all_entries_df = (
        read_emitted_entries(spark, store, *OUTPUT_TABLES)
        .drop("captured_cents")
        .union(read_pending_entries(spark, store))
    )
    captures = table.filter(
        (pc.field("payment_kind") == "capture") & pc.field("checkout_id").is_valid()
    )
    assert {
        row.payment_id for row in all_entries_df.collect() if not row.is_checkout
    } == set(captures["payment_id"].to_pylist())
