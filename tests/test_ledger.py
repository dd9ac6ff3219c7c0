"""Tests for allocating payments to checkout lines from bucketed tables, and for FIFO matching of returns to sales."""

import random
from collections import defaultdict, deque
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.sales.ledger import (
    FEEDS,
    allocate_payments,
    build_ledger_lines,
    match_returns,
)
from tallyhouse.sources.bucketed import BucketedTable
from tests.support import (
    assert_same_rows,
    write_input_file,
    get_physical_plan,
    collect_rows,
)


def make_checkout_line(checkout_id, line_no, quantity, unit_cents=1, product_id=7):
    keys = {"checkout_id": checkout_id, "line_no": line_no}
    return keys | {
        "product_id": product_id,
        "quantity": quantity,
        "unit_cents": unit_cents,
    }


def test_allocations_are_exact_and_new_session_joins_bucketed_tables_without_shuffle(
    spark, tmp_path
):
    write_input_file(tmp_path, "checkouts", [{"checkout_id": n} for n in (1, 2, 3)])
    lines = [
        make_checkout_line(1, 1, 1),
        make_checkout_line(1, 2, 1),
        make_checkout_line(1, 2, 1),
        make_checkout_line(1, 3, 1),
        make_checkout_line(1, 4, -1),
    ]
    lines += [make_checkout_line(2, 1, 0), make_checkout_line(2, 2, None)]
    write_input_file(tmp_path, "checkout_lines", [*lines, make_checkout_line(9, 1, 1)])
    payments = [
        (1, "capture", 100),
        (1, "refund", -1),
        (2, "capture", 5),
        (3, "capture", 9),
        (3, "decline", 4),
    ]
    columns = ("payment_id", "checkout_id", "payment_kind", "amount_cents")
    write_input_file(
        tmp_path,
        "payments",
        [dict(zip(columns, (n, *payment))) for n, payment in enumerate(payments)] * 2,
    )
    ledger_df = allocate_payments(spark, str(tmp_path), str(tmp_path / "store"))
    expected = [
        (1, 1, 34, 0),
        (1, 2, 33, 0),
        (1, 3, 33, -1),
        (1, 4, 0, 0),
        (2, 1, 3, 0),
        (2, 2, 2, 0),
        (3, None, 9, 0),
    ]
    assert_same_rows(ledger_df.drop("product_id", "currency"), expected)

    new_session = spark.newSession()
    rebuilt_df = build_ledger_lines(
        *(
            BucketedTable(new_session, f"{tmp_path}/store/{name}").read()
            for name in FEEDS
        )
    )
    assert (
        "Exchange" not in get_physical_plan(rebuilt_df)
        and get_physical_plan(rebuilt_df).count("SortMergeJoin") == 2
    )
    assert_same_rows(rebuilt_df, collect_rows(ledger_df))
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_hot_checkout_key_is_stored_separately_from_buckets(
    spark, as_if_large, awkward, tmp_path
):
    allocate_payments(spark, awkward, str(tmp_path))
    lines = BucketedTable(spark, f"{tmp_path}/checkout_lines").read()
    assert (
        lines.even.filter("checkout_id = 1").isEmpty()
        and lines.crowded.filter("checkout_id = 1").count() > 200
    )


def reference_fifo_matches(data_dir):
    checkouts = {
        row["checkout_id"]: row
        for row in pq.read_table(f"{data_dir}/checkouts.parquet").to_pylist()
    }
    raw_lines = pq.read_table(f"{data_dir}/checkout_lines.parquet").to_pylist()
    lines = {(row["checkout_id"], row["line_no"]): row for row in raw_lines}
    default_checkout = {"account_id": None, "placed_at": datetime.min}
    queues = defaultdict(deque)
    matches = []
    for line_key in sorted(
        lines,
        key=lambda key: (checkouts.get(key[0], default_checkout)["placed_at"], key),
    ):
        queue_key = (
            checkouts.get(line_key[0], default_checkout)["account_id"],
            lines[line_key]["product_id"],
        )
        units = lines[line_key]["quantity"] or 0
        queue = deque() if None in queue_key else queues[queue_key]
        if units > 0:
            queue.append((line_key, units))
        while units < 0:
            sale_key, available_units = (
                queue.popleft() if queue else ((None, None), -units)
            )
            matches.append(
                (
                    *line_key,
                    *sale_key,
                    *queue_key,
                    matched_units := min(available_units, -units),
                )
            )
            units += matched_units
            if available_units > matched_units:
                queue.appendleft((sale_key, available_units - matched_units))
    return matches


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_match_returns_agrees_with_fifo_reference(spark, samples, awkward, tables):
    data_dir = awkward if tables == "awkward" else str(samples / "sf0.1")
    assert_same_rows(match_returns(spark, data_dir), reference_fifo_matches(data_dir))


def test_match_returns_with_hot_account_product_key(spark, as_if_large, tmp_path):
    rng = random.Random(0)
    days = [datetime(2024, 3, rng.randint(1, 9)) for _ in range(99)]
    checkouts = [
        {"checkout_id": n, "account_id": n % 9 // 8, "placed_at": day}
        for n, day in enumerate(days)
    ]
    write_input_file(tmp_path, "checkouts", checkouts)
    write_input_file(
        tmp_path,
        "checkout_lines",
        [make_checkout_line(n % 100, n, rng.randint(-9, 8)) for n in range(600)],
    )
    expected = reference_fifo_matches(tmp_path)
    assert 10 < sum(row[2] is None for row in expected) < len(expected) / 2
    assert_same_rows(match_returns(spark, str(tmp_path)), expected)
