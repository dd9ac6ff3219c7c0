"""Tests that approximate aggregates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from tallyhouse.operators.statistics import heavy_hitters
from tallyhouse.plans.activity.audience import (
    audience_overlap,
    device_reach,
    reach_by_period,
)
from tallyhouse.plans.activity.profiles import busiest_products, estimated_profile
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.stored import MergeOnReadTable
from tests.support import assert_same_rows, write_input_file, collect_rows, run_sql


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward, samples):
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_heavy_hitters(result_df, exact_counts):
    n_total = sum(exact_counts.values())
    estimates = {
        item: (estimate, total) for item, estimate, total in collect_rows(result_df)
    }
    assert {item for item, n in exact_counts.items() if n >= 0.005 * n_total} <= set(
        estimates
    )
    for item, (estimate, total) in estimates.items():
        assert total == n_total and exact_counts[item] >= 0.004 * n_total
        assert abs(estimate - exact_counts[item]) <= 0.001 * n_total


def test_estimated_profile(spark, data_dir):
    exact_sql = """
        SELECT event_type, count(DISTINCT account_id),
               list(event_value ORDER BY event_value) FILTER (isfinite(event_value))
        FROM activity_log GROUP BY event_type"""
    estimates = {
        event_type: metrics
        for event_type, *metrics in collect_rows(estimated_profile(spark, data_dir))
    }
    for event_type, n_accounts, values in collect_rows(run_sql(exact_sql, data_dir)):
        n_values, approx_accounts, *quantiles = estimates.pop(event_type)
        assert n_values == len(values) and approx_accounts == approx_count(n_accounts)
        for probability, quantile in zip((0.5, 0.95, 0.99), quantiles):
            assert bisect_right(values, quantile) >= (probability - 0.005) * n_values
            assert bisect_left(values, quantile) <= (probability + 0.005) * n_values
    assert not estimates


def test_busiest_products(spark, data_dir):
    exact_sql = "SELECT product_id, count(*) FROM activity_log WHERE product_id IS NOT NULL GROUP BY product_id"
    assert_heavy_hitters(
        busiest_products(spark, data_dir),
        dict(collect_rows(run_sql(exact_sql, data_dir))),
    )


@pytest.mark.parametrize("layout", ["first", "last", "spread"])
def test_heavy_hitters_near_threshold_in_high_cardinality_data(spark, layout):
    n = 1_000_000
    position = {
        "first": col("id"),
        "last": n - 1 - col("id"),
        "spread": col("id") * 7_919 % n,
    }[layout]
    item = (
        when(position < 5_000, -1)
        .when(position < 8_999, -2)
        .when(position < 340_000, -3)
        .otherwise(position)
    )
    result_df = heavy_hitters(
        spark.range(n, numPartitions=300).select(item.alias("item")),
        "item",
        0.005,
        0.001,
    )
    assert_heavy_hitters(
        result_df,
        {-1: 5_000, -2: 3_999, -3: 331_001} | dict.fromkeys(range(340_000, n), 1),
    )


def test_device_reach_is_computed_from_compact_stored_sketches(
    spark, data_dir, tmp_path
):
    exact_sql = """
        SELECT grain, date_trunc(grain, event_time)::DATE, count(DISTINCT event_time::DATE), count(DISTINCT device_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM activity_log)
        WHERE device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    result_df = device_reach(spark, data_dir, tmp_path)
    expected = [
        (*period, approx_count(n))
        for *period, n in sorted(collect_rows(run_sql(exact_sql, data_dir)))
    ]
    assert sorted(collect_rows(result_df)) == expected
    sketches_df = StoredTable(spark, tmp_path / "daily_sketches").read()
    assert sorted(result_df.inputFiles()) == sorted(sketches_df.inputFiles())
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 20_000
    assert_same_rows(
        reach_by_period(sketches_df).drop("approx_devices"),
        result_df.drop("approx_devices"),
    )


def test_device_reach_supports_incremental_and_replayed_batches(
    spark, awkward, awkward_rows, tmp_path
):
    events = awkward_rows["activity_log"]
    for batch_id, batch in enumerate([events[0::2], events[1::2], events[:100]]):
        reach_df = device_reach(
            spark,
            write_input_file(tmp_path / str(batch_id), "activity_log", batch),
            tmp_path / "store",
        )
    assert_same_rows(reach_df, device_reach(spark, awkward))


@pytest.mark.parametrize("sample_bits", [10, 16])
def test_weekly_audience_overlap_uses_only_bounded_daily_sketches(
    spark, samples, empty, tmp_path, sample_bits
):
    sql = """SELECT date_trunc('week', event_time)::DATE, list(DISTINCT device_id) FROM activity_log
             WHERE device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1"""
    audiences = {
        week: set(devices)
        for week, devices in collect_rows(run_sql(sql, samples / "sf0.1"))
    }
    audience_overlap(spark, str(samples / "sf0.1"), str(tmp_path), sample_bits)
    rows = collect_rows(audience_overlap(spark, empty, str(tmp_path), sample_bits))
    assert sorted(row[:2] for row in rows) == [
        (a, b) for a in sorted(audiences) for b in sorted(audiences) if a < b
    ]
    for week_a, week_b, *estimates in rows:
        a, b = audiences[week_a], audiences[week_b]
        for estimate, count in zip(estimates, map(len, (a & b, a - b, b - a))):
            std_error = (
                (count * len(a | b) / 2**sample_bits) ** 0.5
                if len(a | b) > 2**sample_bits
                else 0
            )
            assert abs(estimate - count) <= 4 * std_error + 2 * bool(std_error)
    sketches = MergeOnReadTable(spark, f"{tmp_path}/daily_sketches").read().collect()
    assert max(len(row.sketch) for row in sketches) <= 8 * 2**sample_bits + 32
