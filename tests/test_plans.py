"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.sources.catalog import read_table
from tests.support import get_physical_plan, settings

PARTIAL_GROUP_LIMIT_PATTERN = r"Exchange .*\n.*WindowGroupLimit .*Partial"


def get_job_plan(spark, job_name, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return get_physical_plan(JOBS[job_name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("lines_shipped", "GreaterThanOrEqual(l_shipdate,1997-01-01"),
        ("revenue_by_region", "LessThan(o_orderdate,1998-01-01"),
        ("shortlisted_parts", "In(p_type, [ECONOMY,PROMO,STANDARD])"),
        ("orders_with_returns", "EqualTo(l_returnflag,R)"),
        ("days_with_spare_clicks", "In(event_type, [click,purchase])"),
        ("last_click_attribution", "EqualTo(event_type,purchase)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, awkward, name, pushed):
    pushed_filters = re.findall(
        r"PushedFilters: (.*?), ReadSchema", get_job_plan(spark, name, awkward)
    )
    assert any(pushed in filters for filters in pushed_filters)


@pytest.mark.parametrize(
    "name",
    [
        "event_gaps",
        "running_event_values",
        "distinct_counts",
        "cohort_retention",
        "value_histogram",
    ],
)
def test_large_activity_log_text_columns_are_pruned(spark, awkward, name):
    assert not re.search(
        "ReadSchema: .*(props|page_url)", get_job_plan(spark, name, awkward)
    )


@pytest.mark.parametrize(
    "name",
    [
        "lines_shipped",
        "net_prices",
        "order_price_bands",
        "clean_titles",
        "vector_measures",
        "largest_orders",
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, awkward, name):
    assert "Exchange" not in get_job_plan(spark, name, awkward)


def test_top_k_applies_partial_group_limit_before_shuffle(spark, awkward):
    assert re.search(
        PARTIAL_GROUP_LIMIT_PATTERN,
        get_job_plan(spark, "largest_orders_per_customer", awkward),
    )


def test_deduplication_applies_partial_group_limit_before_shuffle(spark, awkward):
    events_df = deduplicate_by_key(
        read_table(spark, awkward, "activity_log"), "event_id"
    )
    assert re.search(PARTIAL_GROUP_LIMIT_PATTERN, get_physical_plan(events_df))


def test_checkouts_use_broadcast_join_with_small_rates_table(spark, awkward):
    plan = get_job_plan(spark, "daily_revenue_usd", awkward)
    assert "BroadcastHashJoin" in plan and "Window" not in plan


@pytest.mark.parametrize(
    ("name", "table"),
    [
        *(
            (name, "activity_log")
            for name in (
                "event_gaps",
                "running_event_values",
                "clicks_before_purchases",
            )
        ),
        ("last_click_attribution", "activity_log"),
        ("customer_balance_ranks", "customer"),
    ],
)
def test_hot_key_rows_are_materialized_to_avoid_repeated_scans(
    spark, as_if_large, awkward, name, table
):
    plan = get_job_plan(spark, name, awkward)
    assert "hot-keys" in plan and 1 <= plan.count(f"/{table}.parquet") <= 2
