"""Tests that run every job and compare its output with its reference SQL, where it has one."""

import re

import pytest

from tallyhouse.jobs import JOBS, expected_sql
from tests.support import assert_matches_sql, collect_rows, settings

JOBS_WITH_SQL = [name for name, job in JOBS.items() if expected_sql(job)]

# These jobs have dedicated tests against a brute-force implementation, an error bound or held-out data.
JOBS_WITHOUT_SQL = {
    *(
        "event_properties",
        "page_parameters",
        "normalized_texts",
        "campaign_attribution",
    ),
    *(
        "search_catalogue",
        "suggest_spellings",
        "product_centrality",
        "product_communities",
    ),
    *("match_returns", "archive_traces", "similar_vectors", "label_axes"),
    *("estimated_profile", "busiest_products", "device_reach", "audience_overlap"),
    *("dispute_risk", "buyer_segments", "product_recommendations", "demand_forecast"),
}
PYTHON_UDF_JOBS = {
    "normalized_texts",
    "duplicate_accounts",
    "search_catalogue",
    "suggest_spellings",
    "archive_traces",
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sample_tables(spark, samples, name):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(JOBS[name](spark, data_dir), expected_sql(JOBS[name]), data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_edge_case_tables_with_hot_keys_in_non_utc_time_zone(
    spark, as_if_large, plans, awkward, name
):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result_df = JOBS[name](spark, awkward)
        if name in JOBS_WITH_SQL:
            assert_matches_sql(result_df, expected_sql(JOBS[name]), awkward)
        else:
            assert collect_rows(result_df)
    # No plan may use a cross join or nested loop join. Only jobs that normalize Unicode or chunk data use Python UDFs.
    assert plans and not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )
    assert ("ArrowEvalPython" in "".join(plans)) == (name in PYTHON_UDF_JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(spark, empty, name):
    result_df = JOBS[name](spark, empty)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result_df, expected_sql(JOBS[name]), empty)
    else:
        assert result_df.collect() == []
