"""Tests for the clustered activity log, using Parquet row group statistics to verify data skipping."""

import pyarrow.parquet as pq

from tallyhouse.plans.activity.storage import LOOKUPS, cluster_events
from tallyhouse.sources.clustered import ClusteredTable
from tallyhouse.sources.stored import StoredTable
from tests.support import assert_same_rows, run_sql


def read_stored_events(spark, store):
    return ClusteredTable(
        spark, f"{store}/events", ["event_time", "event_value"]
    ).rows.read()


def can_skip(row_group, range_filters):
    column_stats = {
        column.path_in_schema: column.statistics
        for column in map(row_group.column, range(row_group.num_columns))
    }
    ranges = [(column_stats[name], *bounds) for name, bounds in range_filters.items()]
    return any(
        not s.num_values or (s.has_min_max and (s.max < start or s.min >= end))
        for s, start, end in ranges
    )


def test_lookups_skip_most_non_matching_rows(spark, samples, tmp_path, plans):
    matches_df = cluster_events(spark, str(samples / "sf0.1"), str(tmp_path))
    match_counts = dict(matches_df.groupBy("lookup_name").count().collect())
    file_metadata = [
        pq.read_metadata(file.removeprefix("file://"))
        for file in read_stored_events(spark, tmp_path).inputFiles()
    ]
    row_groups = [
        metadata.row_group(i)
        for metadata in file_metadata
        for i in range(metadata.num_row_groups)
    ]
    for report in StoredTable(spark, f"{tmp_path}/skipping").read().collect():
        n_skipped = sum(
            row_group.num_rows
            for row_group in row_groups
            if can_skip(row_group, LOOKUPS[report.lookup_name])
        )
        assert report.n_rows == sum(row_group.num_rows for row_group in row_groups)
        assert (
            report.n_rows_skipped
            >= n_skipped
            > 0.65 * (report.n_rows - match_counts.pop(report.lookup_name))
        )
    assert not match_counts and [
        plan.count("Exchange") for plan in plans if "page_url" in plan
    ] == [1]


def test_edge_case_events_are_deduplicated_and_intact_after_rerun(
    spark, as_if_large, awkward, tmp_path
):
    for _ in range(2):
        cluster_events(spark, awkward, str(tmp_path))
    assert_same_rows(
        read_stored_events(spark, tmp_path),
        run_sql("SELECT DISTINCT * FROM activity_log", awkward),
    )
