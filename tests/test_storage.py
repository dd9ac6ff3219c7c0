"""Tests for stored tables and the batch jobs that maintain them."""

import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from tallyhouse.jobs import expected_sql
from tallyhouse.plans.accounts.changes import merge_account_updates
from tallyhouse.plans.activity.storage import archive_events, daily_activity
from tallyhouse.plans.partners.order_files import (
    audit_partner_files,
    load_partner_orders,
    quarantine_table,
)
from tallyhouse.plans.sales.quality import check_order_feeds
from tallyhouse.sources.exchange import FORMAT_OPTIONS, read_export, write_export
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.stored import MergeOnReadTable, StoredTable
from tallyhouse.sources.versions import KEEP_VERSIONS_SETTING, VersionLog
from tallyhouse.sources.workspace import (
    LOCAL_FOLDER_VARIABLE,
    Scratch,
    get_shared_folder,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_input_file,
    collect_rows,
    run_sql,
    settings,
)


def days(spark, *rows):
    return spark.createDataFrame(list(rows), "day string, n int").withColumn(
        "day", col("day").cast("date")
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(100, numPartitions=4).filter(
                assert_true(col("id") < 90, "broken").isNull()
            )
        )
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert_same_rows(table.read(), [(10,), (11,)])
    (unused_folder,) = VersionLog(spark, tmp_path).unused_folders()
    assert all(unused_folder in file for file in snapshot_df.inputFiles())


def test_commit_does_not_overwrite_existing_commit(spark, tmp_path):
    fs = HadoopFileSystem(spark, tmp_path)
    fs.publish_text("commit", "first")
    with pytest.raises(FileExistsError):
        fs.publish_text("commit", "second")
    assert fs.read_text("commit") == "first"


def test_reading_unwritten_table_requires_declared_schema(spark, tmp_path):
    assert StoredTable(spark, tmp_path, "a int").read().dtypes == [("a", "int")]
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_replace_days_leaves_other_partitions_untouched(spark, tmp_path):
    table = StoredTable(spark, tmp_path, day_column="day")
    table.replace(days(spark, ("2024-03-01", 1), ("2024-03-02", 2), (None, 3)))
    untouched_files = table.read(["2024-03-01", None]).inputFiles()
    table.replace_days(days(spark, ("2024-03-02", 4), ("2024-03-03", 5)))
    assert_same_rows(table.read().select("n"), [(1,), (3,), (4,), (5,)])
    assert sorted(table.read(["2024-03-01", None]).inputFiles()) == sorted(
        untouched_files
    )
    assert_same_rows(table.read([None]), [(None, 3)])
    assert table.read(["2000-01-01"]).isEmpty()


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_last_batch_id(
    spark, tmp_path
):
    table = StoredTable(spark, tmp_path, day_column="day")
    table.append(days(spark, ("2024-03-01", 1), ("2024-03-02", 2), (None, 3)), 0)
    table.append(days(spark, ("2024-03-02", 4), (None, 5)), 1)
    rows = collect_rows(table.read())
    untouched_files = table.read(["2024-03-01"]).inputFiles()
    table.compact_days(max_folders=1)
    assert_same_rows(table.read(), rows)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert table.read(
        ["2024-03-01"]
    ).inputFiles() == untouched_files and table.has_batch(1)


def test_compaction_has_logarithmic_write_amplification(spark, tmp_path):
    table = StoredTable(spark, tmp_path, day_column="day")
    for n in range(9):
        table.append(days(spark, ("2024-03-01", n)))
        table.compact_days(max_folders=2)
    assert_same_rows(table.read().select("n"), [(n,) for n in range(9)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    all_writes_df = spark.read.parquet(str(tmp_path / "data"))
    assert_same_rows(all_writes_df.groupBy("n").count(), [(n, 3) for n in range(9)])


def test_retention_deletes_only_unreferenced_folders_from_current_writer(
    spark, tmp_path
):
    StoredTable(spark, tmp_path).replace(spark.range(1))
    table = StoredTable(spark, tmp_path)
    with settings(spark, {KEEP_VERSIONS_SETTING: "2"}):
        for size in (2, 3, 4, 5):
            table.replace(spark.range(size))
    assert sorted(folder.name[6:14] for folder in (tmp_path / "data").iterdir()) == [
        f"{n:08d}" for n in (1, 4, 5)
    ]
    assert (
        len(VersionLog(spark, tmp_path).unused_folders(keep_versions=2)) == 1
        and table.read().count() == 5
    )


def test_append_skips_replayed_batch_and_rejects_older_batch(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for batch_id in (0, 1, 1):
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 2
    with pytest.raises(ValueError):
        table.append(spark.range(1), 0)


def test_merge_on_read_compacts_increments(spark, tmp_path):
    table = MergeOnReadTable(
        spark, tmp_path, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for batch_id in range(9):
        table.merge(spark.range(2).withColumn("n", lit(1)), batch_id)
        assert_same_rows(table.read(), [(0, batch_id + 1), (1, batch_id + 1)])
        assert (
            len({Path(file).parent for file in table.read().inputFiles()})
            == (batch_id + 1).bit_count()
        )


def test_scratch_tables_use_shared_folder_and_are_deleted_unless_kept(spark):
    with Scratch(spark, "test") as scratch:
        tables = [scratch.save(spark.range(1)) for _ in range(3)]
        files = [Path(table.inputFiles()[0].removeprefix("file:")) for table in tables]
        scratch.discard(tables[0])
        retained_df = scratch.keep(tables[1])
        assert [file.exists() for file in files] == [False, True, True]
    assert [file.exists() for file in files] == [False, True, False]
    assert (
        files[1].is_relative_to(get_shared_folder(spark).removeprefix("file:"))
        and retained_df.count() == 1
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_shared_folder_falls_back_to_env_var_or_warehouse_in_local_mode(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "/warehouse/"}, sparkContext=context
    )
    monkeypatch.delenv(LOCAL_FOLDER_VARIABLE, raising=False)
    assert get_shared_folder(session) == "/warehouse"
    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, "/named")
    assert get_shared_folder(session) == "/named"


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_export_round_trip_preserves_special_characters_and_precision(
    spark, tmp_path, file_format
):
    rng = random.Random(5)

    def random_text():
        return rng.choice(
            [
                None,
                *(
                    "".join(rng.choices(",\"\\\r\n\t #'aé\x00﻿\U0001f381", k=n))
                    for n in range(7)
                ),
            ]
        )

    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        (
            n,
            random_text(),
            rng.random() * 10.0 ** rng.randint(-300, 300),
            timestamp,
            random_text(),
        )
        for n in range(4_000)
    ]
    source_df = spark.createDataFrame(
        rows, "id bigint, a string, x double, time timestamp_ntz, b string"
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        write_export(source_df, str(tmp_path / "export"), file_format)
        assert (
            sorted(
                collect_rows(
                    read_export(
                        spark, str(tmp_path / "export"), file_format, source_df.schema
                    )
                )
            )
            == rows
        )


def test_archive_deduplicates_events_and_reads_single_partition(
    spark, awkward, tmp_path
):
    for _ in range(2):
        day_df = archive_events(spark, awkward, tmp_path)
        stored_df = StoredTable(spark, tmp_path / "events").read()
        assert_same_rows(
            stored_df,
            run_sql("SELECT DISTINCT *, event_time::DATE FROM activity_log", awkward),
        )
    assert {Path(file).parent.name for file in day_df.inputFiles()} == {
        "event_date=2024-03-15"
    }


def test_archive_supports_incremental_loads(spark, awkward, awkward_rows, tmp_path):
    for batch_index in range(2):
        data_dir = write_input_file(
            tmp_path / str(batch_index),
            "activity_log",
            awkward_rows["activity_log"][batch_index::2],
        )
        archive_events(spark, data_dir, tmp_path / "store")
    stored_df = StoredTable(spark, tmp_path / "store/events").read()
    assert_same_rows(
        stored_df,
        run_sql("SELECT DISTINCT *, event_time::DATE FROM activity_log", awkward),
    )


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    def make_event(event_id, event_time, received_at):
        return {
            "event_id": event_id,
            "account_id": 1,
            "event_time": event_time,
            "received_at": received_at,
        }

    march_1 = datetime(2024, 3, 1)
    march_2 = datetime(2024, 3, 2)
    april_2 = datetime(2024, 4, 2)
    rows = [make_event(1, march_1, march_1), make_event(2, march_2, march_2)]
    rows += [make_event(3, march_1, april_2), make_event(4, april_2, april_2)]
    data_dir = write_input_file(tmp_path / "data", "activity_log", rows)
    expected = [
        (date(2024, 3, 1), None, 2, 1, 1),
        (date(2024, 3, 2), None, 1, 1, 0),
        (date(2024, 4, 2), None, 1, 1, 1),
    ]
    for _ in range(2):
        summary_df = daily_activity(spark, data_dir, tmp_path / "store")
        assert_same_rows(summary_df, expected)
        first_write_partitions = {
            Path(file).parent.name
            for file in summary_df.inputFiles()
            if "write=00000001" in file
        }
        assert first_write_partitions == {"event_date=2024-03-02"}


def test_change_log_merge_is_incremental_and_idempotent(
    spark, awkward, awkward_rows, tmp_path
):
    updates = awkward_rows["account_updates"]
    for batch_index, batch in enumerate([updates[0::2], updates[1::2], updates]):
        write_input_file(
            tmp_path / str(batch_index), "accounts", awkward_rows["accounts"]
        )
        data_dir = write_input_file(
            tmp_path / str(batch_index), "account_updates", batch
        )
        merged_df = merge_account_updates(spark, data_dir, tmp_path / "store")
        if batch_index:
            assert_matches_sql(merged_df, expected_sql(merge_account_updates), awkward)


def test_merging_single_change_writes_single_row(spark, awkward_rows, tmp_path):
    data_dir = tmp_path / "data"
    store_dir = tmp_path / "store"
    write_input_file(data_dir, "accounts", awkward_rows["accounts"])
    merge_account_updates(
        spark,
        write_input_file(data_dir, "account_updates", awkward_rows["account_updates"]),
        store_dir,
    )
    existing_files = set(store_dir.rglob("*.parquet"))
    change = {
        "update_id": 10**9,
        "account_id": 1,
        "change_kind": "update",
        "changed_at": datetime(2030, 1, 1),
    }
    merged_df = merge_account_updates(
        spark, write_input_file(data_dir, "account_updates", [change]), store_dir
    )
    assert (
        spark.read.parquet(
            *map(str, set(store_dir.rglob("*.parquet")) - existing_files)
        ).count()
        == 1
    )
    assert_matches_sql(merged_df, expected_sql(merge_account_updates), data_dir)


def test_partner_file_load_is_incremental_and_idempotent(
    spark, awkward, awkward_rows, tmp_path
):
    lines = awkward_rows["partner_files"]
    for batch_index, batch in enumerate([lines[0::2], lines[1::2], lines]):
        loaded_df = load_partner_orders(
            spark,
            write_input_file(tmp_path / str(batch_index), "partner_files", batch),
            tmp_path / "store",
        )
    assert_matches_sql(loaded_df, expected_sql(load_partner_orders), awkward)
    quarantined_df = quarantine_table(spark, tmp_path / "store").read()
    rejected_counts_df = audit_partner_files(spark, awkward).select(
        "file_name", col("n_lines") - col("n_valid")
    )
    assert_same_rows(
        quarantined_df.groupBy("file_name").count(),
        [row for row in collect_rows(rejected_counts_df) if row[1]],
    )
    assert ("all.csv", 2, "malformed", "") in collect_rows(quarantined_df)


def test_feed_checks_store_keys_of_failing_rows(spark, tmp_path):
    line = {
        "checkout_id": 1,
        "line_no": 1,
        "product_id": 7,
        "quantity": 2,
        "unit_cents": 50,
    }
    orphan_line = line | {"checkout_id": 9, "product_id": 8, "quantity": None}
    write_input_file(tmp_path, "checkout_lines", [line, line, line, orphan_line])
    write_input_file(
        tmp_path,
        "checkouts",
        [{"checkout_id": 1, "total_cents": 99}, {"checkout_id": 2, "account_id": 5}],
    )
    write_input_file(tmp_path, "products", [{"product_id": 7}])
    check_order_feeds(
        spark, write_input_file(tmp_path, "accounts", []), tmp_path / "store"
    )
    failures_df = StoredTable(spark, tmp_path / "store/failures").read()
    assert_same_rows(
        failures_df.select("check_name", "checkout_id", "line_no", "n_failed"),
        [
            ("repeated_line", 1, 1, 2),
            ("line_missing_value", 9, 1, 1),
            ("line_unknown_checkout", 9, 1, 1),
            ("line_unknown_product", 9, 1, 1),
            ("checkout_total_mismatch", 1, None, 1),
            ("checkout_unknown_account", 2, None, 1),
            ("checkout_without_lines", 2, None, 1),
        ],
    )
