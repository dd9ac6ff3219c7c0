"""Tests for account erasure: stored table contents after a purge, and recovery from interrupted purges."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.accounts import erasure
from tallyhouse.plans.accounts.erasure import ROW_KEYS, StaleCopiesError, erase_accounts
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.sealed import EphemeralCipher
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.versions import VersionLog
from tests.support import to_arrow_table, assert_same_rows, write_input_file

EARLY, EXPORT, LATE = (datetime(2024, 3, day) for day in (1, 10, 20))


def make_account_update(update_id, account_id, change_kind, changed_at):
    return {
        "update_id": update_id,
        "account_id": account_id,
        "change_kind": change_kind,
        "changed_at": changed_at,
    }


def make_account(account_id, referrer_id):
    return {
        "account_id": account_id,
        "referrer_id": referrer_id,
        "created_at": EARLY,
        "updated_at": EXPORT,
    }


# Accounts 1, 2 and 9 are erased. Account 3 is kept because its exported row has the same timestamp as its delete,
# and account 4 because it is re-inserted after its delete.
INPUT_TABLES = {
    "accounts": [
        make_account(1, 1),
        make_account(2, 1),
        make_account(3, 1),
        make_account(4, 9),
        make_account(5, 3),
    ],
    "account_updates": [
        *(
            make_account_update(1, 1, "update", EARLY),
            make_account_update(2, 1, "delete", LATE),
            make_account_update(2, 1, "delete", LATE),
        ),
        *(
            make_account_update(3, 1, "INSERT", LATE),
            make_account_update(4, 2, "delete", LATE),
            make_account_update(5, 9, "delete", EARLY),
        ),
        *(
            make_account_update(6, 3, "delete", EXPORT),
            make_account_update(7, 4, "delete", LATE),
            make_account_update(8, 4, "insert", LATE),
        ),
    ],
    "activity_log": [
        {"event_id": n, "account_id": account_id}
        for n, account_id in [(1, 1), (1, 1), (2, 1), (3, 3), (4, None)]
    ],
    "checkouts": [
        {"checkout_id": n, "account_id": account_id, "total_cents": n}
        for n, account_id in enumerate([1, 4, None])
    ],
}
EXPECTED_PURGED_TABLES = {
    "accounts": [make_account(3, None), make_account(4, None), make_account(5, 3)],
    "account_updates": INPUT_TABLES["account_updates"][6:],
    "activity_log": INPUT_TABLES["activity_log"][3:],
    "checkouts": [
        INPUT_TABLES["checkouts"][0] | {"account_id": None},
        *INPUT_TABLES["checkouts"][1:],
    ],
}
EXPECTED_RECEIPTS = [
    (1, LATE, True, 3, 2, 1, 1),
    (2, LATE, True, 1, 0, 0, 0),
    (9, EARLY, False, 1, 0, 0, 1),
]


@pytest.fixture
def given(spark, tmp_path):
    for table_name, rows in INPUT_TABLES.items():
        write_input_file(tmp_path / "given", table_name, rows)
    return str(tmp_path / "given")


def snapshot_files(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def read_account_ids_from_files(store_dir):
    tables = [
        pq.ParquetFile(path).read()
        for table_name in ROW_KEYS
        for path in (store_dir / table_name).rglob("*.parquet")
    ]
    return {
        row.get(column)
        for table in tables
        for row in table.to_pylist()
        for column in ("account_id", "referrer_id")
    }


def assert_purged(spark, store_dir):
    for table_name, rows in EXPECTED_PURGED_TABLES.items():
        assert_same_rows(
            StoredTable(spark, str(store_dir / table_name)).read(),
            to_arrow_table(table_name, rows),
        )


def test_purge_removes_erased_accounts_from_table_files_and_is_idempotent(
    spark, given, tmp_path
):
    store_dir = tmp_path / "store"
    input_snapshot = snapshot_files(given)
    assert_same_rows(erase_accounts(spark, given, str(store_dir)), EXPECTED_RECEIPTS)
    assert_purged(spark, store_dir)
    assert read_account_ids_from_files(store_dir) == {3, 4, 5, None}
    store_snapshot = snapshot_files(store_dir)
    assert_same_rows(erase_accounts(spark, given, str(store_dir)), EXPECTED_RECEIPTS)
    assert (
        snapshot_files(store_dir) == store_snapshot
        and snapshot_files(given) == input_snapshot
    )


def test_failed_purge_leaves_no_erased_data_and_can_be_retried(
    spark, given, tmp_path, monkeypatch
):
    store_dir = tmp_path / "store"
    original_purge = erasure.purged

    def fail_on_activity_log(table_name, df, erased_df):
        if table_name == "activity_log":
            raise OSError("The storage is unreachable.")
        return original_purge(table_name, df, erased_df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(erasure, "purged", fail_on_activity_log)
        erase_accounts(spark, given, str(store_dir))
    assert (
        not read_account_ids_from_files(store_dir) & {1, 2, 9}
        and not (store_dir / "receipts").exists()
    )
    assert_same_rows(erase_accounts(spark, given, str(store_dir)), EXPECTED_RECEIPTS)
    assert_purged(spark, store_dir)


def test_crash_at_any_step_leaves_no_readable_erased_data_and_rerun_completes(
    spark, given, tmp_path, monkeypatch
):
    snapshot_dirs = []

    def with_snapshot(step):
        def run_and_snapshot_store(*args, **kwargs):
            result = step(*args, **kwargs)
            snapshot_dirs.append(
                shutil.copytree(
                    tmp_path / "store", tmp_path / f"killed-{len(snapshot_dirs)}"
                )
            )
            return result

        return run_and_snapshot_store

    with monkeypatch.context() as patch:
        for step in ("write", "commit"):
            patch.setattr(VersionLog, step, with_snapshot(getattr(VersionLog, step)))
        erase_accounts(spark, given, str(tmp_path / "store"))
    assert len(snapshot_dirs) == 20 and not any(
        read_account_ids_from_files(store_dir) & {1, 2, 9}
        for store_dir in snapshot_dirs
    )
    # Every third snapshot covers each step type: the ledger, a table's three writes and its commit, and the receipts.
    for store_dir in snapshot_dirs[::3]:
        assert_same_rows(
            erase_accounts(spark, given, str(store_dir)), EXPECTED_RECEIPTS
        )
        assert_purged(spark, store_dir)
        assert read_account_ids_from_files(store_dir) == {3, 4, 5, None}


def test_encrypted_rows_round_trip_only_with_the_same_key(spark, awkward):
    accounts_df = read_table(spark, awkward, "accounts")
    cipher = EphemeralCipher(spark)
    assert_same_rows(
        cipher.open(cipher.close(accounts_df), accounts_df.schema),
        accounts_df.toArrow(),
    )
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        EphemeralCipher(spark).open(
            cipher.close(accounts_df), accounts_df.schema
        ).collect()


def test_stale_copies_from_another_run_are_reported_and_block_receipts(
    spark, given, tmp_path
):
    store_dir = tmp_path / "store"
    StoredTable(spark, str(store_dir / "checkouts")).replace(
        read_table(spark, given, "checkouts")
    )
    [stale_dir] = (store_dir / "checkouts" / "data").iterdir()
    with pytest.raises(StaleCopiesError) as exc_info:
        erase_accounts(spark, given, str(store_dir))
    assert (
        exc_info.value.folders == [str(stale_dir)]
        and stale_dir.exists()
        and not (store_dir / "receipts").exists()
    )
    assert_purged(spark, store_dir)


def test_incomplete_purge_raises(spark, given, monkeypatch):
    monkeypatch.setattr(erasure, "purged", lambda table_name, df, erased_df: df)
    with pytest.raises(
        RuntimeError,
        match="still named in account_updates, accounts, activity_log, checkouts",
    ):
        erase_accounts(spark, given)
