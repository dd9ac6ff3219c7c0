"""Erase deleted accounts from the stored tables and issue an erasure receipt for each.

A purge removes both the delete records that triggered it and the rows counted in its receipts. Receipts are therefore
written to a ledger first, the ledger drives the purge, and receipts are issued only after verification. Each step is a
single commit and is skipped if already complete. Rows that reference an erased account are only ever written encrypted
with an ephemeral, per-process key, so an interrupted or killed purge leaves no readable copy and is safe to rerun.
"""

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from tallyhouse.functions.nulls import drop_null_rows
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.accounts.changes import account_changes, latest_changes
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.sealed import EphemeralCipher
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.versions import VersionLog
from tallyhouse.sources.workspace import Scratch, resolve_store_folder

# Tables that reference accounts, mapped to their deduplication keys.
ROW_KEYS = {
    "accounts": "account_id",
    "account_updates": "update_id",
    "activity_log": "event_id",
    "checkouts": "checkout_id",
}


class StaleCopiesError(RuntimeError):
    """Raised when the current tables are purged but ``folders`` that predate the erasure may still hold erased data."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"Remove these superseded folders, then purge again to get the receipts: {', '.join(folders)}"
        )
        self.folders = folders


def erase_accounts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store the tables that reference accounts, purge deleted accounts from them, and return a receipt for each.

    An account is erased if its latest change is a delete and the export has no row for it at or after that time. Its
    account row, updates and events are deleted. Its checkouts and the accounts it referred are retained, with its id
    set to null. Receipt counts exclude duplicate deliveries. The input files are never modified.

    Tables that already exist in ``store`` are purged without being reloaded, and erasure of an id is permanent. The job
    never deletes another run's files, so if a table was stored before one of its accounts was deleted, the purge ends
    by raising ``StaleCopiesError`` with the superseded folders. No receipts are issued until those are removed.
    """
    files = HadoopFileSystem(spark, resolve_store_folder(spark, store, "erasure"))
    tables = {name: StoredTable(spark, files.path(name)) for name in ROW_KEYS}
    ledger = StoredTable(spark, files.path("ledger"))
    receipts = StoredTable(spark, files.path("receipts"))
    inputs = {
        name: read_table(spark, data_dir, name)
        for name, table in tables.items()
        if not table.exists()
    }
    unpurged = {
        name: inputs[name] if name in inputs else table.read()
        for name, table in tables.items()
    }
    with Scratch(spark, "erasure") as scratch:
        # Materialize the accounts so their size is known. If they are few, the log's ids need no shuffle.
        to_erase = scratch.save(
            _filter_missing_accounts(
                ledger,
                find_accounts_to_erase(
                    unpurged["accounts"], unpurged["account_updates"]
                ),
            )
        )
        if not (ledger.exists() and to_erase.isEmpty()):
            _record_existing_folders(spark, files)
            ledger.append(build_erasure_receipts(to_erase, unpurged))

    erased = ledger.read().select("account_id")
    for name, rows in inputs.items():
        _store_and_purge(files, name, rows, erased)
    if affected_tables := find_referencing_tables(erased, _read_tables(tables)):
        for name in sorted(affected_tables):
            tables[name].replace(purged(name, tables[name].read(), erased))
        if still_affected := find_referencing_tables(erased, _read_tables(tables)):
            raise RuntimeError(
                f"Erased accounts are still named in {', '.join(sorted(still_affected))}."
            )
    if stale_folders := _find_stale_copies(spark, files):
        raise StaleCopiesError(stale_folders)
    new_receipts = _filter_missing_accounts(receipts, ledger.read())
    if not (receipts.exists() and new_receipts.isEmpty()):
        receipts.append(new_receipts)
    return receipts.read()


def find_accounts_to_erase(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return accounts whose latest change is a delete that is newer than their exported row, if they have one."""
    return (
        latest_changes(account_changes(updates))
        .filter("is_deleted")
        .join(accounts.select("account_id", "updated_at"), "account_id", "left")
        .filter(isnull("updated_at") | (col("updated_at") < col("changed_at")))
        .select(
            "account_id",
            col("changed_at").alias("deleted_at"),
            isnotnull("updated_at").alias("had_account"),
        )
    )


def build_erasure_receipts(
    to_erase: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each account in ``to_erase`` with counts of the rows that a purge will delete or nullify."""
    remaining_accounts = tables["accounts"].join(to_erase, "account_id", "left_anti")
    count_sources = {
        "n_updates": "account_updates",
        "n_events": "activity_log",
        "n_checkouts": "checkouts",
        "n_referrals": "accounts",
    }
    references = _referrer_references(remaining_accounts).union(
        _account_references(
            {name: tables[name] for name in ROW_KEYS if name != "accounts"}
        )
    )
    counts = (
        lookup_join(
            references, to_erase.select("account_id"), ["account_id"], "left_semi"
        )
        .distinct()
        .groupBy("account_id")
        .agg(
            *(
                count_if(col("table") == name).alias(count_column)
                for count_column, name in count_sources.items()
            )
        )
    )
    return to_erase.join(counts, "account_id", "left").fillna(0, list(count_sources))


def purged(name: str, rows: DataFrame, erased: DataFrame) -> DataFrame:
    """Return the rows of table ``name`` with all references to the ids in the single-column ``erased`` removed."""
    if name == "checkouts":
        return _nullify_erased_ids(rows, "account_id", erased)
    retained = lookup_join(
        rows, erased.toDF("account_id"), ["account_id"], "left_anti"
    ).select(*rows.columns)
    return (
        _nullify_erased_ids(retained, "referrer_id", erased)
        if name == "accounts"
        else retained
    )


def find_referencing_tables(
    erased: DataFrame, tables: Mapping[str, DataFrame]
) -> set[str]:
    """Return the names of the tables that reference any ``erased`` account. Only id columns are read."""
    references = (
        _account_references(tables)
        .union(_referrer_references(tables["accounts"]))
        .drop("row_key")
    )
    matches = lookup_join(
        references, erased.toDF("account_id"), ["account_id"], "left_semi"
    )
    return {row.table for row in matches.select("table").distinct().collect()}


def _account_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (_select_references(rows, name, "account_id") for name, rows in tables.items()),
    )


def _referrer_references(accounts: DataFrame) -> DataFrame:
    return _select_references(accounts, "accounts", "referrer_id")


def _select_references(rows: DataFrame, name: str, column: str) -> DataFrame:
    return (
        drop_null_rows(rows, column)
        .select(column, lit(name), ROW_KEYS[name])
        .toDF("account_id", "table", "row_key")
    )


def _nullify_erased_ids(rows: DataFrame, column: str, erased: DataFrame) -> DataFrame:
    flagged = lookup_join(
        rows, erased.toDF(column).withColumn("is_erased", lit(True)), [column], "left"
    )
    return flagged.withColumn(column, when(isnull("is_erased"), col(column))).select(
        *rows.columns
    )


def _read_tables(tables: Mapping[str, StoredTable]) -> dict[str, DataFrame]:
    return {name: table.read() for name, table in tables.items()}


def _filter_missing_accounts(table: StoredTable, accounts: DataFrame) -> DataFrame:
    return (
        accounts.join(table.read(), "account_id", "left_anti")
        if table.exists()
        else accounts
    )


def _store_and_purge(
    files: HadoopFileSystem, name: str, rows: DataFrame, erased: DataFrame
) -> None:
    """Store a table, staging rows that reference erased accounts in encrypted form, then rewrite only those rows."""
    spark = rows.sparkSession
    flagged = rows
    is_affected = lit(False)
    for column in (
        ("account_id", "referrer_id") if name == "accounts" else ("account_id",)
    ):
        flagged = lookup_join(
            flagged,
            erased.toDF(column).withColumn(f"erased_{column}", lit(True)),
            [column],
            "left",
        )
        is_affected |= isnotnull(f"erased_{column}")
    table = VersionLog(spark, files.path(name))
    cipher = EphemeralCipher(spark)
    base_version = table.latest()
    try:
        unaffected_folders = table.write(
            base_version, flagged.filter(~is_affected).select(*rows.columns)
        )
        [encrypted_folder] = table.write(
            base_version,
            cipher.close(flagged.filter(is_affected).select(*rows.columns)),
        )
        affected_rows = cipher.open(
            spark.read.schema("sealed binary").parquet(
                files.path(f"{name}/{encrypted_folder}")
            ),
            rows.schema,
        )
        table.commit(
            base_version,
            rows.schema,
            unaffected_folders
            + table.write(base_version, purged(name, affected_rows, erased)),
        )
    finally:
        table.remove_own_unused()


def _record_existing_folders(spark: SparkSession, files: HadoopFileSystem) -> None:
    """Write a manifest of the folders that may contain the accounts about to be appended to the ledger.

    Any folder written after the append is purged against the updated ledger.
    """
    manifest_name = _folder_manifest_name(
        VersionLog(spark, files.path("ledger")).latest().number + 1
    )
    if not files.exists(manifest_name):
        files.publish_text(
            manifest_name,
            json.dumps(
                [
                    folder
                    for name in ROW_KEYS
                    for folder in files.folders(f"{name}/data")
                ]
            ),
        )


def _find_stale_copies(spark: SparkSession, files: HadoopFileSystem) -> list[str]:
    """Return the folders of superseded versions and those orphaned by aborted runs before the last ledger append."""
    manifest_folders = json.loads(
        files.read_text(
            _folder_manifest_name(
                VersionLog(spark, files.path("ledger")).latest().number
            )
        )
    )
    stale_folders = []
    for table in (VersionLog(spark, files.path(name)) for name in ROW_KEYS):
        safe_folders = set(
            table.unused_folders(keep_versions=table.latest().number)
        ) - set(map(files.path, manifest_folders))
        stale_folders += [
            folder for folder in table.unused_folders() if folder not in safe_folders
        ]
    return stale_folders


def _folder_manifest_name(ledger_version: int) -> str:
    return f"ledger/earlier_folders/{ledger_version:08d}.json"
