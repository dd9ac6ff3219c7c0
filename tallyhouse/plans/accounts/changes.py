"""Build the account table and its history from an exported snapshot and the subsequent change log (CDC).

Each change carries the account's full new state. Changes can arrive late, duplicated and out of order, so they are
ordered only by event time, with the update id as the tiebreaker.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from tallyhouse.operators.ordered import Ordered, lead_row, lag_row
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.stored import MergeOnReadTable, StoredTable
from tallyhouse.sources.workspace import resolve_store_folder

CHANGE_KINDS = ("insert", "update", "delete")
STATE_COLUMNS = ("email", "segment", "credit_cents")


def account_changes(updates: DataFrame) -> DataFrame:
    """Return changes with a known ``change_kind``, replacing it with ``is_deleted``. Deletes have null state columns."""
    is_deleted = col("change_kind") == "delete"
    return updates.filter(col("change_kind").isin(*CHANGE_KINDS)).select(
        "account_id",
        "update_id",
        "changed_at",
        is_deleted.alias("is_deleted"),
        *(when(~is_deleted, col(column)).alias(column) for column in STATE_COLUMNS),
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each account."""
    return latest_per_key(changes, ["account_id"], ["changed_at", "update_id"])


def merge_account_updates(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the change log into the stored account table, seeded from the snapshot; return the non-deleted accounts.

    The first merge writes the full table. Later merges write only the changes newer than the stored rows, as a
    merge-on-read increment. Each merge is one commit and is idempotent, and parts of a log can be merged in any order
    with the same result.
    """
    folder = resolve_store_folder(spark, store, "accounts")
    base = StoredTable(spark, f"{folder}/accounts")
    increments = MergeOnReadTable(spark, f"{folder}/changes", latest_changes)
    changes = account_changes(read_table(spark, data_dir, "account_updates"))
    columns = ["account_id", "full_name", *STATE_COLUMNS, "updated_at"]

    def read_current() -> DataFrame:
        return (
            apply_changes(base.read(), increments.read())
            if increments.exists()
            else base.read()
        )

    if base.exists():
        increments.merge(
            _latest_change_structs(changes)
            .join(read_current(), "account_id", "left")
            .filter(_is_newer_change())
            .select("change.*")
        )
    else:
        snapshot = read_table(spark, data_dir, "accounts").select(*columns)
        base.replace(
            snapshot.withColumns(
                {"update_id": lit(None).cast("bigint"), "is_deleted": lit(False)}
            )
        )
        base.replace(apply_changes(base.read(), changes))
    return read_current().filter(~col("is_deleted")).select(*columns)


def apply_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to the stored accounts.

    A deleted account is kept as a tombstone, so that an older change can't restore it and a newer one retains its name.
    """
    new_values = {
        column: col("change")[column]
        for column in (*STATE_COLUMNS, "update_id", "is_deleted")
    }
    new_values["updated_at"] = col("change.changed_at")
    return (
        accounts.join(_latest_change_structs(changes), "account_id", "full")
        .withColumns(
            {
                name: when(_is_newer_change(), value).otherwise(col(name))
                for name, value in new_values.items()
            }
        )
        .select(*accounts.columns)
    )


def _latest_change_structs(changes: DataFrame) -> DataFrame:
    return latest_changes(changes).select("account_id", struct("*").alias("change"))


def _is_newer_change() -> Column:
    """Return whether ``change`` is newer than the stored row. A snapshot row has no update id, so it wins ties."""
    stored_at = col("updated_at")
    changed_at = col("change.changed_at")
    wins_tie = (changed_at == stored_at) & (col("change.update_id") > col("update_id"))
    return stored_at.isNull() | (changed_at > stored_at) | wins_tie


def segment_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store and return each account's segment history (SCD Type 2), for point-in-time reporting.

    ``valid_to`` is exclusive, and null for the current period. No period covers the time an account is deleted.
    """
    history = StoredTable(
        spark, f"{resolve_store_folder(spark, store, 'segment-history')}/periods"
    )
    accounts = read_table(spark, data_dir, "accounts")
    updates = read_table(spark, data_dir, "account_updates")
    history.replace(segment_periods(accounts, updates))
    return history.read()


def segment_periods(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Collapse each account's snapshot state and later changes into validity periods with an unchanged segment."""
    changes = account_changes(updates).select(
        "account_id", "changed_at", "update_id", "is_deleted", "segment"
    )
    changes_after_snapshot = lookup_join(
        changes, accounts.select("account_id", "updated_at"), ["account_id"], "left"
    ).filter(col("updated_at").isNull() | (col("changed_at") > col("updated_at")))
    states = (
        latest_per_key(
            changes_after_snapshot, ["account_id", "changed_at"], ["update_id"]
        )
        .select(
            "account_id", col("changed_at").alias("valid_from"), "is_deleted", "segment"
        )
        .union(accounts.select("account_id", "updated_at", lit(False), "segment"))
    )
    return (
        Ordered.of(states, ["account_id"], ["valid_from"])
        .with_measures(before=lag_row("is_deleted", "segment"))
        .filter(~col("before").eqNullSafe(struct("is_deleted", "segment")))
        .with_measures(after=lead_row("valid_from"))
        .rows.filter(~col("is_deleted"))
        .select(
            "account_id",
            "valid_from",
            col("after.valid_from").alias("valid_to"),
            "segment",
        )
        .withColumn("is_current", isnull("valid_to"))
    )
