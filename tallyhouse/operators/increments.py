"""Deduplication of incoming batches against a stored table, for incremental loads."""

from pyspark.sql import DataFrame

from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.sources.stored import StoredTable, collect_distinct_days


def filter_new_rows(
    df: DataFrame, table: StoredTable, key_col: str, day_col: str
) -> DataFrame:
    """Return one row for each key that is not yet in ``table``. Rows that share a key are assumed to be duplicates.

    The table is partitioned by ``day_col``, which duplicates share, so only the partitions that occur in ``df`` are
    read. Deduplicating first keeps heavily duplicated keys from skewing the anti join.
    """
    deduplicated = deduplicate_by_key(df, key_col)
    if not table.exists():
        return deduplicated
    existing_keys = table.read(collect_distinct_days(df, day_col)).select(key_col)
    return deduplicated.join(existing_keys, key_col, "left_anti").select(*df.columns)
