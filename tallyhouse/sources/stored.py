"""Tables persisted between job runs. Each change is an atomic commit, so a failed run can be retried."""

from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.sources.versions import VersionLog

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A versioned table at ``path``, optionally partitioned by the date column ``day_column``.

    ``schema`` is needed only to read a table that has never been written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        day_column: str | None = None,
    ):
        self._versions = VersionLog(spark, path, schema)
        self._day_column = day_column

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._versions.latest().number > 0

    def read(self, days: Collection[str | None] | None = None) -> DataFrame:
        """Read the latest version, optionally pruned to ``days`` (YYYY-MM-DD, or None for the null partition)."""
        version = self._versions.latest()
        if days is None:
            return self._versions.read(version, version.folders)
        partitions = {day or NULL_PARTITION for day in days}
        return self._versions.read(
            version,
            [
                folder
                for folder in version.folders
                if _parse_partition_day(folder) in partitions
            ],
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        base = self._versions.latest()
        self._versions.commit(
            base, df.schema, self._versions.write(base, df, self._day_column)
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in ``df`` and leave all other partitions untouched."""
        if not self._day_column:
            raise ValueError("Only a table with a day column can replace single days.")
        base = self._versions.latest()
        new_folders = self._versions.write(base, df, self._day_column)
        days = set(map(_parse_partition_day, new_folders))
        retained_folders = [
            folder
            for folder in base.folders
            if _parse_partition_day(folder) not in days
        ]
        self._versions.commit(base, df.schema, retained_folders + new_folders)

    def compact_days(self, max_folders: int) -> None:
        """Compact a day's folders of the same level into one when there are more than ``max_folders`` of them.

        Compaction is tiered and preserves all rows: appended folders are level 0, and a compacted folder is one level
        above its inputs. After n appends to a day, each row has been rewritten at most log(n) times, where the base
        of the logarithm is ``max_folders + 1``.
        """
        base = self._versions.latest()
        for level in range(max(base.levels.values(), default=0) + 2):
            level_folders = [
                folder for folder in base.folders if base.levels.get(folder, 0) == level
            ]
            folders_per_day = Counter(map(_parse_partition_day, level_folders))
            if to_compact := {
                folder
                for folder in level_folders
                if folders_per_day[_parse_partition_day(folder)] > max_folders
            }:
                df = self._versions.read(base, sorted(to_compact))
                new_folders = self._versions.write(base, df, self._day_column)
                retained_folders = [
                    folder for folder in base.folders if folder not in to_compact
                ]
                self._versions.commit(
                    base,
                    df.schema,
                    retained_folders + new_folders,
                    levels=dict.fromkeys(new_folders, level + 1),
                )
                base = self._versions.latest()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``, unless the micro-batch ``batch_id`` has already been committed."""
        base = self._versions.latest()
        if not base.has_batch(batch_id):
            new_folders = self._versions.write(base, df, self._day_column)
            self._versions.commit(base, df.schema, base.folders + new_folders, batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch ``batch_id`` has been committed."""
        return self._versions.latest().has_batch(batch_id)


class MergeOnReadTable:
    """A table that accepts incremental writes without a full rewrite and merges them on read.

    ``combine`` reduces rows to the table's content, such as the latest row or the sums per key. It must
    preserve the input columns, and its final result must not depend on how the rows were batched across
    calls. By default, all rows are kept.

    Each increment is combined before it is written, and older ones are compacted like carries in a binary counter.
    After n increments there are at most log2(n) + 1 folders, and no row has been rewritten more often than that.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        schema: str | None = None,
    ):
        self._versions = VersionLog(spark, path, schema)
        self._combine = combine

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._versions.latest().number > 0

    def read(self) -> DataFrame:
        """Return the merged result of all increments."""
        version = self._versions.latest()
        df = self._versions.read(version, version.folders)
        return self._combine(df) if len(version.folders) > 1 else df

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge an increment, unless the micro-batch ``batch_id`` has already been committed."""
        base = self._versions.latest()
        if base.has_batch(batch_id):
            return
        n_retained = (base.number + 1).bit_count() - 1
        retained_folders = base.folders[:n_retained]
        to_compact = base.folders[n_retained:]
        combined = self._combine(
            df.unionByName(self._versions.read(base, to_compact)) if to_compact else df
        )
        self._versions.commit(
            base,
            combined.schema,
            retained_folders + self._versions.write(base, combined),
            batch_id,
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch ``batch_id`` has been committed."""
        return self._versions.latest().has_batch(batch_id)


def collect_distinct_days(df: DataFrame, day_column: str) -> list[str | None]:
    """Collect a date column's distinct values for ``StoredTable.read``. The date range bounds the result size."""
    return [
        row[0]
        for row in df.select(day_column)
        .distinct()
        .select(col(day_column).cast("string"))
        .collect()
    ]


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]
