"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new data. Here every write goes to a new folder under
``data/`` and then publishes ``commits/<number>.json``, which lists the folders in the new version. A run that fails
before the commit leaves the table unchanged, and readers get snapshot isolation. Data is never overwritten, and is
deleted only when the writer or ``KEEP_VERSIONS_SETTING`` requests it. A table supports only one writer at a time.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.sources.files import HadoopFileSystem

# If set to n, a writer deletes its own folders once none of the last n versions references them.
KEEP_VERSIONS_SETTING = "spark.tallyhouse.store.keepVersions"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its folders, schema and last committed micro-batch. Version 0 means the table doesn't exist.

    ``levels`` maps each compacted folder to its compaction level, the number of times its rows have been rewritten.
    """

    number: int = 0
    schema: str | None = None
    folders: list[str] = field(default_factory=list)
    last_batch: int = -1
    levels: dict[str, int] = field(default_factory=dict)

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch is already committed, as happens when a restarted stream replays it."""
        if batch_id is not None and batch_id < self.last_batch:
            raise ValueError(
                f"Batch {batch_id} is older than the table: the stream's saved progress was lost."
            )
        return batch_id == self.last_batch


class VersionLog:
    """The commit log of the table at ``path``. ``schema`` is only needed to read a table before its first commit."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._spark = spark
        self._files = HadoopFileSystem(spark, path)
        self._declared_schema = schema
        self._own_writes: set[str] = set()

    def latest(self) -> TableVersion:
        """Return the latest committed version."""
        # Version numbers are contiguous, so binary search finds the latest without listing a long history.
        low, high = 0, 1
        while self._files.exists(_commit_file_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high)
                if self._files.exists(_commit_file_name(mid))
                else (low, mid)
            )
        return self._version(low) if low else TableVersion()

    def schema(self, version: TableVersion) -> StructType:
        """Return the schema of ``version``, falling back to the declared schema."""
        if version.schema:
            return StructType.fromJson(json.loads(version.schema))
        if self._declared_schema:
            return StructType.fromDDL(self._declared_schema)
        raise FileNotFoundError(f"No table has been written at {self._files.root}.")

    def read(self, version: TableVersion, folders: list[str]) -> DataFrame:
        """Read the given folders of ``version``."""
        schema = self.schema(version)
        if not folders:
            return self._spark.range(0).select(
                *(lit(None).cast(c.dataType).alias(c.name) for c in schema)
            )
        reader = self._spark.read.schema(schema).option(
            "basePath", self._files.path("data")
        )
        return reader.parquet(*map(self._files.path, folders)).select(*schema.names)

    def new_folder(self, base_version: TableVersion) -> str:
        """Allocate a unique data folder for the version after ``base_version``."""
        folder = f"data/write={base_version.number + 1:08d}-{uuid.uuid4().hex}"
        self._own_writes.add(folder)
        return folder

    def write(
        self,
        base_version: TableVersion,
        df: DataFrame,
        partition_column: str | None = None,
    ) -> list[str]:
        """Write ``df`` to new folders, one per partition, and return them. Readers don't see them until a commit."""
        folder = self.new_folder(base_version)
        if not partition_column:
            df.write.parquet(self._files.path(folder))
            return [folder]
        # Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
        df.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).parquet(self._files.path(folder))
        return self._files.folders(folder)

    def commit(
        self,
        base_version: TableVersion,
        schema: StructType,
        folders: list[str],
        batch_id: int | None = None,
        levels: dict[str, int] | None = None,
    ) -> None:
        """Commit the version after ``base_version``. Raise FileExistsError if another writer committed it first."""
        all_levels = base_version.levels | (levels or {})
        levels = {
            folder: all_levels[folder] for folder in folders if folder in all_levels
        }
        last_batch = base_version.last_batch if batch_id is None else batch_id
        version = TableVersion(
            base_version.number + 1, schema.json(), folders, last_batch, levels
        )
        self._files.publish_text(
            _commit_file_name(version.number), json.dumps(asdict(version), indent=1)
        )
        if keep_versions := int(self._spark.conf.get(KEEP_VERSIONS_SETTING, "0")):
            self.remove_own_unused(keep_versions)

    def remove_own_unused(self, keep_versions: int = 1) -> None:
        """Delete this writer's folders that none of the last ``keep_versions`` versions references."""
        for folder in self._own_writes - self._writes_in_use(keep_versions):
            self._files.remove(folder)
            self._own_writes.remove(folder)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders unreferenced by the retained versions, for a retention job to delete while no writer runs."""
        in_use = self._writes_in_use(keep_versions)
        return [
            self._files.path(folder)
            for folder in self._files.folders("data")
            if folder not in in_use
        ]

    def _writes_in_use(self, keep_versions: int) -> set[str]:
        latest_number = self.latest().number
        versions = map(
            self._version,
            range(max(1, latest_number + 1 - max(keep_versions, 1)), latest_number + 1),
        )
        return {
            "/".join(folder.split("/")[:2])
            for version in versions
            for folder in version.folders
        }

    def _version(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self._files.read_text(_commit_file_name(number)))
        )


def _commit_file_name(number: int) -> str:
    return f"commits/{number:08d}.json"
