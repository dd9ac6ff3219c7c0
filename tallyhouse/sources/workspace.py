"""Folders for results and intermediate tables, on storage shared by all executors."""

import itertools
import os
import re
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Fallback for that setting, for launchers that run jobs in a local session they can't configure.
LOCAL_FOLDER_VARIABLE = "TALLYHOUSE_LOCAL_DIR"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. It is optional only in local mode, where it defaults to the warehouse."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder and is_local_master(context.master):
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if not folder:
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return folder.rstrip("/")


def is_local_master(master: str) -> bool:
    """Return whether the master URL selects local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under the shared folder."""
    return new_run_folder(f"{get_shared_folder(spark)}/tallyhouse", label)


def resolve_store_folder(spark: SparkSession, store: str | None, label: str) -> str:
    """Return the folder for a job's tables and checkpoints: ``store`` if given, otherwise a new folder."""
    return str(store).rstrip("/") if store else new_folder(spark, label)


def new_run_folder(parent: str, label: str) -> str:
    """Return a unique folder path under ``parent``, timestamped so that successive runs sort chronologically."""
    return f"{parent}/{label}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to storage and read it back, so that it is computed only once however often it is used."""
    with Scratch(df.sparkSession, label) as scratch:
        return scratch.keep(df)


class Scratch:
    """A context manager that stores one computation's intermediate tables in a dedicated folder.

    Saving a table truncates the lineage of an iterative job, survives executor loss, and gives Spark accurate size
    statistics for planning later joins. When the ``with`` block exits, all tables that weren't kept are deleted.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._files = HadoopFileSystem(spark, new_folder(spark, label))
        self._numbers = itertools.count()
        self._saved: dict[DataFrame, str] = {}
        self._lent: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard(*self._saved)
        for name in self._lent:
            self._files.remove(name)

    def folder(self) -> str:
        """Return a temporary folder path for the caller to write to. The folder is deleted when the block exits."""
        self._lent.append(str(next(self._numbers)))
        return self._files.path(self._lent[-1])

    def save(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write ``df`` to storage and read it back. ``options`` are passed to the Parquet writer."""
        name = str(next(self._numbers))
        df.write.options(**(options or {})).parquet(self._files.path(name))
        saved_df = df.sparkSession.read.schema(df.schema).parquet(
            self._files.path(name)
        )
        self._saved[saved_df] = name
        return saved_df

    def save_measured(
        self, df: DataFrame, *metrics: Column, options: Mapping[str, str] | None = None
    ) -> tuple[DataFrame, list]:
        """Like ``save``, but also return aggregate ``metrics``, observed during the write without an extra pass."""
        observation = Observation()
        aliased_metrics = (metric.alias(f"m{i}") for i, metric in enumerate(metrics))
        saved_df = self.save(df.observe(observation, *aliased_metrics), options)
        return saved_df, [observation.get[f"m{i}"] for i in range(len(metrics))]

    def keep(self, df: DataFrame) -> DataFrame:
        """Save ``df`` if it isn't saved yet and exclude it from cleanup, so it can be read after the block exits."""
        saved_df = df if df in self._saved else self.save(df)
        del self._saved[saved_df]
        return saved_df

    def discard(self, *dfs: DataFrame) -> None:
        """Delete saved tables to free storage before the block exits."""
        for df in dfs:
            self._files.remove(self._saved.pop(df))
