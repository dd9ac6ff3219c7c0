"""SparkSession builder with default configuration for these jobs."""

import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallyhouse.sources.workspace import SHARED_FOLDER_SETTING, is_local_master

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE use a shuffled hash join instead of a sort-merge join when one side's partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative jobs run many plans, so avoid recompiling generated code and building verbose debug output.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit.

    This is only a convenience: the jobs run on any session and never modify its configuration. In local mode,
    a new temporary directory is used as the shared folder unless one is already configured.
    """
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_folder and is_local_master(sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return spark
