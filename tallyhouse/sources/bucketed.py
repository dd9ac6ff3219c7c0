"""Tables bucketed and sorted by a key, so joins and aggregations on that key need no shuffle.

Each bucket is read by a single task, so rows with hot keys are stored separately in unbucketed files that can be read
in parallel. Hot keys are detected once, when the layout is chosen, rather than for every join.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import HotKeys, find_hot_keys
from tallyhouse.sources.versions import VersionLog

_LAYOUT_KEY = "bucket_layout"


@dataclass(frozen=True)
class Layout:
    """A bucketing spec. Tables that share one put each key in the same bucket and separate out the same hot keys."""

    key: str
    n_buckets: int
    hot: HotKeys

    @classmethod
    def of(cls, key: str, *dfs: DataFrame) -> "Layout":
        """Build a layout with one bucket per shuffle partition and the hot keys across ``dfs``. Runs a Spark job."""
        keys_df = reduce(DataFrame.union, (df.select(key) for df in dfs))
        return cls(
            key,
            int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            find_hot_keys(keys_df, [key]),
        )


@dataclass(frozen=True)
class Bucketed:
    """A stored table split into bucketed rows (``even``) and unbucketed hot-key rows (``crowded``)."""

    layout: Layout
    even: DataFrame
    crowded: DataFrame

    @classmethod
    def write(
        cls, df: DataFrame, folder: str, layout: Layout, distinct: bool = False
    ) -> "Bucketed":
        """Write ``df`` to a new folder with one file per bucket. Deduplicating the buckets needs no extra shuffle."""
        is_hot = layout.hot.holds([layout.key])
        bucketed_df = df.filter(~is_hot).repartition(layout.n_buckets, layout.key)
        hot_df = df.filter(is_hot)
        if distinct:
            bucketed_df = bucketed_df.distinct()
            hot_df = hot_df.distinct()
        with _temporary_table_name(df.sparkSession) as table_name:
            writer = (
                bucketed_df.write.format("parquet")
                .bucketBy(layout.n_buckets, layout.key)
                .sortBy(layout.key)
            )
            writer.option("path", f"{folder}/even").saveAsTable(table_name)
        if layout.hot:
            hot_df.write.parquet(f"{folder}/crowded")
        return cls.read(df.sparkSession, folder, df.schema, layout)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, schema: StructType, layout: Layout
    ) -> "Bucketed":
        """Load a table stored by ``write``, in this or any other session."""
        with _temporary_table_name(spark) as table_name:
            bucket_clause = f"CLUSTERED BY (`{layout.key}`) SORTED BY (`{layout.key}`) INTO {layout.n_buckets} BUCKETS"
            path = f"{folder}/even".replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {bucket_clause} LOCATION '{path}'"
            )
            bucketed_df = spark.table(table_name)
        hot_df = (
            spark.read.schema(schema).parquet(f"{folder}/crowded")
            if layout.hot
            else bucketed_df.limit(0)
        )
        return cls(layout, bucketed_df, hot_df)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join with ``lookup_df``, which must have one row per key, without shuffling the stored rows."""
        key, hot_keys = self.layout.key, self.layout.hot
        joined = self.even.join(lookup_df, key)
        # Safe to broadcast: there are no more hot keys than shuffle partitions.
        return (
            joined.union(
                self.crowded.join(
                    broadcast(lookup_df.filter(hot_keys.holds([key]))), key
                )
            )
            if hot_keys
            else joined
        )


class BucketedTable:
    """A ``Bucketed`` table at ``path`` that is overwritten atomically and keeps its layout in the schema metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._versions = VersionLog(spark, path)

    def replace(self, df: DataFrame, layout: Layout) -> Bucketed:
        """Overwrite the table with the distinct rows of ``df`` and return the stored result."""
        base = self._versions.latest()
        folder = self._versions.new_folder(base)
        stored = Bucketed.write(df, f"{self._path}/{folder}", layout, distinct=True)
        flat_splits = (value for item in layout.hot.pieces.items() for value in item)
        with_metadata = df.withMetadata(
            layout.key,
            {_LAYOUT_KEY: [layout.n_buckets, layout.hot.piece_rows, *flat_splits]},
        )
        self._versions.commit(base, with_metadata.schema, [folder])
        return stored

    def read(self) -> Bucketed:
        """Read the latest version of the table."""
        version = self._versions.latest()
        schema = self._versions.schema(version)
        [key_field] = (field for field in schema if _LAYOUT_KEY in field.metadata)
        n_buckets, rows_per_split, *flat_splits = key_field.metadata[_LAYOUT_KEY]
        layout = Layout(
            key_field.name,
            n_buckets,
            HotKeys(dict(zip(flat_splits[::2], flat_splits[1::2])), rows_per_split),
        )
        return Bucketed.read(
            self._spark, f"{self._path}/{version.folders[0]}", schema, layout
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only tracks bucketing through its catalog. The table is external, so dropping it keeps the files.
    """
    table_name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
