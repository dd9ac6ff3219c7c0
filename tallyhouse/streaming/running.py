"""Helpers for running streaming queries and writing their micro-batches exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.increments import filter_new_rows
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.sources.stored import MergeOnReadTable, StoredTable

# Each batch adds a folder to every day partition it touches. More than this many of similar size are compacted to one.
MAX_FOLDERS_PER_LEVEL = 7


def run_streams(store: str, **writers: DataStreamWriter) -> None:
    """Run the streams concurrently over all available input, each resuming from its own checkpoint in ``store``."""
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{store}/progress/{name}"
            )
            queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def write_parquet_stream(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends a stream to Parquet. The sink logs committed files, so readers see each row once."""
    return stream.writeStream.format("parquet").option("path", path)


def read_parquet_output(stream: DataFrame, path: str) -> DataFrame:
    """Read the output that ``write_parquet_stream`` has written for ``stream``."""
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


class StreamingAggregate:
    """A streaming aggregation by ``keys`` whose latest values are upserted into a stored table.

    Spark's state store holds the running aggregates, and each micro-batch writes only the groups it updates.
    """

    def __init__(self, aggregate: DataFrame, path: str, keys: Sequence[str]):
        self._aggregate = aggregate
        self._table = MergeOnReadTable(
            aggregate.sparkSession,
            path,
            lambda df: latest_per_key(df, keys, ["batch_id"]),
            f"{aggregate.schema.toDDL()}, batch_id bigint",
        )

    def writer(self) -> DataStreamWriter:
        """Return the stream writer to pass to ``run_streams``."""
        return self._aggregate.writeStream.outputMode("update").foreachBatch(
            self._write
        )

    def read(self) -> DataFrame:
        """Return the latest value for each group."""
        return self._table.read().drop("batch_id")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            # Spark commits a batch's state only when its rows are computed, so even a replayed batch must run.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.merge(
                batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
            )


class DeduplicatedEventStore:
    """Stores each event of a stream once, partitioned by a ``day`` column that all its duplicates must share.

    Each batch is deduplicated only against the partitions it touches. Duplicates are therefore detected however late
    they arrive, without streaming state that grows with the full history.
    """

    def __init__(self, stream: DataFrame, path: str, day: str):
        self.table = StoredTable(
            stream.sparkSession, path, stream.schema.toDDL(), day_column=day
        )
        self._stream = stream
        self._day = day

    def writer(
        self, on_new_events: Callable[[DataFrame, int], None] | None = None
    ) -> DataStreamWriter:
        """Return the stream writer to pass to ``run_streams``.

        ``on_new_events`` is called with each batch's new events before they are stored. After a failure it may be
        called again with the same events and batch id, so it must be idempotent.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.table.has_batch(batch_id):
                return
            new_events = filter_new_rows(batch_df, self.table, "event_id", self._day)
            if on_new_events is None:
                self.table.append(new_events, batch_id)
            else:
                with cached(new_events):
                    on_new_events(new_events, batch_id)
                    self.table.append(new_events, batch_id)
            self.table.compact_days(MAX_FOLDERS_PER_LEVEL)

        return self._stream.writeStream.foreachBatch(write_batch)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Lineage is preserved, so partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
