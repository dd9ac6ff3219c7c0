"""Deduplicated storage for error stack traces, which are the largest part of the log and highly repetitive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    get_json_object,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)

from tallyhouse.functions.chunks import split_into_chunks
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import Scratch, resolve_store_folder


def archive_traces(
    spark: SparkSession, data_dir: str, store: str | None = None, radius: int = 64
) -> DataFrame:
    """Archive stack traces with chunk-level deduplication and report the chunks shared between traces.

    Traces come from the ``trace`` field of the event properties. The ``chunks`` table stores distinct chunks of about
    twice ``radius`` bytes, and ``recipes`` lists the chunks of each trace; ``restore_traces`` reassembles them.
    Only new events and chunks are appended, so a log can be loaded incrementally or replayed.

    Returns one row per chunk found in at least two traces, with its event count (``n_events``), occurrence count
    (``n_uses``) and the bytes saved by storing it only once (``repeated_bytes``).
    """
    chunks, recipes = _get_trace_tables(
        spark, resolve_store_folder(spark, store, "traces")
    )
    events = read_table(spark, data_dir, "activity_log").filter(
        col("props").contains('"trace"')
    )
    traces = deduplicate_by_key(
        events.select("event_id", get_json_object("props", "$.trace").alias("trace")),
        "event_id",
    )
    new_traces = traces.join(
        recipes.read().filter(col("chunk_no") == 1), "event_id", "left_anti"
    )
    with Scratch(spark, "traces") as scratch:
        digest = substring(unhex(sha2("chunk", 256)), 1, 16)
        trace_chunks = scratch.save(
            split_into_chunks(new_traces, "event_id", "trace", radius).withColumn(
                "digest", digest
            )
        )
        # Write chunks first so that a recipe never references a missing chunk.
        chunks.append(
            trace_chunks.select("digest", "chunk")
            .distinct()
            .join(chunks.read(), "digest", "left_anti")
        )
        recipes.append(trace_chunks.drop("chunk"))
    count_exprs = count_distinct("event_id").alias("n_events"), count("*").alias(
        "n_uses"
    )
    chunk_usage = recipes.read().groupBy("digest").agg(*count_exprs)
    repeated_bytes = ((col("n_uses") - 1) * octet_length("chunk")).alias(
        "repeated_bytes"
    )
    shared_chunks = chunk_usage.filter(col("n_events") > 1).join(
        chunks.read(), "digest"
    )
    return shared_chunks.select("chunk", "n_events", "n_uses", repeated_bytes)


def restore_traces(spark: SparkSession, store: str) -> DataFrame:
    """Reassemble all traces stored by ``archive_traces`` and return ``event_id`` and ``trace``."""
    chunks, recipes = _get_trace_tables(spark, store)
    sorted_chunks = sort_array(collect_list(struct("chunk_no", "chunk")))["chunk"]
    trace_chunks = lookup_join(recipes.read(), chunks.read(), ["digest"])
    return trace_chunks.groupBy("event_id").agg(
        array_join(sorted_chunks, "").alias("trace")
    )


def _get_trace_tables(
    spark: SparkSession, store: str
) -> tuple[StoredTable, StoredTable]:
    return (
        StoredTable(spark, f"{store}/chunks", "digest binary, chunk string"),
        StoredTable(
            spark, f"{store}/recipes", "event_id bigint, chunk_no int, digest binary"
        ),
    )
