"""Route queries to the shards of an index and merge the per-shard results.

The probes of a shard are distributed across lanes. A lane is one partition with its own replica of the shard's entries,
so a hot shard is served by many tasks. Each task holds the entries in memory and streams the queries. Entries are
replicated in serialized chunks, because shuffling one row per entry and replica would cost more than the search itself.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    isnull,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

_MIN_PROBES_PER_LANE = 256
_CHUNK_BYTES = 2**18

LaneHandler = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_lanes(
    probes: DataFrame,
    entries: DataFrame,
    handler: LaneHandler,
    schema: str,
    max_probes_per_lane: int,
) -> DataFrame:
    """Apply ``handler`` to each lane's entries and its batches of probes.

    Both inputs need a ``shard`` column, and ``probes`` also needs the query's ``digest``. Every lane requires a replica
    of its shard, so only enough lanes are created to use all cores and keep each from greatly exceeding
    ``max_probes_per_lane``. Only the probe count of each shard is collected to the driver.
    """
    spark = probes.sparkSession
    shards, n_probes = (
        np.array(sorted(probes.groupBy("shard").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    probes_per_lane = np.clip(
        math.ceil(n_probes.sum() / spark.sparkContext.defaultParallelism),
        _MIN_PROBES_PER_LANE,
        max_probes_per_lane,
    )
    n_lanes = -(-n_probes // probes_per_lane)
    lane_table = pa.table(
        {
            "shard": shards,
            "first_lane": np.cumsum(n_lanes) - n_lanes,
            "n_lanes": n_lanes,
        }
    )
    lanes = broadcast(spark.createDataFrame(lane_table))
    first_lane = col("first_lane")

    def process_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_batches = []
        for batch in batches:
            chunks = batch["parcel"].drop_null()
            entry_batches += [
                pa.ipc.open_stream(chunk.as_py()).read_next_batch() for chunk in chunks
            ]
            if entry_batches and len(chunks) < len(batch):
                yield from handler(
                    pa.Table.from_batches(entry_batches),
                    chain([batch[len(chunks) :]], batches),
                )

    assigned_lane = first_lane + pmod(xxhash64("digest"), col("n_lanes"))
    all_lanes = explode(sequence(first_lane, first_lane + col("n_lanes") - 1))
    routed_probes = probes.join(lanes, "shard").select(
        *probes.columns, assigned_lane.alias("lane")
    )
    serialized_chunks = entries.sortWithinPartitions("shard").mapInArrow(
        _serialize_shard_chunks, "shard bigint, parcel binary"
    )
    replicated_chunks = serialized_chunks.join(lanes, "shard").select(
        "parcel", all_lanes.alias("lane")
    )
    return (
        routed_probes.unionByName(replicated_chunks, allowMissingColumns=True)
        .repartitionById(max(1, int(n_lanes.sum())), col("lane").cast("int"))
        .sortWithinPartitions(isnull("parcel"))
        .mapInArrow(process_lane, schema)
    )


def merge_top_k_per_query(results: DataFrame, items: Column, k: int) -> DataFrame:
    """Merge the ``items`` arrays of each ``digest`` and return the ``k`` smallest elements, sorted, as ``least``."""
    top_items = F.slice(sort_array(flatten(collect_list(items))), 1, k)
    # A lane emits one result per query, so partial aggregation before the shuffle would gain nothing.
    return results.repartition("digest").groupBy("digest").agg(top_items.alias("least"))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows, treating 0 as 1."""
    max_rows = max(1, max_rows)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def to_list_arrays(
    lengths: np.ndarray, columns: dict[str, np.ndarray]
) -> dict[str, pa.ListArray]:
    """Split each column's values into consecutive lists of the given ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }


def find_run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def _serialize_shard_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize runs of entries from the same shard, each as one binary value in Arrow IPC stream format."""
    for batch in filter(len, batches):
        for chunk in split_batches([batch], len(batch) * _CHUNK_BYTES // batch.nbytes):
            for start, end in pairwise(find_run_boundaries(chunk["shard"].to_numpy())):
                sink = pa.BufferOutputStream()
                entries = pa.table(chunk[start:end]).drop_columns("shard")
                with pa.ipc.new_stream(sink, entries.schema) as writer:
                    writer.write(entries)
                yield pa.record_batch(
                    {
                        "shard": chunk["shard"].slice(start, 1),
                        "parcel": [bytes(sink.getvalue())],
                    }
                )
