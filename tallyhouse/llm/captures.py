"""Build a single index over many WARC files, sorted by URL key and timestamp, using an external merge sort.

The task that reads a file sorts its captures into a run. Boundaries sampled from all runs range-partition the key
space into shards and split each run into small sorted blocks that each belong to one shard. A shard receives its
blocks ordered by first key, which is the order the merge needs them in (Knuth's forecasting). It streams them through
a loser tree, holding about one block per run in memory regardless of shard size. Shards are globally ordered, so a
URL's history is contiguous, and a hot URL with, say, a third of all captures spans many shards.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, size, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.shingles import is_run_start
from tallyhouse.llm.warc import parse_archive
from tallyhouse.sources.workspace import Scratch

# The sort key is the first five capture fields; the last three of these are only tie-breakers.
_SORT_COLUMNS = ("url_key", "captured_at", "record_id", "archive", "offset")
_CAPTURE_SCHEMA = """url_key string, captured_at string, record_id string, archive string, offset long, length long,
    url string, record_type string, payload_bytes long, payload_digest string, page_id long, refers_to long"""

_SAMPLES_PER_SHARD = 16
_MAX_SHARDS = 50_000
_MAX_BLOCK_SIZE = 1024
_URL_PATTERN = re.compile(
    r"://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)([^?#]*)\??([^#]*)"
)

Item = TypeVar("Item")


def url_key(url: str | None) -> str:
    """Canonicalise a URL to a SURT-style sort key, such as ``org,example)/a?x=1&y=2``.

    Lower-cases the URL, sorts its query parameters, and strips the scheme, user info, www, default port and fragment.
    A URL without a host is only lower-cased, and None gives an empty string.
    """
    if not (match := _URL_PATTERN.search(lower_url := (url or "").lower())):
        return lower_url
    host, port, path, query = match.groups()
    key = f"{','.join(reversed(host.split('.')))}{port}){path or '/'}"
    return f"{key}?{'&'.join(sorted(query.split('&')))}" if query else key


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge k sorted runs with log2(k) comparisons per item. The merge is stable: ties go to the earlier run."""
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)

    def precedes(i: int, j: int) -> bool:
        return heads[j] is None or (
            heads[i] is not None and (heads[i], i) < (heads[j], j)
        )

    # Leaves start at index k. Each internal node stores the loser of its comparison and propagates the winner.
    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in reversed(range(1, k)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + k) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def forecast_merge(
    blocks: Iterable[list[tuple[tuple, Item]]], at_once: int
) -> Iterator[list[Item]]:
    """Merge sorted blocks of (key, item) pairs and yield the items in batches. Blocks must be ordered by first key.

    Once ``at_once`` new items have been read, all buffered items that sort before the next block are flushed.
    """

    def merge_buffered(runs: list[list[tuple[tuple, Item]]]) -> list[Item]:
        keys = [
            [(key, run_idx, pos) for pos, (key, _) in enumerate(run)]
            for run_idx, run in enumerate(runs)
        ]
        return [runs[run_idx][pos][1] for _, run_idx, pos in loser_tree_merge(keys)]

    buffered_runs, n_read = [], 0
    for block in blocks:
        if n_read >= at_once:
            ends = [
                bisect_left(run, block[0][0], key=itemgetter(0))
                for run in buffered_runs
            ]
            yield merge_buffered([run[:end] for run, end in zip(buffered_runs, ends)])
            buffered_runs, n_read = [
                run[end:] for run, end in zip(buffered_runs, ends) if end < len(run)
            ], 0
        buffered_runs.append(block)
        n_read += len(block)
    yield merge_buffered(buffered_runs)


def read_capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per WARC file under ``folder``, with its responses and revisits in the sorted array ``captures``.

    Each task holds one file in memory; ``write_archives`` limits the file size. Every payload is validated against
    its digest, and a corrupt file fails the job with its path in the error. An empty folder gives no rows.
    """
    schema = StructType.fromDDL(f"captures array<struct<{_CAPTURE_SCHEMA}>>")
    run_type = to_arrow_type(schema["captures"].dataType)

    def index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    run = sorted(
                        _parse_captures(path, content.as_buffer()),
                        key=lambda capture: capture[: len(_SORT_COLUMNS)],
                    )
                except ValueError as error:
                    raise ValueError(f"{path}: {error}") from error
                yield pa.record_batch({"captures": pa.array([run], run_type)})

    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select("path", "content").mapInArrow(index_files, schema)


def merge_runs(
    runs: DataFrame, captures_per_shard: int = 2_000_000, captures_at_once: int = 50_000
) -> DataFrame:
    """Merge ``runs`` into one row per capture, with ``shard`` and ``position`` giving the URL key and time order.

    Each shard is one sorted output partition. Captures without a URL sort first. Ties on key and time are broken by
    record id, then archive and offset, so duplicate records are preserved. Each task buffers a small multiple of
    ``captures_at_once`` captures.
    """
    with Scratch(runs.sparkSession, "capture-runs") as scratch:
        runs, [n_runs, n_captures] = scratch.save_measured(
            runs, count("*"), F.sum(size("captures"))
        )
        runs = scratch.keep(runs)
    boundaries = _sample_shard_boundaries(runs, n_captures or 0, captures_per_shard)
    block_size = min(1 + captures_at_once // max(n_runs, 1), _MAX_BLOCK_SIZE)

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch["captures"]:
                shards = np.array(
                    [
                        bisect_right(boundaries, key)
                        for key in _to_tuples(run.values, _SORT_COLUMNS)
                    ],
                    np.int32,
                )
                starts = np.flatnonzero(
                    is_run_start(shards) | (np.arange(len(shards)) % block_size == 0)
                )
                blocks = pa.ListArray.from_arrays(
                    np.append(starts, len(shards)), run.values
                )
                yield pa.record_batch({"shard": shards[starts], "captures": blocks})

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(filter(len, batches), None)) is None:
            return
        capture_type = first_batch["captures"].type.value_type
        n_merged = 0
        blocks = (
            block.values
            for batch in chain([first_batch], batches)
            for block in batch["captures"]
        )
        keyed_blocks = (
            list(
                zip(
                    _to_tuples(block, _SORT_COLUMNS),
                    _to_tuples(block, capture_type.names),
                )
            )
            for block in blocks
        )
        for rows in forecast_merge(keyed_blocks, captures_at_once):
            merged = pa.RecordBatch.from_struct_array(pa.array(rows, capture_type))
            merged = merged.append_column(
                "shard", pa.repeat(first_batch["shard"][0], len(merged))
            )
            yield merged.append_column(
                "position",
                pa.array(np.arange(n_merged, n_merged := n_merged + len(merged))),
            )

    blocks = runs.mapInArrow(
        split_into_blocks, f"shard int, captures array<struct<{_CAPTURE_SCHEMA}>>"
    )
    first_key = (col("captures")[0][name] for name in _SORT_COLUMNS)
    by_shard = blocks.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions(*first_key)
    return by_shard.mapInArrow(
        merge_shard, f"{_CAPTURE_SCHEMA}, shard int, position long"
    )


def _parse_captures(path: str, content: memoryview) -> Iterator[tuple]:
    for record in parse_archive(content):
        headers = record.headers
        if (record_type := headers.get("warc-type")) in ("response", "revisit"):
            url = headers.get("warc-target-uri")
            sort_key = (
                url_key(url),
                headers.get("warc-date", ""),
                headers.get("warc-record-id", ""),
                path,
                record.offset,
            )
            yield *sort_key, record.length, url, record_type, *record.payload_summary(), record.page_id, record.refers_to


def _to_tuples(captures: pa.StructArray, fields: Sequence[str]) -> Iterator[tuple]:
    return zip(*(captures.field(name).to_pylist() for name in fields))


def _sample_shard_boundaries(
    runs: DataFrame, n_captures: int, captures_per_shard: int
) -> list[tuple]:
    """Return the lower bound of every shard except the first, estimated from a sample of a few keys per shard."""
    n_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = min(
        max(
            min(n_partitions, n_captures // 1000),
            math.ceil(n_captures / captures_per_shard),
            1,
        ),
        _MAX_SHARDS,
    )
    step = max(1, n_captures // (n_shards * _SAMPLES_PER_SHARD))
    sample_df = (
        runs.select(inline("captures"))
        .select(*_SORT_COLUMNS)
        .filter(xxhash64(*_SORT_COLUMNS[2:]) % step == 0)
    )
    sample = sorted(map(tuple, sample_df.collect()))
    return sorted(
        {
            sample[len(sample) * shard // n_shards]
            for shard in range(1, n_shards)
            if sample
        }
    )
