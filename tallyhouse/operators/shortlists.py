"""Approximate nearest-neighbour search: scan a vector index's codes for candidates, then rerank them exactly.

Adjacent inverted lists are packed into shards of bounded size, and an oversized list is split across several. A query
is sent once to the codes of each shard in which it probes a list, and once to the vectors of each shard that holds one
of its candidates. Query-entry pairs are only materialised inside tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    arrays_zip,
    broadcast,
    col,
    explode,
    pmod,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.functions.nearest import TopKNeighbours
from tallyhouse.operators.lanes import (
    to_list_arrays,
    merge_top_k_per_query,
    map_lanes,
    find_run_boundaries,
    split_batches,
)
from tallyhouse.operators.vector_index import Quantisers, iter_unit_vectors_by_dimension
from tallyhouse.sources.workspace import Scratch

_PROBES_PER_SCAN = 32_768
# A shard's vectors are eight times the size of its codes, so each replica serves eight times as many queries.
_PROBES_PER_RANKING = 8 * _PROBES_PER_SCAN
_QUERY_BATCH_SIZE = 1024
_CODE_BATCH_SIZE = 2048
_MAX_VALUES_PER_BATCH = 2**20


@dataclass(frozen=True)
class Shards:
    """Shard layout: the entry count, first shard and shard count of each inverted list, by vector dimension."""

    lists: dict[int, np.ndarray]

    @classmethod
    def of(
        cls, entries: DataFrame, quantisers: Quantisers, shard_bytes: int
    ) -> "Shards":
        """Pack the inverted lists of ``entries`` into shards, in list order. Only the list sizes are collected."""
        list_sizes = sorted(entries.groupBy("n_elements", "list_no").count().collect())
        lists, shard = {}, -1
        for n_elements, group in groupby(list_sizes, key=itemgetter(0)):
            lists[n_elements] = np.zeros(
                (len(quantisers[n_elements].centres), 3), np.int64
            )
            capacity = max(1, shard_bytes // (8 + n_elements // 2))
            remaining = 0
            for _, list_no, size in group:
                n_shards = math.ceil(size / capacity)
                if size > remaining:
                    shard, remaining = shard + n_shards, capacity
                lists[n_elements][list_no], remaining = (
                    size,
                    shard + 1 - n_shards,
                    n_shards,
                ), remaining - size
        return cls(lists)

    def most_entries(self) -> int:
        """Return the entry count of the most common vector dimension."""
        return max(
            (int(layout[:, 0].sum()) for layout in self.lists.values()), default=0
        )

    def place(self, entries: DataFrame) -> DataFrame:
        """Assign each entry to a ``shard``."""
        rows = [
            (n, list_no, *layout[1:])
            for n, lists in self.lists.items()
            for list_no, layout in enumerate(lists)
        ]
        table = pa.table(
            list(np.array(rows, np.int32).reshape(-1, 4).T),
            ["n_elements", "list_no", "first", "n"],
        )
        joined = entries.join(
            broadcast(entries.sparkSession.createDataFrame(table)),
            ["n_elements", "list_no"],
        )
        return joined.withColumn(
            "shard", col("first") + pmod(xxhash64("vec_id"), col("n"))
        )


@dataclass(frozen=True)
class IndexScan:
    """Index search that probes the nearest ``share`` of the lists, or more if needed to reach ``shortlist`` entries."""

    quantisers: Quantisers
    shards: Shards
    share: float
    shortlist: int

    def shortlists(
        self, queries: DataFrame, entries: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return each query's ``digest`` and ``embedding``, with its candidate ``ids`` and their ``shards``."""
        schema = (
            "digest string, embedding array<float>, probes binary, shards array<bigint>"
        )
        routed = scratch.save(queries.mapInArrow(self._route, schema))
        shard_queries = routed.select(
            explode("shards").alias("shard"), "digest", "embedding", "probes"
        )
        codes = self.shards.place(entries).select("shard", "list_no", "vec_id", "code")
        schema = (
            "digest string, shard bigint, remoteness array<float>, ids array<bigint>"
        )
        candidates = map_lanes(
            shard_queries, codes, self._scan, schema, _PROBES_PER_SCAN
        )
        items = arrays_zip(
            "remoteness", "ids", array_repeat("shard", F.size("ids")).alias("shards")
        )
        merged = merge_top_k_per_query(candidates, items, self.shortlist).select(
            "digest", "least.ids", "least.shards"
        )
        return merged.join(routed.select("digest", "embedding"), "digest")

    def reranked(self, shortlists: DataFrame, entries: DataFrame, k: int) -> DataFrame:
        """Rerank the saved ``shortlists`` by exact cosine similarity; return the ``k`` ``nearest`` per ``digest``."""
        ids_in_shard = F.filter("ids", lambda _, i: col("shards")[i] == col("shard"))
        shard_queries = shortlists.withColumn(
            "shard", explode(array_distinct("shards"))
        )
        shard_queries = shard_queries.select(
            "shard", "digest", "embedding", ids_in_shard.alias("ids")
        )
        vectors = self.shards.place(entries).select("shard", "vec_id", "embedding")
        schema = "digest string, negated_cosines array<double>, ids array<bigint>"
        scored = map_lanes(
            shard_queries, vectors, self._score, schema, _PROBES_PER_RANKING
        )
        ranked = merge_top_k_per_query(scored, arrays_zip("negated_cosines", "ids"), k)
        nearest = transform(
            "least",
            lambda x: struct(
                x.ids.alias("neighbour_id"), (-x.negated_cosines).alias("similarity")
            ),
        )
        return ranked.select("digest", nearest.alias("nearest"))

    def _route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each query's ``probes``, a bitmap of the lists it probes, and the ``shards`` that hold those lists."""
        for rows, unit_vectors in (
            group
            for batch in split_batches(batches, _QUERY_BATCH_SIZE)
            for group in iter_unit_vectors_by_dimension(batch)
        ):
            sizes, first_shards, n_shards = self.shards.lists[unit_vectors.shape[1]].T
            order = self.quantisers[unit_vectors.shape[1]].lists_by_nearness(
                unit_vectors
            )
            is_near = np.arange(len(sizes)) < math.ceil(self.share * len(sizes))
            is_needed = np.cumsum(sizes[order], axis=1) - sizes[order] < self.shortlist
            is_probed = np.empty(order.shape, bool)
            np.put_along_axis(is_probed, order, is_near | is_needed, axis=1)

            lists, shards = _expand_ranges(first_shards, n_shards)
            starts = find_run_boundaries(shards)[:-1]
            is_shard_probed = np.logical_or.reduceat(
                is_probed[:, lists], starts, axis=1
            )
            probes = pa.array(
                map(bytes, np.packbits(is_probed, axis=1, bitorder="little")),
                pa.binary(),
            )
            probed_shards = to_list_arrays(
                is_shard_probed.sum(axis=1),
                {"shards": shards[starts][np.nonzero(is_shard_probed)[1]]},
            )
            yield pa.record_batch(
                dict(zip(rows.schema.names, rows.columns))
                | {"probes": probes}
                | probed_shards
            )

    def _scan(
        self, entries: pa.Table, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top candidates from the codes of the lists it probes in one shard."""
        entries = entries.sort_by([("list_no", "ascending"), ("vec_id", "ascending")])
        ids = entries["vec_id"].to_numpy()
        lists = entries["list_no"].to_numpy()
        codes = _to_byte_matrix(entries["code"])
        for queries in split_batches(
            query_batches, _MAX_VALUES_PER_BATCH // (self.shortlist + codes.shape[1])
        ):
            [(_, unit_vectors)], probes = iter_unit_vectors_by_dimension(
                queries
            ), _to_byte_matrix(queries["probes"])
            quantiser = self.quantisers[unit_vectors.shape[1]]
            top_k = TopKNeighbours(unit_vectors, self.shortlist)
            for first, end in pairwise(find_run_boundaries(lists)):
                list_no = int(lists[first])
                query_indices = np.flatnonzero(
                    probes[:, list_no // 8] & (1 << list_no % 8)
                )
                for start in (
                    range(first, end, _CODE_BATCH_SIZE) if len(query_indices) else ()
                ):
                    top_k.offer(
                        query_indices,
                        quantiser.decode(list_no, codes[start:end][:_CODE_BATCH_SIZE]),
                        start,
                    )
            distances, positions = top_k.result()
            is_filled = np.isfinite(distances)
            candidates = to_list_arrays(
                is_filled.sum(axis=1),
                {"remoteness": distances[is_filled], "ids": ids[positions[is_filled]]},
            )
            yield pa.record_batch(
                {"digest": queries["digest"], "shard": queries["shard"]} | candidates
            )

    def _score(
        self, entries: pa.Table, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's cosine similarity to its candidates in one shard, negated to sort nearest first."""
        ids = entries["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(entries)
        id_order = np.argsort(ids)
        sorted_ids = np.sort(ids)
        norms = np.concatenate(
            [
                _row_norms(chunk)
                for chunk in np.array_split(
                    vectors, 1 + vectors.size // _MAX_VALUES_PER_BATCH
                )
            ]
        )
        for queries in split_batches(
            query_batches, _MAX_VALUES_PER_BATCH // (self.shortlist * vectors.shape[1])
        ):
            query_vectors, candidate_ids = (
                _to_embedding_matrix(queries),
                queries["ids"].flatten().to_numpy(),
            )
            first, end = (
                np.searchsorted(sorted_ids, candidate_ids, side)
                for side in ("left", "right")
            )
            matched, positions = _expand_ranges(first, end - first)
            query_indices = np.repeat(
                np.arange(len(query_vectors)), queries["ids"].value_lengths()
            )[matched]
            entry_indices = id_order[positions]
            cosines = (
                _row_dot_products(query_vectors[query_indices], vectors[entry_indices])
                / _row_norms(query_vectors)[query_indices]
                / norms[entry_indices]
            )
            scores = {
                "negated_cosines": -cosines.clip(-1, 1),
                "ids": ids[entry_indices],
            }
            lengths = np.bincount(query_indices, minlength=len(query_vectors))
            yield pa.record_batch(
                {"digest": queries["digest"]} | to_list_arrays(lengths, scores)
            )


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two parallel arrays: the range index and the value of each element."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return range_indices, (starts - np.cumsum(lengths) + lengths)[
        range_indices
    ] + np.arange(len(range_indices))


def _to_byte_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )


def _to_embedding_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["embedding"])).reshape(len(rows), -1)


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return row-wise float64 dot products, summed in order from zero so equal vectors tie exactly in any task."""
    products = np.multiply(left, right, dtype=np.float64)
    return 0.0 + np.cumsum(products, axis=1, out=products)[:, -1]


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(_row_dot_products(vectors, vectors))
