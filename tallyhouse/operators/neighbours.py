"""Approximate nearest neighbour search by cosine similarity over an inverted-file (IVF) index, with measured recall.

Query vectors are deduplicated, and duplicate entries are capped at the number that fit in a result. The quantised codes
in the nearest lists give each query a shortlist, whose vectors are then fetched and reranked by exact cosine similarity.

The number of lists to probe depends on how clustered the vectors are, so a sample of queries is first searched by brute
force. Half of the sample tunes the fraction of lists to probe, and the held-out half measures recall. If recall is too
low, the held-out queries are retried with a wider search. The full query set is then searched once.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, posexplode, size, xxhash64

from tallyhouse.operators.ranking import deduplicate_by_key, top_k
from tallyhouse.operators.shortlists import IndexScan, Shards
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.vector_index import (
    Quantisers,
    VectorIndex,
    iter_unit_vectors_by_dimension,
    filter_valid_vectors,
)
from tallyhouse.sources.workspace import Scratch

_SHORTLIST_FACTOR = 3
# Similarities within this tolerance count as ties, because the ground truth is computed in single precision.
_TIE_TOLERANCE = 2e-6

# Maps a query digest to the (cosine similarity, list number) of each true neighbour, nearest first.
_GroundTruth = dict[str, list[tuple[float, int]]]


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The result ``rows`` of a search, with the fraction of lists probed, the shortlist size and the measured recall."""

    rows: DataFrame
    probed_share: float
    shortlist: int
    recall: float


def nearest_neighbours(
    index: VectorIndex,
    k: int,
    queries: DataFrame | None = None,
    min_recall: float = 0.94,
    sample_size: int = 400,
    shard_bytes: int = 2**23,
) -> NeighbourSearchResult:
    """Find each query's ``k`` nearest entries, as ``vec_id``, ``list_rank``, ``neighbour_id`` and exact ``similarity``.

    ``queries`` has two columns, an id and a vector. If it is omitted, every entry is used as a query and excluded from
    its own results. Only vectors of the same dimension are compared, and a query with fewer than ``k`` such entries
    gets them all. Ties are broken by id. Recall is the fraction of results that are at least as similar as a true
    neighbour, measured on half of the ``sample_size`` sampled queries.
    """
    # An entry's top match is itself, which is excluded from both the results and the recall.
    all_queries, n_self = (
        (index.entries, 1) if queries is None else (filter_valid_vectors(queries), 0)
    )
    with Scratch(all_queries.sparkSession, "neighbours") as scratch:
        corpus = scratch.save(
            top_k(index.entries, ["digest"], ["vec_id"], k + n_self, "copy_no")
        )
        shards = Shards.of(corpus, index.quantisers, shard_bytes)
        unique_queries = (
            corpus.filter(col("copy_no") == 1)
            if n_self
            else scratch.save(deduplicate_by_key(all_queries, "digest"))
        )
        unique_queries = unique_queries.filter(
            size("embedding").isin(list(shards.lists))
        ).select("digest", "embedding")

        sample = unique_queries.orderBy(xxhash64("digest")).limit(sample_size).toArrow()
        ground_truth = {
            digest: matches[n_self:]
            for digest, matches in _compute_ground_truth(
                sample, corpus, k + n_self
            ).items()
        }
        tuning_set = sample[: len(sample) // 2]
        held_out = sample["digest"][len(sample) // 2 :].to_pylist()
        probe_fraction = _share_to_probe(
            tuning_set, ground_truth, index.quantisers, (1 + min_recall) / 2
        )
        scan = IndexScan(
            index.quantisers, shards, probe_fraction, _SHORTLIST_FACTOR * (k + n_self)
        )
        while True:
            trial_results = _search(
                scan,
                unique_queries.filter(col("digest").isin(held_out)),
                corpus,
                k + n_self,
                scratch,
            )
            recall = _compute_recall(trial_results, ground_truth, n_self)
            if recall >= min_recall or scan.shortlist >= shards.most_entries():
                break
            scan = replace(
                scan, share=min(1.0, 1.5 * scan.share), shortlist=3 * scan.shortlist
            )
        results = scratch.keep(
            _search(scan, unique_queries, corpus, k + n_self, scratch)
        )

    neighbours = (
        F.filter("nearest", lambda match: match["neighbour_id"] != col("vec_id"))
        if n_self
        else col("nearest")
    )
    ranked = (
        lookup_join(all_queries.select("vec_id", "digest"), results, ["digest"])
        .select("vec_id", posexplode(F.slice(neighbours, 1, k)).alias("place", "near"))
        .select(
            "vec_id",
            (col("place") + 1).alias("list_rank"),
            "near.neighbour_id",
            "near.similarity",
        )
    )
    return NeighbourSearchResult(ranked, scan.share, scan.shortlist, recall)


def _search(
    scan: IndexScan, queries: DataFrame, corpus: DataFrame, k: int, scratch: Scratch
) -> DataFrame:
    """Return the ``nearest`` array for each ``digest``: its top ``k`` shortlisted vectors by exact cosine similarity."""
    return scan.reranked(
        scratch.save(scan.shortlists(queries, corpus, scratch)), corpus, k
    )


def _compute_ground_truth(sample: pa.Table, corpus: DataFrame, k: int) -> _GroundTruth:
    """Find the exact top ``k`` neighbours of the sampled queries by brute force, one batch of entries at a time."""
    queries_by_dim = {
        vectors.shape[1]: (rows["digest"].to_pylist(), vectors)
        for rows, vectors in iter_unit_vectors_by_dimension(sample)
    }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in iter_unit_vectors_by_dimension(batch):
                digests, query_vectors = queries_by_dim[vectors.shape[1]]
                cosines = query_vectors @ vectors.T
                n_top = min(k, len(vectors))
                top_indices = np.argpartition(-cosines, n_top - 1, axis=1)[:, :n_top]
                columns = {
                    "digest": np.repeat(digests, n_top),
                    "list_no": rows["list_no"].take(top_indices.ravel()),
                }
                yield pa.record_batch(
                    columns
                    | {"cosine": np.take_along_axis(cosines, top_indices, 1).ravel()}
                )

    candidates = corpus.filter(col("n_elements").isin(list(queries_by_dim))).select(
        "list_no", "embedding"
    )
    scored = candidates.mapInArrow(
        score_batches, "digest string, list_no int, cosine float"
    )
    nearest = top_k(scored, ["digest"], [desc("cosine")], k, "place")
    sorted_rows = sorted(
        nearest.select("digest", "place", "cosine", "list_no").collect()
    )
    return {
        digest: [row[2:] for row in rows]
        for digest, rows in groupby(sorted_rows, key=lambda row: row.digest)
    }


def _share_to_probe(
    tuning_set: pa.Table,
    ground_truth: _GroundTruth,
    quantisers: Quantisers,
    coverage: float,
) -> float:
    """Return the smallest fraction of lists, nearest first, that holds a ``coverage`` fraction of the true neighbours."""
    fractions = []
    for rows, vectors in iter_unit_vectors_by_dimension(tuning_set):
        list_ranks = np.argsort(
            quantisers[vectors.shape[1]].lists_by_nearness(vectors), axis=1
        )
        for digest, ranks in zip(rows["digest"].to_pylist(), list_ranks):
            fractions += [
                (ranks[list_no] + 0.5) / len(ranks) if ranks[list_no] else 0.0
                for _, list_no in ground_truth[digest]
            ]
    return float(np.quantile(fractions or [0.0], coverage, method="higher"))


def _compute_recall(
    results: DataFrame, ground_truth: _GroundTruth, n_self: int
) -> float:
    rows = results.select("digest", "nearest.similarity").collect()
    hits = [
        cosine >= ground_truth[digest][-1][0] - _TIE_TOLERANCE
        for digest, cosines in rows
        for cosine in cosines[n_self:]
    ]
    return sum(hits) / len(hits) if hits else 1.0
