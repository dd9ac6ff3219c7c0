"""Incremental top-k nearest neighbour selection, for use inside executor tasks."""

import numpy as np

# A distance matrix of this many floats stays in the CPU cache between being computed and being read.
_DISTANCE_BATCH_SIZE = 2**18


class TopKNeighbours:
    """Track the ``size`` nearest targets for each query vector. Ties go to the earliest target.

    Each query stores the distance of its current k-th neighbour as an upper bound, which prunes most later targets
    in one comparison. The rest are buffered, and the top k are reselected once ``size`` candidates have accumulated.
    """

    def __init__(self, queries: np.ndarray, size: int):
        self._points, self._size = queries, size
        self._bounds = np.full(len(queries), np.inf, np.float32)
        self._keys = _pack_sort_keys(self._bounds, 0)[:, None].repeat(3 * size, axis=1)
        self._n_held = np.full(len(queries), size)

    def offer(
        self, query_indices: np.ndarray, targets: np.ndarray, start_id: int
    ) -> None:
        """Update the queries at ``query_indices`` (ascending) with ``targets``, whose ids begin at ``start_id``."""
        batches = np.array_split(
            query_indices, 1 + len(query_indices) * len(targets) // _DISTANCE_BATCH_SIZE
        )
        half_sq_norms = (targets**2).sum(axis=1) / 2
        candidates = (
            self._within_bounds(batch, targets, half_sq_norms) for batch in batches
        )
        matched_queries, target_indices, distances = map(
            np.concatenate, zip(*candidates)
        )
        counts = np.bincount(matched_queries, minlength=len(self._points))
        self._n_held += counts
        slots = (self._n_held - np.cumsum(counts))[matched_queries] + np.arange(
            len(matched_queries)
        )
        self._keys[matched_queries, slots] = _pack_sort_keys(
            distances, start_id + target_indices
        )

        full_rows = np.flatnonzero(self._n_held >= 2 * self._size)
        self._keys[full_rows] = np.partition(
            self._keys[full_rows], self._size - 1, axis=1
        )
        self._bounds[full_rows], self._n_held[full_rows] = (
            _unpack_sort_keys(self._keys[full_rows, self._size - 1])[0],
            self._size,
        )

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ranking distances and target ids, nearest first. Empty slots have infinite distance."""
        return _unpack_sort_keys(np.sort(self._keys, axis=1)[:, : self._size])

    def _within_bounds(
        self, query_indices: np.ndarray, targets: np.ndarray, half_sq_norms: np.ndarray
    ) -> tuple:
        """Return the query index, target index and distance of pairs below the bound, at most ``size`` per query."""
        distances = self._points[query_indices] @ targets.T
        np.subtract(half_sq_norms, distances, out=distances)
        is_candidate = distances < self._bounds[query_indices, None]
        flat_indices = np.flatnonzero(is_candidate)
        counts = np.diff(
            np.searchsorted(
                flat_indices, np.arange(len(query_indices) + 1) * len(targets)
            )
        )
        if len(overflow_rows := np.flatnonzero(counts > self._size)):
            keys = _pack_sort_keys(distances[overflow_rows], np.arange(len(targets)))
            is_candidate[overflow_rows] = (
                keys < np.partition(keys, self._size, axis=1)[:, [self._size]]
            )
            flat_indices = np.flatnonzero(is_candidate)
        rows, target_indices = np.divmod(flat_indices, len(targets))
        return query_indices[rows], target_indices, distances.ravel()[flat_indices]


def _pack_sort_keys(distances: np.ndarray, ids: np.ndarray | int) -> np.ndarray:
    """Pack float32 distances and 32-bit ids into int64 keys that sort by distance, then by id."""
    return _flip_negative_bits(distances.view(np.int32)).astype(np.int64) << 32 | ids


def _unpack_sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (
        _flip_negative_bits((keys >> 32).astype(np.int32)).view(np.float32),
        keys & 0xFFFFFFFF,
    )


def _flip_negative_bits(bits: np.ndarray) -> np.ndarray:
    return bits ^ (bits >> 31 & 0x7FFFFFFF)
