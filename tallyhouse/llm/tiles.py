"""Per-tile steps of the Jaccard join: prune pairs with a bitmap bound on overlap, then verify by exact intersection.

Every shingle flips one bit of its set's bitmap. A shared shingle flips the same bit in both, so the Hamming distance
of two bitmaps is at most the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).

A tile's ``side`` is 0 when a block is joined with itself, and otherwise -1 or 1 depending on the block.
"""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.shingles import is_run_start
from tallyhouse.llm.texts import pack_binary, concat_ranges, run_sums, unpack_binary

_BITS_PER_SHINGLE = 3
_WORDS_PER_BATCH = 2**20


def bitmap_signatures(hashes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a bitmap per run of ``hashes``. Its 64-bit word count is a power of two, so it folds to smaller widths."""
    widths = _bitmap_widths(lengths)
    bounds = np.append(0, np.cumsum(widths))
    bitmaps = np.zeros(bounds[-1], np.uint64)
    words = hashes >> 6 & np.repeat(widths - 1, lengths)
    np.bitwise_xor.at(
        bitmaps,
        np.repeat(bounds[:-1], lengths) + words,
        np.uint64(1) << (hashes & 63).astype(np.uint64),
    )
    return pack_binary(bitmaps, bounds)


def fold_bitmaps(bitmaps: pa.ChunkedArray, lengths: np.ndarray) -> np.ndarray:
    """XOR-fold the bitmaps of sets with the given ``lengths`` to the smallest width, returning one row per set."""
    widths = _bitmap_widths(lengths)
    n_folds = widths // widths.min()
    return np.bitwise_xor.reduceat(
        unpack_binary(bitmaps, np.uint64).reshape(-1, widths.min()),
        np.cumsum(n_folds) - n_folds,
    )


def prefilter_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return the sets of a tile that appear in at least one candidate pair."""
    return tile.take(np.union1d(*_find_candidate_pairs(tile, min_percent)))


def join_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return each matched set with the minimum ID in its tile-local connected component and its matched doc count."""
    set_ids, sizes, n_shared, n_docs = (
        tile[name].to_numpy() for name in ("number", "size", "n_shared", "n_docs")
    )
    diffs, lengths = _diff_from_majority(
        tile["shingles"].combine_chunks().flatten().to_numpy(), n_shared
    )
    starts = np.cumsum(lengths) - lengths
    roots = set_ids.copy()
    n_links = np.zeros(len(tile), np.int64)
    left_rows, right_rows = _find_candidate_pairs(tile, min_percent)
    run_starts = np.flatnonzero(is_run_start(left_rows))
    for row, candidates in zip(
        left_rows[run_starts], np.split(right_rows, run_starts[1:])
    ):
        row_diff = np.append(
            diffs[starts[row] : starts[row] + lengths[row]], np.iinfo(np.int64).max
        )
        candidate_diffs = diffs[concat_ranges(starts[candidates], lengths[candidates])]
        n_common = run_sums(
            (
                row_diff[np.searchsorted(row_diff, candidate_diffs)] == candidate_diffs
            ).astype(np.int64),
            lengths[candidates],
        )
        overlaps = (
            n_shared[row] + n_shared[candidates] - lengths[row] - lengths[candidates]
        ) // 2 + n_common
        candidates = candidates[
            _meets_threshold(overlaps, sizes[row] + sizes[candidates], min_percent)
        ]
        n_links[row] += n_docs[candidates].sum()
        n_links[candidates] += n_docs[row]
        if (roots[candidates] != roots[row]).any():
            merged_roots = np.union1d(roots[candidates], roots[row])
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"number": set_ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _bitmap_widths(lengths: np.ndarray) -> np.ndarray:
    return np.int64(1) << np.frexp(lengths * _BITS_PER_SHINGLE // 64)[1]


def _meets_threshold(
    overlaps: np.ndarray, summed_sizes: np.ndarray, min_percent: int
) -> np.ndarray:
    return 100 * overlaps >= min_percent * (summed_sizes - overlaps)


def _find_candidate_pairs(
    tile: pa.Table, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted row index pairs that are assigned to this tile and pass the size and bitmap filters."""
    sizes, n_shared, side, is_home = (
        tile[name].to_numpy() for name in ("size", "n_shared", "side", "is_home")
    )
    pairs = np.argwhere(
        np.triu((side[:, None] == -side) & (is_home[:, None] | is_home), k=1)
    )
    bitmaps = fold_bitmaps(tile["bitmap"], n_shared)
    earlier_bits = _membership_bitsets(tile["earlier"].combine_chunks())
    candidates = []
    for batch in np.array_split(
        pairs,
        1 + len(pairs) * (bitmaps.shape[1] + earlier_bits.shape[1]) // _WORDS_PER_BATCH,
    ):
        left, right = (
            batch := batch[
                ~(earlier_bits[batch[:, 0]] & earlier_bits[batch[:, 1]]).any(axis=1)
            ]
        ).T
        min_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        min_distance = np.maximum(
            min_distance, np.abs(n_shared[left] - n_shared[right])
        )
        max_overlap = (n_shared[left] + n_shared[right] - min_distance) // 2
        candidates.append(
            batch[
                _meets_threshold(max_overlap, sizes[left] + sizes[right], min_percent)
            ]
        )
    return tuple(np.concatenate(candidates).T)


def _membership_bitsets(lists: pa.ListArray) -> np.ndarray:
    """Encode each list as a bitset of 64-bit words, with one bit per distinct value across all lists."""
    values, bits = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    bitsets = np.zeros((len(lists), -(-len(values) // 64)), np.uint64)
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    np.bitwise_or.at(
        bitsets, (rows, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64)
    )
    return bitsets


def _diff_from_majority(
    shingles: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each set as a sorted run of its symmetric difference with the shingles that most sets contain.

    This preserves pairwise symmetric differences, and the runs are short within a cluster of near-duplicates.
    """
    values, codes, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    offsets = np.arange(len(lengths)) * len(values)
    majority = (
        offsets[:, None] + np.flatnonzero(2 * frequencies > len(lengths))
    ).ravel()
    rows, codes = np.divmod(
        np.setxor1d(np.repeat(offsets, lengths) + codes, majority, assume_unique=True),
        len(values),
    )
    return codes, np.bincount(rows, minlength=len(lengths))
