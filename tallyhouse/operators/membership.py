"""Bounded-size Bloom filters, and a join that uses one to prefilter rows before the shuffle.

Each hash sets four bits of one 64-bit word, so a filter is built by an ordinary aggregation and tested with one lookup.
Its size is capped at ``MAX_WORDS`` words. Beyond roughly ten million hashes the false positive rate keeps rising, which
affects performance but not correctness.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
)

from tallyhouse.operators.skew import is_broadcastable, key_hash, lookup_join
from tallyhouse.sources.workspace import materialize

MAX_WORDS = 2**20

_HASHES_PER_WORD = 3
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24
_WORD = "_bloom_word"
_BITS = "_bloom_bits"
_PASSES = "_bloom_passes"


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a DataFrame of its non-zero words."""

    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, hashes: DataFrame, n_hashes: int) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of approximately ``n_hashes`` 64-bit hashes."""
        n_words = min(1 + n_hashes // _HASHES_PER_WORD, MAX_WORDS)
        value = col("hash")
        by_word = hashes.toDF("hash").groupBy(_word_index(value, n_words).alias(_WORD))
        return cls(by_word.agg(bit_or(_bit_mask(value)).alias(_BITS)), n_words)

    def mark(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add ``output_col``, which is true if the hash ``value`` is in the filter. False positives are possible."""
        joined = df.join(
            broadcast(self.words),
            _word_index(value, self.n_words) == col(_WORD),
            "left",
        )
        is_match = col(_BITS).bitwiseAND(_bit_mask(value)).eqNullSafe(_bit_mask(value))
        return joined.withColumn(output_col, is_match).drop(_WORD, _BITS)

    def to_array(self) -> np.ndarray:
        """Collect the filter into a dense array of at most 8 MB, for use with ``might_contain``."""
        table = self.words.toArrow()
        words = np.zeros(self.n_words, np.uint64)
        words[table[_WORD].to_numpy()] = table[_BITS].to_numpy().view(np.uint64)
        return words


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test an array of hashes for membership inside a task. This is the NumPy equivalent of ``BloomFilter.mark``."""
    hashes = hashes.view(np.uint64)
    selected_words = words[
        ((hashes >> np.uint64(_WORD_SHIFT)) % np.uint64(len(words))).view(np.int64)
    ]
    bits = (
        selected_words >> (hashes >> np.uint64(shift) & np.uint64(63))
        for shift in _BIT_SHIFTS
    )
    return reduce(np.bitwise_and, bits, np.uint64(1)).astype(bool)


def bloom_filter_join(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup_join`` of large ``facts`` with a low match rate against a materialized ``table``.

    If the table is too large to broadcast, a Bloom filter of its join keys is broadcast instead, and only the facts
    that pass it are shuffled. In that case, join types that keep unmatched rows scan ``facts`` twice.
    """
    if facts.select(*on).dtypes != table.select(*on).dtypes:
        raise TypeError(
            f"The join columns {list(on)} must have the same types on both sides."
        )
    if is_broadcastable(table):
        return facts.join(table, list(on), how)
    key_filter = BloomFilter.of(table.select(key_hash(on)), table.count())
    flagged = BloomFilter(
        materialize(key_filter.words, "key-filter"), key_filter.n_words
    ).mark(facts, _PASSES, key_hash(on))
    joined = lookup_join(flagged.filter(_PASSES).drop(_PASSES), table, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        flagged.filter(~col(_PASSES)).drop(_PASSES), allowMissingColumns=True
    )


def _word_index(value: Column, n_words: int) -> Column:
    return shiftrightunsigned(value, _WORD_SHIFT) % n_words


def _bit_mask(value: Column) -> Column:
    positions = (
        shiftrightunsigned(value, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    return reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in positions
        ),
    )
