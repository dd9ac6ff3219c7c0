"""Count the phrases that extend selected prefixes, over a corpus that is tokenised only once.

The corpus is stored as dictionary-encoded, single-language blocks: ``words`` is a block's vocabulary and ``codes`` is
its text as indices into it. Each pass takes prefix filters, one Bloom filter of phrase hashes per length, and visits
only the positions where every prefix passes its filter. The outcome depends on the phrase alone, so either all of its
occurrences are counted or none are. Hashes only select candidates; ``count_phrases`` groups by the actual words.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    every,
    inline,
    isnotnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from tallyhouse.llm.shingles import is_run_start
from tallyhouse.llm.texts import pack_binary, pieces, release_memory, unpack_binary
from tallyhouse.operators.membership import might_contain

# Each block is a row of about a megabyte, so the Parquet writer must check its buffer sizes after every row.
BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}

# Phrases never span these characters. Each is replaced by the delimiter token, which has code 0.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_DELIMITER_TOKEN = b" . "
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _PHRASE_DELIMITERS,
    string.ascii_lowercase.encode() + b"." * len(_PHRASE_DELIMITERS),
)
_BLOCK_BYTES = 2**22
# Number of hashes a task aggregates at a time, both before and after the shuffle.
_HASHES_AT_ONCE = 2_000_000
_MOST_TASKS = 100_000
_HASH_ROTATION_BITS = 13


@dataclass(frozen=True)
class _Block:
    lang: str
    words: pa.Array | None
    word_hashes: np.ndarray
    codes: np.ndarray

    def follow(
        self, prefix_filters: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the start positions and hashes of the phrases that pass the prefix filters."""
        starts = np.flatnonzero(self.words_in(prefix_filters[0])[self.codes])
        hashes = self.word_hashes[self.codes[starts]]
        yield starts, hashes
        for length, bloom_filter in enumerate(prefix_filters[1:], start=1):
            codes = self.codes[starts + length]
            hashes = self.extended(hashes, codes)
            is_candidate = (codes > 0) & might_contain(bloom_filter, hashes)
            starts = starts[is_candidate]
            hashes = hashes[is_candidate]
            yield starts, hashes

    def words_in(self, words: np.ndarray) -> np.ndarray:
        """Return a mask, indexed by code, of the words that pass a Bloom filter. The delimiter never passes."""
        return np.append(False, might_contain(words, self.word_hashes[1:]))

    def extended(self, hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Extend each phrase hash by one word, consistently with ``phrase_hash``."""
        return (
            hashes << np.uint64(_HASH_ROTATION_BITS)
            | hashes >> np.uint64(64 - _HASH_ROTATION_BITS)
        ) ^ self.word_hashes[codes]


def phrase_hash(lang: Column, words: Column) -> Column:
    """Hash an array of words together with its language."""

    def extend_hash(acc: Column, word: Column) -> Column:
        rotated = shiftleft(acc, _HASH_ROTATION_BITS).bitwiseOR(
            shiftrightunsigned(acc, 64 - _HASH_ROTATION_BITS)
        )
        return rotated.bitwiseXOR(xxhash64(lang, word))

    return aggregate(words, lit(0).cast("bigint"), extend_hash)


def build_word_blocks(texts: DataFrame) -> DataFrame:
    """Encode rows of non-null ``lang`` and ``text`` as blocks. ``counts`` holds each word's frequency in its block."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, "text", _BLOCK_BYTES):
            texts_by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(
                chunk["lang"].to_pylist(),
                chunk["text"].cast(pa.large_binary()).to_pylist(),
            ):
                texts_by_lang.setdefault(lang, []).append(text)
            for lang, lang_texts in texts_by_lang.items():
                joined = (
                    b".".join([b"", *lang_texts, b""])
                    .translate(_NORMALIZATION_TABLE)
                    .replace(b".", _DELIMITER_TOKEN)
                    .strip()
                )
                words = pc.ascii_split_whitespace(
                    pa.array([joined], pa.large_binary()).view(pa.large_string())
                )
                encoded = words.flatten().dictionary_encode()
                codes = encoded.indices.to_numpy()
                n_words = len(encoded.dictionary)
                yield pa.record_batch(
                    {
                        "lang": [lang],
                        "words": pa.ListArray.from_arrays(
                            [0, n_words], encoded.dictionary.cast(pa.string())
                        ),
                        "counts": pa.ListArray.from_arrays(
                            [0, n_words], np.bincount(codes)
                        ),
                        "codes": [codes.astype(np.min_scalar_type(n_words)).tobytes()],
                    }
                )

    return texts.mapInArrow(
        encode_blocks,
        "lang string, words array<string>, counts array<long>, codes binary",
    )


def count_words(blocks: DataFrame) -> DataFrame:
    """Return the ``count`` of each word per ``lang``, with the word in the ``phrase`` column."""
    words = blocks.select("lang", inline(arrays_zip("words", "counts"))).toDF(
        "lang", "phrase", "count"
    )
    return (
        words.filter(col("phrase") != ".")
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
    )


def count_frequent_extensions(
    blocks: DataFrame,
    prefix_filters: Sequence[Broadcast],
    word_filter: Broadcast,
    min_count: int,
    n_occurrences: int,
) -> DataFrame:
    """Return ``hash`` and ``count`` of the frequent phrases that add a word in ``word_filter`` to a full-length prefix.

    Phrases with colliding hashes are counted together, so there are no false negatives. ``n_occurrences`` estimates
    how often the full-length prefixes occur and determines the number of buckets.
    """
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        min(n_partitions, 1 + n_occurrences // 100_000),
        math.ceil(n_occurrences / _HASHES_AT_ONCE),
    )
    bucket_starts = np.arange(n_buckets, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // n_buckets
    )

    def pre_aggregate(buffer: list[np.ndarray]) -> pa.RecordBatch:
        """Return one row per non-empty bucket, with its distinct hashes and their counts."""
        hashes = np.sort(np.concatenate(buffer))
        run_starts = np.flatnonzero(is_run_start(hashes))
        hashes, counts = hashes[run_starts], np.diff(
            run_starts, append=len(hashes)
        ).astype(np.uint32)
        bounds = np.append(np.searchsorted(hashes, bucket_starts), len(hashes))
        columns = {
            "bucket": np.arange(n_buckets, dtype=np.int32),
            "hashes": pack_binary(hashes, bounds),
        }
        return pa.record_batch(
            columns | {"counts": pack_binary(counts, bounds)}
        ).filter(np.diff(bounds) > 0)

    def count_extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [broadcast.value for broadcast in prefix_filters]
        buffer = []
        n_buffered = 0
        for block in _iter_blocks(batches):
            *_, (starts, hashes) = block.follow(filters)
            codes = block.codes[starts + len(filters)]
            buffer.append(
                block.extended(hashes, codes)[block.words_in(word_filter.value)[codes]]
            )
            if (n_buffered := n_buffered + len(buffer[-1])) >= _HASHES_AT_ONCE:
                yield pre_aggregate(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield pre_aggregate(buffer)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        hashes = unpack_binary(bucket["hashes"], np.int64)
        counts = unpack_binary(bucket["counts"], np.uint32)
        order = np.argsort(hashes)
        run_starts = np.flatnonzero(is_run_start(hashes := hashes[order]))
        totals = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
        return pa.table({"hash": hashes[run_starts], "count": totals}).filter(
            totals >= min_count
        )

    partial_counts = _with_hashes(blocks, []).mapInArrow(
        count_extensions, "bucket int, hashes binary, counts binary"
    )
    by_bucket = partial_counts.repartitionById(
        min(n_buckets, max(n_partitions, _MOST_TASKS)), "bucket"
    ).groupBy("bucket")
    return by_bucket.applyInArrow(merge_counts, "hash long, count long")


def count_phrases(blocks: DataFrame, prefix_filters: Sequence[Broadcast]) -> DataFrame:
    """Return ``lang``, ``phrase`` and exact ``count`` for each phrase of two or more words that passes the filters.

    ``is_fragment`` is true if the phrase is always preceded by the same word, or always followed by the same word.
    """

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [broadcast.value for broadcast in prefix_filters]
        for block in _iter_blocks(batches):
            # ID of the phrase starting at each position. Identical phrases of a given length share an ID.
            phrase_ids = block.codes.astype(np.int64)
            for length, (starts, _) in enumerate(block.follow(filters), start=1):
                if length > 1 and len(starts):
                    keys = (
                        phrase_ids[starts] * len(block.words)
                        + block.codes[starts + length - 1]
                    )
                    order = np.argsort(keys)
                    starts = starts[order]
                    is_first = is_run_start(keys[order])
                    phrase_ids[starts] = np.cumsum(is_first)
                    yield _build_phrase_batch(
                        block, starts, np.flatnonzero(is_first), length
                    )

    def has_unique_neighbor(side: str) -> Column:
        """Check that all blocks report the same neighbour. Comparing two hashes avoids a sort-based aggregation."""
        hashes = (xxhash64(side), xxhash64(lit(side), side))
        is_constant = [F.min(hash_col) == F.max(hash_col) for hash_col in hashes]
        return is_constant[0] & is_constant[1] & every(isnotnull(side))

    schema = "lang string, phrase string, count long, before string, after string"
    return (
        _with_hashes(blocks, ["words"])
        .mapInArrow(count_per_block, schema)
        .groupBy("lang", "phrase")
        .agg(
            F.sum("count").alias("count"),
            (has_unique_neighbor("before") | has_unique_neighbor("after")).alias(
                "is_fragment"
            ),
        )
    )


def _build_phrase_batch(
    block: _Block, starts: np.ndarray, run_starts: np.ndarray, length: int
) -> pa.RecordBatch:
    """Build one row per phrase in a block. ``starts`` is grouped by phrase, with groups beginning at ``run_starts``."""

    def get_unique_neighbor(offset: int) -> pa.Array:
        codes = block.codes[starts + offset]
        min_codes = np.minimum.reduceat(codes, run_starts)
        max_codes = np.maximum.reduceat(codes, run_starts)
        return block.words.take(
            pa.array(min_codes, mask=(min_codes == 0) | (min_codes != max_codes))
        )

    words = (
        block.words.take(block.codes[starts[run_starts] + offset])
        for offset in range(length)
    )
    return pa.record_batch(
        {
            "lang": pa.repeat(block.lang, len(run_starts)),
            "phrase": pc.binary_join_element_wise(
                *words, pa.scalar(" ", block.words.type)
            ),
            "count": np.diff(run_starts, append=len(starts)),
            "before": get_unique_neighbor(-1),
            "after": get_unique_neighbor(length),
        }
    )


def _with_hashes(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    hashes = transform("words", lambda word: xxhash64("lang", word))
    return blocks.select("lang", "codes", hashes.alias("word_hashes"), *columns)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for row in range(len(batch)):
            hashes = batch["word_hashes"][row].values.to_numpy().view(np.uint64)
            codes = np.frombuffer(
                batch["codes"][row].as_buffer(), np.min_scalar_type(len(hashes))
            )
            words = (
                batch["words"][row].values if "words" in batch.schema.names else None
            )
            yield _Block(batch["lang"][row].as_py(), words, hashes, codes)
    release_memory()
