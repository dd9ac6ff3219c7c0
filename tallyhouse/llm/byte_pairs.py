"""Byte-pair encoding (BPE) and decoding using the vocabulary and merges from a public tokenizer file.

A short word is stored as two contiguous arrays: its token ids and the merge rank of each adjacent pair. Each step
merges the lowest-ranked pair and recomputes only the two neighbouring ranks. The steps are vectorised over the
distinct words in a batch, with one matrix row per word. Scanning for the minimum rank is quadratic in word length,
so very long words use a min-heap to apply the same merges.
"""

import heapq
import json
from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.texts import map_texts, offsets_and_bytes, concat_ranges, run_sums

# Encoding needs about 30x the input size in memory, so it uses smaller batches than other operators.
_BATCH_BYTES = 2**20
_SHORT_WORD_BYTES = 128
_NO_MERGE = np.iinfo(np.uint32).max

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_SYMBOL = {byte: chr(byte) for byte in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(_UNPRINTABLE)
}
_SYMBOL_TO_BYTE = {ord(symbol): byte for byte, symbol in _BYTE_TO_SYMBOL.items()}

# Preprocessing the tokenizer file must specify: NFC, whitespace collapsing and lower-casing, then word splitting.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Printable Latin text is already in NFC, and its character classes and lower-casing are stable across Unicode versions.
_NON_LATIN_PATTERN = r"[^!-~\x{A1}-\x{24F}]"
# An all-letter chunk is one word, unless it contains U+0130, whose lower case ends in a combining mark.
_SINGLE_WORD_PATTERN = r"^[^\PLİ]+$"


class BytePairCodec:
    """BPE codec that matches the tokenizers library for the file at ``path``, without adding special tokens.

    The file must define a lower-casing, byte-level BPE with an end-of-word suffix and no decoder.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        suffix = config["model"].get("end_of_word_suffix")
        pre_tokenizer = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        preprocessing = (config["normalizer"] or {}).get(
            "normalizers"
        ), pre_tokenizer.get("pattern")
        if (
            not suffix
            or config["decoder"]
            or preprocessing != (_NORMALIZERS, {"Regex": _PRETOKENIZE_PATTERN})
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends."
            )
        vocab = model["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)], pa.large_string()
        )
        self._inner_ids = np.array(
            [vocab[_BYTE_TO_SYMBOL[byte]] for byte in range(256)], np.int32
        )
        self._final_ids = np.array(
            [vocab[_BYTE_TO_SYMBOL[byte] + suffix] for byte in range(256)], np.int32
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._special_token = (
            "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        # The library normalises and splits non-Latin text, because the vocabulary was built with its Unicode tables.
        preprocessor_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._preparer = Tokenizer.from_str(json.dumps(preprocessor_config))

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, encoding each distinct ASCII-whitespace-delimited chunk only once."""
        text_chunks = pc.ascii_split_whitespace(texts)
        chunks = text_chunks.flatten().dictionary_encode()
        chunk_words = pa.array(self._words(chunks.dictionary), pa.list_(pa.string()))
        words = chunk_words.flatten().dictionary_encode()
        ids, lengths = self._encode_words(words.dictionary)
        ids, lengths = _gather_runs(
            ids,
            lengths,
            words.indices.to_numpy(),
            chunk_words.value_lengths().to_numpy(),
        )
        ids, lengths = _gather_runs(
            ids,
            lengths,
            chunks.indices.to_numpy(),
            text_chunks.value_lengths().to_numpy(),
        )
        return pa.LargeListArray.from_arrays(
            np.concatenate([[0], np.cumsum(lengths)]), ids
        )

    def decode(self, ids: pa.LargeListArray) -> pa.Array:
        """Decode each id list to space-separated tokens, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten().to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        offsets = np.concatenate(
            [
                [0],
                np.cumsum(
                    run_sums(is_known.astype(np.int64), ids.value_lengths().to_numpy())
                ),
            ]
        )
        tokens = pa.LargeListArray.from_arrays(
            offsets, self._tokens.take(flat_ids[is_known])
        )
        return pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))

    def _words(self, chunks: pa.Array) -> list[list[str]]:
        fallback_mask = pc.match_substring_regex(
            chunks, f"{_NON_LATIN_PATTERN}|{self._special_token}"
        ).to_pylist()
        single_word_mask = pc.match_substring_regex(
            chunks, _SINGLE_WORD_PATTERN
        ).to_pylist()
        find_words = regex.compile(_PRETOKENIZE_PATTERN).findall
        return [
            (
                self._unusual_words(chunk)
                if use_fallback
                else [chunk.lower()] if is_word else find_words(chunk.lower())
            )
            for chunk, use_fallback, is_word in zip(
                chunks.to_pylist(), fallback_mask, single_word_mask
            )
        ]

    def _unusual_words(self, chunk: str) -> list[str]:
        words = []
        for part in regex.split(f"({self._special_token})", chunk):
            if part in self._special:
                words.append(part)
            else:
                splits = self._preparer.pre_tokenizer.pre_tokenize_str(
                    self._preparer.normalizer.normalize_str(part)
                )
                words += [
                    word.translate(_SYMBOL_TO_BYTE).encode("latin-1").decode()
                    for word, _ in splits
                ]
        return words

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        offsets, data = offsets_and_bytes(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = self._inner_ids[data]
        ids[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        # Each word's token ids are written in place, starting at its byte offset.
        for token, token_id in self._special.items():
            if (word_idx := pc.index(words, token).as_py()) >= 0:
                ids[starts[word_idx]], lengths[word_idx] = token_id, 1
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            merged = self._merge_long(ids[starts[word_idx] : offsets[word_idx + 1]])
            (
                ids[starts[word_idx] : starts[word_idx] + len(merged)],
                lengths[word_idx],
            ) = merged, len(merged)
        self._merge_short(
            ids,
            starts,
            lengths,
            np.flatnonzero((lengths == np.diff(offsets)) & (lengths > 1)),
        )
        return ids[concat_ranges(starts, lengths)], lengths

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def _merge_short(
        self,
        flat_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        word_idx: np.ndarray,
    ) -> None:
        """Apply merges to the given words in place. Words are bucketed by length and move down a bucket per merge."""
        buckets = defaultdict(list)
        for length in np.unique(
            lengths[word_idx][lengths[word_idx] <= _SHORT_WORD_BYTES]
        ).tolist():
            indices = word_idx[lengths[word_idx] == length]
            ids = flat_ids[starts[indices][:, None] + np.arange(length)]
            buckets[length].append((indices, ids, self._ranks(ids[:, :-1], ids[:, 1:])))
        while buckets:
            length = max(buckets)
            indices, ids, ranks = map(np.concatenate, zip(*buckets.pop(length)))
            can_merge = ranks.min(axis=1, initial=_NO_MERGE) != _NO_MERGE
            flat_ids[starts[indices[~can_merge]][:, None] + np.arange(length)] = ids[
                ~can_merge
            ]
            lengths[indices[~can_merge]] = length
            if can_merge.any():
                buckets[length - 1].append(
                    (
                        indices[can_merge],
                        *self._merge_once(ids[can_merge], ranks[can_merge]),
                    )
                )

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(ids))
        merge_pos = ranks.argmin(axis=1)
        merged = self._merged_ids[ranks[rows, merge_pos]]
        is_before = np.arange(ranks.shape[1]) < merge_pos[:, None]
        ids = np.where(is_before, ids[:, :-1], ids[:, 1:])
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        ids[rows, merge_pos] = merged
        for boundary in (merge_pos - 1, merge_pos):
            valid_rows = np.flatnonzero((boundary >= 0) & (boundary < ranks.shape[1]))
            cols = boundary[valid_rows]
            ranks[valid_rows, cols] = self._ranks(
                ids[valid_rows, cols], ids[valid_rows, cols + 1]
            )
        return ids, ranks

    def _merge_long(self, word: np.ndarray) -> list[int]:
        ids, end = word.tolist(), len(word)
        prev_pos = list(range(-1, end - 1))
        next_pos = list(range(1, end + 1))
        initial_ranks = self._ranks(word[:-1], word[1:]).tolist()
        heap = [
            (rank, pos, ids[pos], ids[pos + 1])
            for pos, rank in enumerate(initial_ranks)
            if rank != _NO_MERGE
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if ids[pos] != left or next_pos[pos] == end or ids[next_pos[pos]] != right:
                continue
            ids[pos], ids[next_pos[pos]], next_pos[pos] = (
                int(self._merged_ids[rank]),
                -1,
                next_pos[next_pos[pos]],
            )
            if next_pos[pos] < end:
                prev_pos[next_pos[pos]] = pos
            for first, second in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    first >= 0
                    and second < end
                    and (pair := ids[first] << 32 | ids[second]) in self._pairs
                ):
                    heapq.heappush(
                        heap,
                        (self._pairs.get_loc(pair), first, ids[first], ids[second]),
                    )
        return [token_id for token_id in ids if token_id >= 0]


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Encode each full text and return the ``keep`` columns, ``n_tokens``, ``token_ids`` and optionally ``decoded``.

    ``decoded`` is added when ``decode`` is set. Ids are packed as little-endian uint32 so a trainer can memory-map
    them. Null or empty text has no tokens. Duplicate rows are preserved, and output columns replace ``keep`` columns
    of the same name. Empty input gives empty output. Runtime is linear in text length, and O(n log n) for a single
    word of n bytes.
    """

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.encode(texts)
        buffers = [
            None,
            pa.py_buffer(ids.offsets.to_numpy() * 4),
            pa.py_buffer(ids.values.to_numpy().astype("<u4")),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)
        return {
            "n_tokens": ids.value_lengths(),
            "token_ids": packed,
            "decoded": codec.decode(ids) if decode else None,
        }

    added_schema = "n_tokens long, token_ids binary" + ", decoded string" * decode
    return map_texts(docs, text, keep, encode_batch, added_schema, _BATCH_BYTES)


def decode_documents(
    encoded: DataFrame,
    codec: BytePairCodec,
    token_ids: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode packed token ids and return the ``keep`` columns plus ``decoded``, which is empty for null or no ids."""

    def decode_batch(packed: pa.Array) -> dict[str, pa.Array]:
        offsets, data = offsets_and_bytes(packed)
        if (offsets % 4).any():
            raise ValueError(
                f"{token_ids} holds a value that is not a whole number of 32-bit ids."
            )
        ids = pa.LargeListArray.from_arrays(
            offsets // 4, np.frombuffer(data.tobytes(), "<u4")
        )
        return {"decoded": codec.decode(ids)}

    return map_texts(encoded, token_ids, keep, decode_batch, "decoded string")


def _gather_runs(
    values: np.ndarray,
    lengths: np.ndarray,
    indices: np.ndarray,
    group_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the runs of ``values`` at ``indices``, grouped by ``group_sizes``. Return the values and group lengths."""
    starts = np.cumsum(lengths) - lengths
    return values[concat_ranges(starts[indices], lengths[indices])], run_sums(
        lengths[indices], group_sizes
    )
