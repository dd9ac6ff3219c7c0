"""Content-defined chunking of text, implemented as a UDTF.

A rolling hash of the last 16 bytes is computed at every character, and a chunk starts wherever that hash is the strict
minimum within ``radius`` bytes (Bjørner, Blass and Gurevich, JCSS 2010). A shared passage is therefore split the
same way at any offset, and an edit only moves nearby boundaries. The average chunk size is about twice the radius.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udtf, col, length

_HASH_WINDOW_BYTES = 16
# Repetitive text has no strict local minimum, so a boundary is forced after this many radii.
_MAX_CHUNK_RADII = 16
_BATCH_BYTES = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NO_BOUNDARY = np.iinfo(np.uint32).max


def split_into_chunks(
    df: DataFrame, id_col: str, text_col: str, radius: int = 64
) -> DataFrame:
    """Split ``text_col`` into chunks, returning the integer ``id_col``, ``chunk_no`` (1-based) and ``chunk``.

    Concatenating a row's chunks in order reproduces its text. Null or empty text produces no chunks. Boundaries never
    split a character, and no shuffle is needed.
    """

    @arrow_udtf(returnType="row_id bigint, chunk_no int, chunk string")
    class Chunks:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            """Chunk a batch of texts in sub-batches of about one megabyte."""
            ids = batch.column(0)
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            sub_batch_ids = (
                np.cumsum([len(text) + radius for text in texts]) // _BATCH_BYTES
            )
            for row_indices in np.split(
                np.arange(len(texts)), 1 + np.flatnonzero(np.diff(sub_batch_ids))
            ):
                text_indices, chunk_numbers, chunks = chunk_texts(
                    [texts[i] for i in row_indices], radius
                )
                yield pa.table(
                    {
                        "row_id": ids.take(row_indices[text_indices]),
                        "chunk_no": chunk_numbers,
                        "chunk": chunks,
                    }
                )

    non_empty_df = df.filter(length(text_col) > 0).select(
        col(id_col).cast("bigint"), text_col
    )
    return Chunks(non_empty_df.asTable()).withColumnRenamed("row_id", id_col)


def chunk_texts(
    texts: list[bytes], radius: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Chunk non-empty UTF-8 texts, returning each chunk's text index, 1-based number within that text and content."""
    lengths = np.array(list(map(len, texts)))
    padding = max(radius, _HASH_WINDOW_BYTES)
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_starts = np.cumsum(lengths) - lengths
    is_char_start = data & 0xC0 != 0x80
    # Pad between the concatenated texts so that one text can't affect another's chunk boundaries.
    positions = np.arange(len(data)) + np.repeat(
        padding * np.arange(1, len(texts) + 1), lengths
    )
    padded = np.zeros(positions[-1] + 1 + padding, np.uint8)
    padded[positions] = data
    hashes = np.full(len(padded), _NO_BOUNDARY, np.uint32)
    hashes[positions[is_char_start]] = _rolling_hashes(padded)[positions[is_char_start]]
    window_min = _sliding_window_min(hashes, radius)
    is_boundary = hashes[positions] < np.minimum(
        window_min[positions - radius], window_min[positions + 1]
    )
    is_boundary[text_starts] = True

    bytes_since_boundary = np.arange(len(data)) - np.maximum.accumulate(
        np.where(is_boundary, np.arange(len(data)), 0)
    )
    char_starts = np.flatnonzero(is_char_start)
    split_points = np.flatnonzero(
        bytes_since_boundary % (_MAX_CHUNK_RADII * radius) == 0
    )
    chunk_starts = np.unique(
        char_starts[np.searchsorted(char_starts, split_points, side="right") - 1]
    )
    text_indices = np.searchsorted(text_starts, chunk_starts, side="right") - 1
    chunk_numbers = (
        np.arange(1, len(chunk_starts) + 1)
        - np.searchsorted(chunk_starts, text_starts)[text_indices]
    )
    offsets = np.append(chunk_starts, len(data)).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.string(),
        len(chunk_starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return text_indices, chunk_numbers.astype(np.int32), chunks


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of the byte window ending at each position. Each iteration doubles the window."""
    hashes, span = data.astype(np.uint64), 1
    while span < _HASH_WINDOW_BYTES:
        hashes[span:] += hashes[:-span] * np.uint64(
            pow(int(_HASH_MULTIPLIER), span, 2**64)
        )
        span *= 2
    return (
        (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER >> np.uint64(32)
    ).astype(np.uint32)


def _sliding_window_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of the ``window_size`` values starting at each position."""
    window_min, span = values.copy(), 1
    while step := min(span, window_size - span):
        window_min[:-step] = np.minimum(window_min[:-step], window_min[step:])
        span += step
    return window_min
