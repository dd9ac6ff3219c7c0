"""Shared helpers for the text operators: tokenisation, and running Python over texts in size-bounded chunks."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A word is a maximal run of characters other than the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 2 * 2**20

Kernel = Callable[[pa.Array], Mapping[str, Sequence]]


def extract_words(text: Column) -> Column:
    """Return the words of ``text`` as an array, which is empty for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 for null."""
    # Counting regex matches would put the loop over a text into generated code, which the JVM is slow to compile.
    padded = concat(lit(" "), coalesce(text, lit("")), lit(" "))
    return size(split(padded, r"[\x20\x09-\x0D]+")) - 2


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body and its lambdas reference it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def exclude_columns(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    """Return the ``names`` that are not in ``excluded``, ignoring case as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    while not exclude_columns([name], df.columns):
        name += "_"
    return name


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def pieces(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows holding about ``max_bytes`` of ``column``, or one oversized value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    docs: DataFrame,
    text: str,
    keep: Sequence[str],
    kernel: Kernel,
    output_ddl: str,
    chunk_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to the ``text`` column, returning the ``keep`` columns and the kernel's output for each row.

    ``output_ddl`` is the schema of the kernel's columns, which replace ``keep`` columns of the same name. The kernel
    receives full texts, about ``chunk_bytes`` at a time, with nulls replaced by empty strings. No shuffle is needed.
    """
    output_schema = StructType.fromDDL(output_ddl)
    keep_cols = exclude_columns(keep, output_schema.names)
    # Alias columns by position so that names can't collide and a text column that is also in keep is sent only once.
    input_cols = list(dict.fromkeys([text, *keep_cols]))
    input_df = docs.select(
        *(quoted(name).alias(f"c{index}") for index, name in enumerate(input_cols))
    )
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, "c0", chunk_bytes):
            outputs = kernel(
                pc.fill_null(chunk["c0"], pa.scalar("").cast(chunk["c0"].type))
            )
            columns = [chunk.column(input_cols.index(name)) for name in keep_cols]
            columns += [
                _to_arrow_array(outputs[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(columns, [*keep_cols, *arrow_schema.names])

    return input_df.mapInArrow(
        apply_kernel,
        StructType([*docs.select(*map(quoted, keep_cols)).schema, *output_schema]),
    )


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of non-null strings or binaries, where value i is ``offsets[i]:offsets[i + 1]``."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``values`` with the given ``lengths``. An empty run sums to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values, (np.cumsum(lengths) - lengths)[non_empty], axis=0
        )
    return sums


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack ``values[bounds[i]:bounds[i + 1]]`` into the i-th binary value, which Spark transfers as a single blob."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def unpack_binary(column: pa.ChunkedArray, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Unpack a column built by ``pack_binary`` into one flat array, in row order."""
    return np.concatenate(
        [offsets_and_bytes(chunk)[1] for chunk in column.chunks]
    ).view(dtype)
