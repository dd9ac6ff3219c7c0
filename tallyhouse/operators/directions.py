"""Mergeable vector summaries and the principal components computed from them.

A summary is a Frequent Directions sketch (Ghashami, Liberty, Phillips and Woodruff, SIAM J. Comput. 2016) of the
mean-centred vectors: a small matrix that underestimates the scatter along any direction by at most ``error``. The
error is 0 if the vector dimension is at most the sketch width. Each task summarises the groups that it reads, and the
summaries are merged by tree aggregation, so vectors are never shuffled and no group is gathered into a single task.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from tallyhouse.sources.workspace import Scratch

# The number of summaries merged at a time, and the number of sketch values a task buffers before flushing.
_FAN_IN = 16
_MAX_BUFFERED_VALUES = 2**23
_VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Summary:
    """The ``mean``, exact ``scatter`` (sum of squared distances from the mean) and sketch of ``count`` vectors."""

    count: int
    scatter: float
    error: float
    mean: np.ndarray
    sketch: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Summary":
        """Build an exact summary of the rows of a matrix. The sketch is as large as the input until it is merged."""
        centred = vectors - (mean := vectors.mean(axis=0, dtype=np.float64))
        return cls(len(vectors), float((centred**2).sum()), 0.0, mean, centred)

    @classmethod
    def merged(cls, parts: Sequence["Summary"], width: int) -> "Summary":
        """Merge ``parts`` into one summary with at most ``width`` sketch rows. Its error is at most scatter / width."""
        counts = np.array([part.count for part in parts])
        means = np.stack([part.mean for part in parts])
        mean = means[0] + counts @ (means - means[0]) / counts.sum()
        mean_offsets = np.sqrt(counts)[:, None] * (means - mean)
        sketch = np.vstack([mean_offsets, *(part.sketch for part in parts)])
        shrinkage = 0.0
        if min(sketch.shape) <= width:
            sketch = np.linalg.qr(sketch, mode="r")
        else:
            _, singular_values, directions = np.linalg.svd(sketch, full_matrices=False)
            shrinkage = singular_values[width] ** 2
            sketch = (
                np.sqrt((singular_values[:width] ** 2 - shrinkage).clip(min=0))[:, None]
                * directions[:width]
            )
        scatter = sum(part.scatter for part in parts) + (mean_offsets**2).sum()
        return cls(
            int(counts.sum()),
            scatter,
            sum(part.error for part in parts) + shrinkage,
            mean,
            sketch,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Summary":
        """Deserialize a summary produced by ``to_bytes``."""
        (count, scatter, error, n_elements), values = np.split(
            np.frombuffer(data, "<f8"), [4]
        )
        rows = values.reshape(-1, int(n_elements))
        return cls(int(count), scatter, error, rows[0], rows[1:])

    def to_bytes(self) -> bytes:
        """Serialize the summary as little-endian doubles."""
        header = [self.count, self.scatter, self.error, len(self.mean)]
        return (
            np.concatenate([header, self.mean, self.sketch.ravel()])
            .astype("<f8")
            .tobytes()
        )


def summarise_vectors(
    df: DataFrame, keys: Sequence[str], vector_col: str, width: int
) -> DataFrame:
    """Return ``keys``, ``n_elements`` and a ``summary`` per key and vector length. Vectors must not contain nulls."""
    keyed_vectors = df.select(
        *keys, size(vector_col).alias("n_elements"), col(vector_col).alias("vector")
    )
    group_cols = keyed_vectors.columns[:-1]

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: dict[tuple, Summary] = {}
        for batch in batches:
            schema = batch.select(group_cols).schema.append(
                pa.field("summary", pa.binary())
            )
            for key, vectors in _iter_group_matrices(batch, group_cols):
                buffer[key] = Summary.merged(
                    [Summary.of(vectors), *([buffer[key]] if key in buffer else [])],
                    width,
                )
            if (
                sum(summary.sketch.size for summary in buffer.values())
                > _MAX_BUFFERED_VALUES
            ):
                yield _summaries_to_batch(buffer, schema)
                buffer = {}
        if buffer:
            yield _summaries_to_batch(buffer, schema)

    @arrow_udf(BinaryType())
    def merge(summaries: pa.Array) -> bytes:
        return Summary.merged(
            list(map(Summary.from_bytes, summaries.to_pylist())), width
        ).to_bytes()

    with Scratch(df.sparkSession, "vector-summaries") as scratch:
        summaries = scratch.save(
            keyed_vectors.mapInArrow(
                summarise_partition,
                f"{keyed_vectors.select(group_cols).schema.toDDL()}, summary binary",
            )
        )
        n_branches = (
            summaries.groupBy(group_cols).count().agg(F.max("count")).first()[0] or 1
        )
        row_id_cols = ("_metadata.file_path", "_metadata.row_index")
        summaries = summaries.withColumn(
            "branch", pmod(xxhash64(*row_id_cols), lit(n_branches))
        )
        while n_branches > 1:
            parent_branch = call_function("div", col("branch"), lit(_FAN_IN)).alias(
                "branch"
            )
            summaries = summaries.groupBy(*group_cols, parent_branch).agg(
                merge("summary").alias("summary")
            )
            n_branches = -(-n_branches // _FAN_IN)
        return scratch.keep(summaries.drop("branch"))


def compute_principal_components(summaries: DataFrame, n_axes: int) -> DataFrame:
    """Expand each ``summary`` into one row per principal component: the top ``n_axes``, or as many as it has.

    Adds ``axis_no`` (1-based), ``n_vectors``, the sample variances ``total_variance`` and ``axis_variance``,
    ``variance_error`` (the maximum underestimate of the latter) and ``axis`` (largest-magnitude element positive).
    """
    passthrough_schema = summaries.drop("summary").schema

    def expand_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, serialized in enumerate(batch["summary"]):
                summary = Summary.from_bytes(serialized.as_py())
                if n_components := min(n_axes, len(summary.sketch), summary.count - 1):
                    repeated = batch.select(passthrough_schema.names).take(
                        [row_index] * n_components
                    )
                    yield pa.record_batch(
                        dict(zip(passthrough_schema.names, repeated.columns))
                        | _compute_components(summary, n_components)
                    )

    stats_ddl = "axis_no int, n_vectors bigint, total_variance double, axis_variance double, variance_error double"
    return summaries.mapInArrow(
        expand_summaries,
        f"{passthrough_schema.toDDL()}, {stats_ddl}, axis array<double>",
    )


def _iter_group_matrices(
    batch: pa.RecordBatch, group_cols: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    indexed = pa.table(batch.select(group_cols)).append_column(
        "place", [np.arange(len(batch))]
    )
    for row in (
        indexed.group_by(group_cols, use_threads=False)
        .aggregate([("place", "list")])
        .to_pylist()
    ):
        vectors = (
            pc.list_flatten(batch["vector"].take(row["place_list"]))
            .to_numpy()
            .reshape(-1, row["n_elements"])
        )
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            yield tuple(row[name] for name in group_cols), vectors[
                start : start + _VECTOR_BATCH_SIZE
            ]


def _summaries_to_batch(
    summaries: dict[tuple, Summary], schema: pa.Schema
) -> pa.RecordBatch:
    rows = (
        dict(zip(schema.names, (*key, summary.to_bytes())))
        for key, summary in summaries.items()
    )
    return pa.RecordBatch.from_pylist(list(rows), schema)


def _compute_components(summary: Summary, n_axes: int) -> dict[str, Sequence]:
    _, singular_values, axes = np.linalg.svd(summary.sketch, full_matrices=False)
    degrees_of_freedom = summary.count - 1
    return {
        "axis_no": np.arange(1, n_axes + 1, dtype=np.int32),
        "n_vectors": [summary.count] * n_axes,
        "total_variance": [summary.scatter / degrees_of_freedom] * n_axes,
        "axis_variance": singular_values[:n_axes] ** 2 / degrees_of_freedom,
        "variance_error": [summary.error / degrees_of_freedom] * n_axes,
        "axis": [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:n_axes]],
    }
