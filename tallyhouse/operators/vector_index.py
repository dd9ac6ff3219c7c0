"""An inverted-file index of product-quantised vectors (IVF-PQ), stored as a single table.

The table has one row per vector, with its inverted list, its code and the vector itself, and one row per dimension with
the quantiser. A single commit therefore replaces both, and scanning the codes reads an eighth of the vectors' size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, exists, isnotnull, lit, size, xxhash64

from tallyhouse.functions.quantisers import MIN_SAMPLE_SIZE, Quantiser, l2_normalize
from tallyhouse.functions.vectors import is_finite_vector
from tallyhouse.operators.skew import hash_sample

_ENTRY_SCHEMA = "vec_id bigint, digest string, embedding array<float>, n_elements int, list_no int, code binary"


@dataclass(frozen=True)
class Quantisers:
    """One quantiser per vector dimension, broadcast as bytes. The cap on the training sample bounds their size."""

    stored: Broadcast

    def __getitem__(self, n_elements: int) -> Quantiser:
        serialised = self.stored.value.get(n_elements)
        return (
            Quantiser.from_bytes(n_elements, serialised)
            if serialised
            else Quantiser.unfitted(n_elements)
        )


@dataclass(frozen=True)
class VectorIndex:
    """The ``entries`` of an index, in which equal vectors share a 128-bit ``digest``, and its ``quantisers``."""

    entries: DataFrame
    quantisers: Quantisers

    @classmethod
    def open(cls, table: DataFrame) -> "VectorIndex":
        """Load the index from a table built by ``build_vector_index``. Only the quantisers are collected."""
        serialised = dict(
            table.filter(isnotnull("quantiser"))
            .select("n_elements", "quantiser")
            .collect()
        )
        entries = table.filter(isnotnull("vec_id")).drop("quantiser")
        return cls(
            entries, Quantisers(table.sparkSession.sparkContext.broadcast(serialised))
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``digest`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector."""
    embedding = col("embedding")
    digest = concat_ws(
        ":", *(F.hex(xxhash64(lit(seed), embedding)) for seed in range(2))
    )
    return (
        vectors.toDF("vec_id", "embedding")
        .withColumn("embedding", embedding.cast("array<float>"))
        .filter(
            isnotnull("vec_id")
            & is_finite_vector(embedding)
            & exists(embedding, lambda element: element != 0)
        )
        .select(col("vec_id").cast("bigint"), digest.alias("digest"), embedding)
    )


def build_vector_index(
    vectors: DataFrame, max_training_values: int = 2**23
) -> DataFrame:
    """Build the index table from the valid rows of ``vectors``, whose two columns are a unique id and a float array.

    Each vector dimension has its own inverted lists. They are trained on a hash sample of distinct vectors with about
    ``max_training_values`` elements in total.
    """
    spark = vectors.sparkSession
    valid_vectors = filter_valid_vectors(vectors)
    fraction = min(
        1.0,
        max_training_values
        / (valid_vectors.agg(F.sum(size("embedding"))).first()[0] or 1),
    )
    sample = (
        valid_vectors.filter(hash_sample(["digest"], fraction))
        .drop("vec_id")
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    fitted = {
        unit_vectors.shape[1]: Quantiser.fit(
            unit_vectors, len(unit_vectors) / fraction
        ).to_bytes()
        for _, unit_vectors in iter_unit_vectors_by_dimension(sample)
        if len(unit_vectors) >= MIN_SAMPLE_SIZE
    }
    quantisers = Quantisers(spark.sparkContext.broadcast(fitted))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, unit_vectors in iter_unit_vectors_by_dimension(batch):
                lists, codes = quantisers[unit_vectors.shape[1]].encode(unit_vectors)
                index_columns = {
                    "n_elements": np.full(len(rows), unit_vectors.shape[1], np.int32),
                    "list_no": lists.astype(np.int32),
                    "code": list(map(bytes, codes)),
                }
                yield pa.record_batch(
                    dict(zip(rows.schema.names, rows.columns)) | index_columns
                )

    models = pa.table(
        {
            "n_elements": pa.array(fitted, pa.int32()),
            "quantiser": pa.array(fitted.values(), pa.binary()),
        }
    )
    entries = valid_vectors.mapInArrow(encode, _ENTRY_SCHEMA).sortWithinPartitions(
        "n_elements", "list_no"
    )
    return entries.unionByName(spark.createDataFrame(models), allowMissingColumns=True)


def iter_unit_vectors_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[pa.RecordBatch | pa.Table, np.ndarray]]:
    """Group rows by ``embedding`` dimension, and yield each group with a matrix of its L2-normalised vectors."""
    dimensions = np.asarray(pc.list_value_length(rows["embedding"]))
    for dimension in np.unique(dimensions):
        group = rows.filter(dimensions == dimension)
        yield group, l2_normalize(
            np.asarray(pc.list_flatten(group["embedding"])).reshape(-1, dimension)
        )
