"""Nearest-neighbour search and principal component analysis (PCA) of embeddings."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tallyhouse.functions.vectors import is_finite_vector
from tallyhouse.operators.directions import (
    compute_principal_components,
    summarise_vectors,
)
from tallyhouse.operators.neighbours import nearest_neighbours
from tallyhouse.operators.vector_index import VectorIndex, build_vector_index
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import resolve_store_folder


def similar_vectors(
    spark: SparkSession, data_dir: str, store: str | None = None, n_neighbours: int = 10
) -> DataFrame:
    """Build and store a vector index, then find each vector's nearest neighbours by cosine similarity.

    Only nonzero vectors with all elements finite are included, and only vectors of equal dimension are compared. The
    search is approximate, but each ``similarity`` is exact. The search expands until recall on a sample reaches 0.94.
    Each run appends its search parameters and measured recall to the ``searches`` table.
    """
    folder = resolve_store_folder(spark, store, "vector-search")
    index = StoredTable(spark, f"{folder}/index")
    index.replace(
        build_vector_index(
            read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
        )
    )
    result = nearest_neighbours(VectorIndex.open(index.read()), n_neighbours)
    metrics = pa.table(
        {
            "probed_share": [result.probed_share],
            "shortlist": [result.shortlist],
            "recall": [result.recall],
        }
    )
    StoredTable(spark, f"{folder}/searches").append(spark.createDataFrame(metrics))
    return result.rows


def label_axes(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    n_axes: int = 5,
    tolerance: float = 5e-5,
    sketch_width: int = 128,
) -> DataFrame:
    """Store a matrix sketch of each label's vectors and compute the principal components from it.

    Only non-empty vectors with all elements finite are included. They are grouped by label (including null) and
    dimension. A group has at most ``min(n_elements, n_vectors - 1)`` components. Returns one row per element of each
    component, with its ``loading``.

    Each sketch has ``sketch_width`` rows and tracks its approximation error. If the error exceeds ``tolerance`` as a
    fraction of any group's variance, all sketches are rebuilt at four times the width. This can only happen when the
    vector dimension exceeds the sketch width.
    """
    sketches = StoredTable(
        spark, f"{resolve_store_folder(spark, store, 'label-axes')}/summaries"
    )
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    width = max(sketch_width, n_axes)
    while True:
        sketches.replace(summarise_vectors(vectors, ["label"], "embedding", width))
        components = compute_principal_components(sketches.read(), n_axes)
        if components.filter(
            col("variance_error") > tolerance * col("total_variance")
        ).isEmpty():
            break
        width *= 4
    return components.select("*", posexplode("axis").alias("place", "loading")).select(
        *("label", "n_elements", "axis_no"),
        (col("place") + 1).alias("element_no"),
        *("n_vectors", "total_variance", "axis_variance", "loading"),
    )
