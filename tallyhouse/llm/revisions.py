"""Measure each document's similarity to its revised version and to a baseline document.

The baseline is the next document by id, which shows how similar unrelated texts in the corpus are.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    from_json,
    inline,
    lead,
    length,
    lit,
    percentile_approx,
    pmod,
    sha2,
    struct,
    when,
)

from tallyhouse.llm.fingerprints import compare_texts
from tallyhouse.operators.search import count_leading

_SLICES_PER_TASK = 8


def compare_revisions(versions: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and ``edited``, and compute the similarity of ``text`` to ``edited`` and to ``next_text``.

    ``is_decoded`` is true if both differences were fully recovered, in which case the similarities are exact.
    """
    comparisons = compare_texts(col("text"), col("edited"), col("next_text"))
    # Emitting the array from a generator evaluates it once, however often it is referenced.
    vs_edited = col("compared")[0]
    vs_next = col("compared")[1]
    return versions.withColumn("compared", explode(array(comparisons))).select(
        "doc_id",
        length("text").cast("bigint").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        vs_edited["fingerprint"].alias("fingerprint"),
        vs_edited["other_fingerprint"].alias("edited_fingerprint"),
        vs_edited["likeness"].alias("near_edited"),
        vs_next["likeness"].alias("near_next"),
        (vs_edited["is_decoded"] & vs_next["is_decoded"]).alias("is_decoded"),
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` (empty for null) and ``next_text``, by ascending id, nulls last, wrapping around.

    Ties on id are broken by text. Texts are shuffled once, into range slices that each start at an existing id.
    Rows with that boundary id are also replicated to the previous slice, so that its last row has a successor.
    """
    sort_key = coalesce("doc_id", lit(2**63 - 1))
    keyed_df = docs.select(
        "doc_id", sort_key.alias("place"), coalesce("text", lit("")).alias("text")
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = n_partitions * _SLICES_PER_TASK
    quantiles = percentile_approx(
        "place", [index / n_slices for index in range(1, n_slices)], 10 * n_slices
    )
    min_key, split_points = keyed_df.agg(F.min("place"), quantiles).first()
    starts = sorted({min_key or 0, *(split_points or ())})
    starts_col = from_json(lit(str(starts)), "array<bigint>")
    sliced_df = count_leading(
        keyed_df.withColumn("starts", starts_col),
        "slice",
        "starts",
        lambda start: start <= col("place"),
        len(starts),
    )
    primary = struct(col("slice"), lit(False).alias("is_lent"))
    replica = struct(
        (pmod(col("slice") - 2, lit(len(starts))) + 1).alias("slice"),
        lit(True).alias("is_lent"),
    )
    is_slice_start = element_at("starts", col("slice")) == col("place")
    assignments = when(is_slice_start, array(primary, replica)).otherwise(
        array(primary)
    )
    window = Window.partitionBy("slice").orderBy("is_lent", "place", "text")
    return (
        sliced_df.select("doc_id", "place", "text", inline(assignments))
        .repartition(n_partitions, "slice")
        .withColumn("next_text", lead("text").over(window))
        .filter(~col("is_lent"))
        .select("doc_id", "text", "next_text")
    )
