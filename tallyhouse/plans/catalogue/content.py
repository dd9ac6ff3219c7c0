"""Product text normalization and embedding statistics. None of these jobs requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    length,
    lower,
    substring_index,
    when,
)

from tallyhouse.functions.text import (
    count_words,
    normalize_unicode,
    collapse_whitespace,
)
from tallyhouse.functions.vectors import l2_norm, argmax_position, finite_magnitudes
from tallyhouse.sources.catalog import read_table


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase titles and collapse whitespace, adding the first word, title length and description word count."""
    title = col("clean_title")
    return (
        read_table(spark, data_dir, "products")
        .withColumn("clean_title", lower(collapse_whitespace(col("title"))))
        .select(
            "product_id",
            title,
            when(title != "", substring_index(title, " ", 1)).alias("first_word"),
            length(title).alias("title_chars"),
            count_words(col("description")).alias("description_words"),
        )
    )


def normalized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize full product titles and descriptions to Unicode NFKC so that equivalent spellings compare equal."""
    text_columns = ("title", "description")
    title_unchanged, description_unchanged = (
        col(f"{name}_normal").eqNullSafe(col(name)) for name in text_columns
    )
    return (
        read_table(spark, data_dir, "products")
        .withColumns(
            {f"{name}_normal": normalize_unicode(col(name)) for name in text_columns}
        )
        .select(
            "product_id",
            "title_normal",
            "description_normal",
            (~(title_unchanged & description_unchanged)).alias("changed"),
        )
    )


def vector_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile embeddings to detect corruption: dimension, plus count, L2 norm and argmax of the finite magnitudes."""
    magnitudes = col("magnitudes")
    return (
        read_table(spark, data_dir, "embeddings")
        .withColumn("magnitudes", finite_magnitudes(col("embedding")))
        .select(
            "vec_id",
            array_size(magnitudes).alias("n_elements"),
            array_size(array_compact(magnitudes)).alias("n_usable"),
            l2_norm(magnitudes).alias("l2_norm"),
            argmax_position(magnitudes).alias("peak_position"),
        )
    )
