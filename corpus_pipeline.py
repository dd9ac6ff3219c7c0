"""Turn raw documents into token ids: language filtering, near-deduplication, PII masking, mixing and tokenisation.

Each stage takes a session, the previous stage's output and the data directory. Its result is written as Parquet to
shared storage and read back, so losing an executor recomputes at most part of one stage. All stages but the last
return the ``documents`` schema and drop any other columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    isnull,
    length,
    lit,
    when,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.language import UNDETERMINED, identify_languages
from tallyhouse.llm.mixing import cyclic_weights, mix_sources
from tallyhouse.llm.personal_data import find_personal_data
from tallyhouse.llm.texts import count_words
from tallyhouse.session import build_session
from tallyhouse.sources.workspace import Scratch

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is undetermined or scores below ``MIN_LANGUAGE_SCORE``, and fill null ``lang``.

    Texts that are null, empty or contain no letters are dropped. If no document has a ``lang`` label to train on,
    all are dropped. Duplicate rows are kept or dropped together.
    """
    predictions_df = identify_languages(
        corpus.repartition_small_input(docs),
        corpus.fit_corpus_language_model(docs),
        keep=COLUMNS,
    )
    accepted_df = predictions_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted_df.withColumn("lang", coalesce("lang", "lang_pred")).select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group. Documents with no words are all kept."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each personal identifier and secret with its type, and recompute ``n_chars``.

    All rows are preserved, including duplicates, and null text stays null.
    """
    input_df = docs.select(
        "doc_id", "text", "lang", "source", isnull("text").alias("has_no_text")
    )
    masked_df = find_personal_data(
        input_df,
        keep=["doc_id", "lang", "source", "has_no_text"],
        mask=True,
        secrets=True,
    )
    text = when(~col("has_no_text"), col("masked_text"))
    return masked_df.withColumns(
        {"text": text, "n_chars": length(text).cast("bigint")}
    ).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each appears zero to three times, with its original id.

    The word budget equals the input's word count. Null is treated as its own source, and duplicate rows are
    sampled together.
    """
    weights = cyclic_weights(docs, corpus.SOURCE_WEIGHTS)
    mixed_df = mix_sources(docs, weights, count_words(col("text")), keep=COLUMNS)
    return mixed_df.select(
        *COLUMNS, explode(array_repeat(lit(1), col("copies")))
    ).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and of the decoded text.

    Null text produces no tokens, and duplicate rows are each encoded.
    """
    return corpus.tokenise_documents(docs, ["doc_id", "lang", "source"])


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
    ("byte_pairs", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the final result."""
    docs = corpus.read(spark, sf_dir, "documents")
    previous_outputs = []
    with Scratch(spark, "corpus") as scratch:
        for _, stage in STAGES:
            docs = scratch.save(stage(spark, docs, sf_dir))
            scratch.discard(*previous_outputs)
            previous_outputs = [docs]
        return scratch.keep(docs)


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
