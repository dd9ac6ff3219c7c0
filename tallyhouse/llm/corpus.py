"""Corpus table schemas, helpers and settings shared by the jobs and pipeline stages."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from tallyhouse.llm.byte_pairs import BytePairCodec, encode_documents
from tallyhouse.llm.language import LanguageModel, read_vocabulary, train_language_model
from tallyhouse.sources.catalog import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}

# Public tokenizer files are loaded from the directory passed by the caller, falling back to this environment variable.
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

SOURCE_WEIGHTS = (1, 2, 3)

_SMALL_INPUT_BYTES = 2**26


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small single-file input, which Spark would read in one task. Return other inputs unchanged."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes > _SMALL_INPUT_BYTES or len(df.inputFiles()) != 1:
        return df
    return df.repartition(
        min(
            df.sparkSession.sparkContext.defaultParallelism,
            1 + estimated_bytes // 2**20,
        )
    )


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(False))


def is_language_holdout() -> Column:
    """Check whether a document is in the 20% holdout set used to measure accuracy."""
    return in_fold(0, of=5)


def fit_corpus_language_model(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Train the language identification model on the documents outside the holdout set."""
    vocabulary = read_vocabulary(
        _tokenizer_path(tokenizer_dir, SENTENCEPIECE_MODEL_FILE)
    )
    return train_language_model(docs.filter(~is_language_holdout()), vocabulary)


def tokenise_documents(
    docs: DataFrame, keep: Sequence[str], tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``keep`` columns, token count, packed token ids, and SHA-256 digests of the ids and decoded text."""
    codec = BytePairCodec(_tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE))
    return encode_documents(docs, codec, keep=keep, decode=True).select(
        *keep,
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return str(Path(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], filename))
