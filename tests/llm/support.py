"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import SCHEMAS

# Null, empty, whitespace-only, non-alphabetic and non-Latin texts, plus very long ones with and without spaces.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "12 34 !",
    "\u00a0",
    "İß 日本語 🎁",
    "ab cd " * 30_000,
    "x" * 50_000,
]

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "size",
    "KEY",
    "row_key",
    "spans",
    "kept",
    "host",
    "rule",
    "c0",
    "set_id",
    "n_tokens",
    "likeness",
]


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with the given number of partitions. Trailing columns omitted from a row are null."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).repartition(partitions)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``documents`` DataFrame, with extra columns to test for name collisions."""
    return with_conflicting_columns(create_df(spark, SCHEMAS["documents"], rows))


def create_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``pages`` DataFrame, with extra columns to test for name collisions."""
    return with_conflicting_columns(create_df(spark, SCHEMAS["pages"], rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return an (id, text) row for each edge-case text, plus a duplicate row and a row with a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=first_id))
    return [*rows, rows[3], (None, "a text without an id")]


def read_sample_rows(
    samples_dir: Path, table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as a list of row tuples."""
    arrow_table = pq.read_table(
        samples_dir / scale / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghij"
) -> list[str]:
    """Generate random words of two to six characters from ``alphabet``."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n_words)]
