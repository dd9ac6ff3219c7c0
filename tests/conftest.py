"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.session import build_session
from tallyhouse.sources.catalog import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    write_input_file,
    get_physical_plan,
    settings,
)

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Tests run many small plans, for which the optimizing JIT compiler costs more than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every Parquet write and ``toArrow`` call, including in streaming and iterative jobs."""
    captured_plans = []
    original_parquet = DataFrameWriter.parquet
    original_to_arrow = DataFrame.toArrow

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        captured_plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    def record_and_collect(df: DataFrame) -> pa.Table:
        captured_plans.append(get_physical_plan(df))
        return original_to_arrow(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(DataFrame, "toArrow", record_and_collect)
    return captured_plans


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["as is", "as if large"])
def at_both_sizes(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "as if large" else {}):
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession,
    awkward_rows: dict[str, list[dict]],
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Write each edge-case table as three files and return the data directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward_rows.items():
        for file_index in range(3):
            write_input_file(data_dir, table_name, rows[file_index::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty file for each input table and return the data directory."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_input_file(data_dir, table_name, [])
    return str(data_dir)
