"""Filtering of rows with nulls in required columns."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN and allows predicate pushdown."""
    return df.filter(reduce(and_, map(isnotnull, columns)))
