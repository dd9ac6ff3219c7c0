"""Binary search in an array column."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    percentile_approx,
    when,
)


def count_leading(
    df: DataFrame,
    output_col: str,
    array_col: str,
    predicate: Callable[[Column], Column],
    max_length: int,
) -> DataFrame:
    """Add ``output_col``: the number of leading elements of ``array_col`` that satisfy ``predicate``, or 0 if it is null.

    The array must be sorted with matching elements first and have at most ``max_length`` elements. Each binary
    search step is a separate projection. This keeps the search in whole-stage codegen, where the array of a broadcast
    row is read in place; a higher-order function would copy it for every row.
    """
    df = df.withColumn(output_col, lit(0))
    count = col(output_col)
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        df = df.withColumn(
            output_col,
            count
            + when(predicate(get(array_col, count + (step - 1))), step).otherwise(0),
        )
    return df


def with_rank(
    df: DataFrame, output_col: str, value_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``output_col``: the number of ascending ``boundaries`` at or below the numeric ``value_col``, or 0 for null."""
    # A JSON literal reaches the JVM in one Py4J call, whereas a list would need one call per element.
    boundary_array = from_json(
        lit(json.dumps(list(boundaries))),
        f"array<{df.schema[value_col].dataType.simpleString()}>",
    )
    ranked = count_leading(
        df.withColumn("_cuts", boundary_array),
        output_col,
        "_cuts",
        lambda boundary: boundary <= col(value_col),
        len(boundaries),
    )
    return ranked.drop("_cuts")


def quantile_cuts(value: Column, n_buckets: int) -> Column:
    """Aggregate non-null values into the boundaries of ``n_buckets`` roughly equal-sized buckets; null if there are none."""
    quantiles = ", ".join(f"{i / n_buckets}D" for i in range(1, n_buckets))
    return percentile_approx(value, expr(f"array({quantiles})"), 10 * n_buckets)
