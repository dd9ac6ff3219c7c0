"""Order statistics and frequency estimates over groups of any size."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    percentile_approx,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.ordered import Ordered, row_number, running_sum, total
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import Scratch

# A distinct-count sketch has 2^14 registers: at most 16 KiB, with a standard error of 0.8%.
SKETCH_BITS = 14

# Search for each quantile within this fraction of the values on either side of its estimate. This is four times
# the sketch's relative error bound of 1 / _BRACKET_ACCURACY.
_BRACKET_MARGIN = 0.004
_BRACKET_ACCURACY = 1000

# Per-task frequency sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    **aggregates: Column
) -> DataFrame:
    """Return one row per key with the linearly interpolated ``quantiles`` of ``value_col`` and any ``aggregates``.

    Spark's ``percentile`` collects a group's values in one task's memory. Here a first pass brackets each quantile
    with a sketch, and computes the aggregates. A second pass only counts the values outside the brackets, so that
    just the few inside are shuffled and sorted. Quantiles ignore nulls.
    """
    keyed = df.withColumn("_key", struct(*keys))
    bounds = [
        min(max(q + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for q in quantiles.values()
        for sign in (-1, 1)
    ]
    # In a small group a bracket could fall between two values, so all its values are sorted.
    brackets = when(
        count(value_col) * _BRACKET_MARGIN > 10,
        percentile_approx(value_col, bounds, _BRACKET_ACCURACY),
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    with Scratch(df.sparkSession, "quantiles") as scratch:
        groups = scratch.keep(
            keyed.groupBy("_key").agg(brackets.alias("_edges"), *agg_exprs)
        )
        values = keyed.select("_key", col(value_col).alias("_value")).filter(
            col("_value").isNotNull()
        )
        bracketed = lookup_join(values, groups.select("_key", "_edges"), ["_key"])
        counts = scratch.keep(_count_values_in_brackets(bracketed, len(quantiles)))
    cumulative = Ordered.of(counts, ["_key"], ["_zone", "_value"]).with_measures(
        _end=running_sum(col("_n")), _size=total(col("_n"))
    )
    quantiles_df = cumulative.rows.groupBy("_key").agg(
        *(_quantile(q).alias(name) for name, q in quantiles.items())
    )
    return groups.join(quantiles_df, "_key", "left").select(
        "_key.*", *quantiles, *aggregates
    )


def _count_values_in_brackets(df: DataFrame, n_brackets: int) -> DataFrame:
    """Count rows per value inside the brackets, collapsing each ``_zone`` outside them into a single null value."""
    value, bounds = col("_value"), col("_edges")
    brackets = [(bounds[2 * i], bounds[2 * i + 1]) for i in range(n_brackets)]
    zone = sum(
        (value >= low).cast("int") + (value > high).cast("int")
        for low, high in brackets
    )
    is_inside = reduce(
        or_, (value.between(low, high) for low, high in brackets), bounds.isNull()
    )
    by_value = df.groupBy(
        "_key", zone.alias("_zone"), when(is_inside, value).alias("_value")
    )
    return by_value.agg(count("*").alias("_n"))


def _quantile(q: float) -> Column:
    """Aggregate value counts into quantile ``q``, given the running count ``_end`` and the total count ``_size``."""

    def value_at(index: Column) -> Column:
        covers_index = (col("_end") - col("_n") <= index) & (index < col("_end"))
        out_of_bounds_error = raise_error(
            "A quantile lies outside the error bound of its sketch."
        )
        return coalesce(F.max(when(covers_index, col("_value"))), out_of_bounds_error)

    index = (col("_size") - 1) * q
    low = value_at(floor(index))
    high = value_at(ceil(index))
    return low + (high - low) * F.max(index - floor(index))


def trimmed_mean(
    df: DataFrame, keys: Sequence[str], value_col: str, row_id: str, one_in: int
) -> DataFrame:
    """Return ``n_values``, ``n_trimmed`` and the ``trimmed_mean`` of the non-null values of ``value_col`` per key.

    ``floor(n_values / one_in)`` values are trimmed from each end.
    """
    if one_in <= 2:
        raise ValueError("Trimming half of the values from each end leaves none.")
    ordered = Ordered.of(
        df.filter(col(value_col).isNotNull()), keys, [value_col, row_id]
    )
    ranked = ordered.with_measures(_position=row_number(), _size=total(lit(1))).rows
    size = col("_size")
    n_trimmed = floor(size / one_in)
    is_included = col("_position").between(n_trimmed + 1, size - n_trimmed)
    return ranked.groupBy(*keys).agg(
        F.max(size).alias("n_values"),
        F.max(n_trimmed).alias("n_trimmed"),
        # Divide before summing so that very large values don't overflow.
        F.sum(when(is_included, col(value_col) / (size - 2 * n_trimmed))).alias(
            "trimmed_mean"
        ),
    )


def heavy_hitters(
    df: DataFrame, item_col: str, min_support: float, tolerance: float
) -> DataFrame:
    """Return non-null ``item_col`` values in at least ``min_support`` of the rows, with ``approx_rows`` and ``n_total``.

    Counts are off by less than half of ``tolerance`` times ``n_total``, in any row order, and no value below
    ``min_support - tolerance`` is returned. The input is read once, and only fixed-size sketches are shuffled.
    """
    if not 0 < tolerance < min_support <= 1:
        raise ValueError("The tolerance must be positive and below the share.")
    # A Misra-Gries sketch that tracks m items is off by at most 3.5 / m of the total.
    max_items_tracked = lit(math.ceil(8 / tolerance))
    max_hitters = lit(math.ceil(1 / (min_support - tolerance)))
    sketch = call_function(
        "approx_top_k_accumulate", col(item_col), max_items_tracked
    ).alias("_sketch")
    partial_sketches = (
        df.filter(col(item_col).isNotNull())
        .select(item_col, (spark_partition_id() % _MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(sketch, count("*").alias("_n"))
    )
    # Group by a constant so that empty input yields no rows; a global merge of zero sketches would fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("_sketch"), max_items_tracked).alias(
            "_sketch"
        ),
        F.sum("_n").alias("n_total"),
    )
    estimates = inline(
        call_function("approx_top_k_estimate", col("_sketch"), max_hitters)
    )
    item_counts = merged.select(estimates.alias(item_col, "approx_rows"), "n_total")
    return item_counts.filter(
        col("approx_rows") >= col("n_total") * (min_support - tolerance / 2)
    )
