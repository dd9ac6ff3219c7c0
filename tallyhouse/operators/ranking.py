"""Ranking, top-k selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, desc, lit, when

from tallyhouse.operators.ordered import (
    Ordered,
    forward_fill,
    lag_row,
    row_number,
    running_sum,
    total,
)


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_col``.

    Spark keeps only ``k`` rows per key and task before the shuffle, so a hot key costs no more than any other.
    """
    max_k = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > max_k:
        raise ValueError(
            f"Spark trims groups before the shuffle only up to k = {max_k}; use rank_within."
        )
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_num).filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_cols``."""
    return top_k(df, keys, [desc(column) for column in version_cols], 1, "_rank").drop(
        "_rank"
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one unmodified row per key, assuming its rows are duplicates. Faster than ``dropDuplicates`` on strings."""
    return latest_per_key(df, [key], [key])


def rank_within(
    df: DataFrame, keys: Sequence[str], score: Column, id_col: str, tiles: int
) -> DataFrame:
    """Add ``position``, ``rank``, ``dense_rank`` and ``tile`` by ascending ``score``, following SQL window semantics.

    Tied rows share ``rank`` and ``dense_rank``; ``id_col`` breaks ties for ``position`` and ``tile``. There is no limit
    on the number of rows per key or per tie.
    """
    position = col("position")
    group_size = col("_size")
    is_new_score = col("_before").isNull() | ~col("_before._score").eqNullSafe(
        col("_score")
    )
    ranked = (
        Ordered.of(df.withColumn("_score", score), keys, ["_score", id_col])
        .with_measures(
            position=row_number(), _size=total(lit(1)), _before=lag_row("_score")
        )
        .with_measures(
            rank=forward_fill(when(is_new_score, position)),
            dense_rank=running_sum(is_new_score.cast("int")),
        )
        .rows
    )
    return ranked.select(
        *df.columns,
        position,
        "rank",
        "dense_rank",
        _ntile(position, group_size, tiles).alias("tile"),
    )


def _ntile(position: Column, group_size: Column, tiles: int) -> Column:
    """Return the 1-based NTILE bucket of ``position``. The first ``group_size % tiles`` buckets get one extra row."""
    base_size = _integer_divide(group_size, lit(tiles))
    n_large_tiles = group_size % tiles
    in_large_tile = position <= n_large_tiles * (base_size + 1)
    tile = when(in_large_tile, _integer_divide(position - 1, base_size + 1)).otherwise(
        _integer_divide(position - 1 - n_large_tiles, base_size)
    )
    return (tile + 1).cast("int")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
