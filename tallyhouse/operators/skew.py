"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come straight from a shuffle and nothing after
the join relies on its partitioning. The joins here don't depend on the shape of the plan. Without a hot
key they fall back to plain joins.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# A key with fewer rows than this is never worth splitting.
MIN_ROWS_SETTING = "spark.tallyhouse.skew.minRows"
DEFAULT_MIN_ROWS = 10_000

# Target number of sampled rows for the smallest key worth splitting.
_SAMPLED_ROWS = 100
_SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The number of splits, of about ``piece_rows`` rows each, that each hot key needs, indexed by ``key_hash``.

    A hot key has at least as many rows as the average task, so hot keys never outnumber shuffle partitions.
    """

    pieces: dict[int, int]
    piece_rows: int

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return key_hash(keys).isin(list(self.pieces))

    def times(self, factor: int) -> "HotKeys":
        """Scale the split counts for data in which each row has been expanded into ``factor`` rows."""
        return HotKeys(
            {key: n * factor for key, n in self.pieces.items()}, self.piece_rows
        )


def key_hash(keys: Sequence[str]) -> Column:
    """Hash a key of any type to 64 bits. A collision only causes a non-skewed key to be split like a hot one."""
    return xxhash64(*keys)


def hash_sample(columns: Sequence[str], fraction: float) -> Column:
    """Return a predicate that samples about ``fraction`` of the distinct ``columns`` values, stable across retries."""
    return xxhash64(lit("draw"), *columns) / 2.0**64 + 0.5 <= fraction


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_key: Sequence[str] = ()
) -> HotKeys:
    """Estimate from a sample which keys have more rows than the average task. This triggers a Spark job.

    The estimate only affects partitioning, never results. If the ``row_key`` columns uniquely identify rows within
    a key, they are used for hash sampling, which Spark can push down below a preceding join or aggregation.
    """
    conf = df.sparkSession.conf
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS / min_rows)
    sample = (
        df.filter(hash_sample([*keys, *row_key], fraction))
        if row_key
        else df.sample(fraction, seed=0)
    )
    top_keys = (
        sample.select(key_hash(keys).alias("key"))
        .rollup("key")
        .agg((count("*") / fraction).alias("n_rows"))
        .filter(col("n_rows") >= min_rows)
        .orderBy(desc("n_rows"))
        .limit(n_partitions + 1)
    )
    row_counts = dict(top_keys.collect())
    threshold = max(min_rows, row_counts.pop(None, 0) / n_partitions)
    rows_per_split = math.ceil(threshold / _SPLITS_PER_TASK)
    return HotKeys(
        {
            key: math.ceil(n / rows_per_split)
            for key, n in row_counts.items()
            if n >= threshold
        },
        rows_per_split,
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which for a stored table is the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts``, which may be skewed, to a ``lookup`` table with few rows per key.

    If either side is small, Spark broadcasts it or has little to shuffle. Otherwise the facts of each hot key are
    salted and only the lookup rows for those keys are replicated. ``how`` is inner, left, left_semi or left_anti,
    and ``row_key`` makes hot key detection cheaper, as in ``find_hot_keys``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied rows of the table.")
    if (
        is_broadcastable(lookup)
        or is_broadcastable(facts)
        or not (hot := find_hot_keys(facts, on, row_key))
    ):
        return facts.join(lookup, list(on), how)
    facts, lookup = _salt_and_replicate(facts, lookup, on, hot, "_salt")
    return facts.join(lookup, [*on, "_salt"], how).drop("_salt")


def grid_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either or both sides.

    A key with p salts on the left and q on the right is joined in p * q buckets, with each row pair in exactly one.
    """
    hot_left = find_hot_keys(left, on)
    hot_right = find_hot_keys(right, on)
    salt_cols = []
    if hot_left:
        left, right = _salt_and_replicate(left, right, on, hot_left, "_left_salt")
        salt_cols.append("_left_salt")
    if hot_right:
        right, left = _salt_and_replicate(right, left, on, hot_right, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def _salt_and_replicate(
    skewed: DataFrame, other: DataFrame, on: Sequence[str], hot: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of ``skewed`` one of its key's salts, and replicate each row of ``other`` across all of them."""
    if skewed.select(*on).dtypes != other.select(*on).dtypes:
        raise TypeError(
            f"The join columns {list(on)} must have the same types on both sides."
        )
    salt_counts = pa.table(
        {"_key_hash": list(hot.pieces), "_pieces": list(hot.pieces.values())}
    )
    salt_counts_df = broadcast(skewed.sparkSession.createDataFrame(salt_counts))
    n_salts = coalesce("_pieces", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", key_hash(on)).join(
            salt_counts_df, "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias(salt_col))

    # Hashing the partition id spreads duplicate rows. Unlike a random number, it is stable across task retries.
    hashable_cols = [
        name
        for name, data_type in skewed.dtypes
        if "map<" not in data_type and "variant" not in data_type
    ]
    row_salt = when(
        n_salts > 1, pmod(xxhash64(spark_partition_id(), *hashable_cols), n_salts)
    ).otherwise(0)
    all_salts = explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    return with_salt(skewed, row_salt), with_salt(other, all_salts)
