"""Z-order clustered tables, which let a range filter on any clustering column skip most files.

Each column is mapped to its quantile rank, which is robust to skew and outliers, and the rank bits are interleaved
into a Z-value. Rows are range-partitioned by Z-value into similarly sized files, and rows with missing values go to
separate files. Per-file min/max statistics are kept in a side table, because Spark doesn't use Parquet statistics for
TIMESTAMP_NTZ columns and has to open each file to read them.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    getbit,
    inline,
    isnan,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType, TimestampNTZType

from tallyhouse.functions.times import timestamp_literal, to_micros
from tallyhouse.operators.ranking import latest_per_key, deduplicate_by_key
from tallyhouse.operators.search import quantile_cuts, with_rank
from tallyhouse.operators.skew import hash_sample, estimated_bytes, find_hot_keys
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import Scratch

# Maps column names to half-open [start, end) ranges.
RangeFilter = Mapping[str, tuple[float, float] | tuple[datetime, datetime]]

_PLACE = "_place"
_FILE = "_file"
_FILE_NAME = "_metadata.file_name"
# The low bits of a Z-value are a hash of the key, so rows with equal clustering values can be split across files.
_TIEBREAK_BITS = 20
# The sample only affects file boundaries, not correctness.
_SAMPLES_PER_FILE, _MOST_SAMPLES = 200, 4_000_000


class ClusteredTable:
    """A table at ``path``, Z-ordered by up to four numeric or TIMESTAMP_NTZ ``columns``."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        if not 1 <= len(columns) <= 4:
            raise ValueError("A table is clustered by one to four columns.")
        self.rows = StoredTable(spark, f"{path}/rows")
        self._bounds = StoredTable(spark, f"{path}/bounds")
        self._columns = list(columns)

    def replace(
        self, df: DataFrame, key: str, file_bytes: int = 2**28, min_files: int = 64
    ) -> None:
        """Overwrite the table in one shuffle, deduplicating by ``key``. Rows that share a key must be identical."""
        n_files = max(min_files, math.ceil(estimated_bytes(df) / file_bytes))
        sample_size = min(_SAMPLES_PER_FILE * n_files, _MOST_SAMPLES)
        with Scratch(df.sparkSession, "clustering") as scratch:
            sample = (
                df.filter(hash_sample([key], sample_size / max(df.count(), 1)))
                .select(key, *self._columns)
                .distinct()
            )
            curve = _Curve.through(
                sample := scratch.save(sample), self._columns, key, n_files
            )
            boundaries = curve.cuts(sample, n_files)
        if hot_keys := find_hot_keys(df, [key]):
            df = df.filter(~hot_keys.holds([key])).union(
                deduplicate_by_key(df.filter(hot_keys.holds([key])), key)
            )
        partitioned = with_rank(
            curve.placed(df), _FILE, _PLACE, boundaries
        ).repartitionById(len(boundaries) + 1, _FILE)
        self.rows.replace(
            latest_per_key(partitioned, [_FILE, _PLACE, key], [key]).select(*df.columns)
        )

        stored = self.rows.read()
        min_max_stats = (
            struct(F.min(value).alias("least"), F.max(value).alias("greatest")).alias(
                name
            )
            for name, value in (
                (name, _nan_to_null(stored, name)) for name in self._columns
            )
        )
        self._bounds.replace(
            stored.groupBy(col(_FILE_NAME).alias(_FILE)).agg(
                count("*").alias("_n_rows"), *min_max_stats
            )
        )

    def lookup(self, ranges: RangeFilter) -> DataFrame:
        """Return the rows within ``ranges``. Null and NaN never match. Files without statistics are never skipped."""
        skipped_files = (
            self._bounds.read()
            .filter(~_overlaps_ranges(ranges))
            .select(_FILE)
            .toArrow()[_FILE]
            .to_pylist()
        )
        in_range = reduce(
            and_,
            (
                (column >= start) & (column < end)
                for column, start, end in _iter_range_bounds(ranges)
            ),
        )
        quoted_names = ", ".join(f"'{name}'" for name in ["", *skipped_files])
        return self.rows.read().filter(
            expr(f"{_FILE_NAME} NOT IN ({quoted_names})") & in_range
        )

    def skipping(self, lookups: Mapping[str, RangeFilter]) -> DataFrame:
        """Return data-skipping metrics for each ``lookup_name``: total and skipped counts of files and rows."""
        read_flags = (
            struct(
                lit(name).alias("lookup_name"),
                _overlaps_ranges(ranges).alias("is_read"),
            )
            for name, ranges in lookups.items()
        )
        is_skipped = ~col("is_read")
        return (
            self._bounds.read()
            .select("_n_rows", inline(array(*read_flags)))
            .groupBy("lookup_name")
            .agg(
                count("*").alias("n_files"),
                count_if(is_skipped).alias("n_files_skipped"),
                F.sum("_n_rows").alias("n_rows"),
                F.sum(col("_n_rows") * is_skipped.cast("int")).alias("n_rows_skipped"),
            )
        )


def _iter_range_bounds(ranges: RangeFilter) -> Iterator[tuple[Column, Column, Column]]:
    for name, bounds in ranges.items():
        yield col(name), *(
            timestamp_literal(bound) if isinstance(bound, datetime) else lit(bound)
            for bound in bounds
        )


def _overlaps_ranges(ranges: RangeFilter) -> Column:
    overlaps = (
        (stats["greatest"] >= start) & (stats["least"] < end)
        for stats, start, end in _iter_range_bounds(ranges)
    )
    return coalesce(reduce(and_, overlaps), lit(False))


def _nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null."""
    may_be_nan = isinstance(df.schema[name].dataType, FractionalType)
    return when(~isnan(name), col(name)) if may_be_nan else col(name)


def _number(df: DataFrame, name: str) -> Column:
    is_timestamp = isinstance(df.schema[name].dataType, TimestampNTZType)
    return (to_micros(col(name)) if is_timestamp else _nan_to_null(df, name)).cast(
        "double"
    )


@dataclass(frozen=True)
class _Curve:
    """A Z-order curve over quantile ranks of ``n_bits`` each. ``rank_cuts`` holds each column's quantile boundaries."""

    rank_cuts: dict[str, list[float]]
    n_bits: int
    key: str

    @classmethod
    def through(
        cls, sample: DataFrame, columns: Sequence[str], key: str, n_files: int
    ) -> "_Curve":
        """Fit a curve to ``sample`` so that each file spans about eight ranks per dimension."""
        n_bits = min(
            3 + math.ceil(math.log2(n_files) / len(columns)),
            (52 - _TIEBREAK_BITS) // len(columns) - 1,
        )
        quantiles = sample.agg(
            *(quantile_cuts(_number(sample, name), 2**n_bits) for name in columns)
        ).first()
        return cls(
            {name: boundaries or [] for name, boundaries in zip(columns, quantiles)},
            n_bits,
            key,
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Add each row's Z-value. Its high bits are a null mask of the clustering columns."""
        numeric_cols, rank_cols = (
            [f"_{kind}_{name}" for name in self.rank_cuts]
            for kind in ("number", "rank")
        )
        for (name, boundaries), numeric_col, rank_col in zip(
            self.rank_cuts.items(), numeric_cols, rank_cols
        ):
            df = with_rank(
                df.withColumn(numeric_col, _number(df, name)),
                rank_col,
                numeric_col,
                boundaries,
            )
        bits = [isnull(numeric_col).cast("bigint") for numeric_col in numeric_cols]
        bits += [
            getbit(rank_col, lit(position))
            for position in reversed(range(self.n_bits))
            for rank_col in rank_cols
        ]
        z_prefix = reduce(lambda acc, bit: acc * 2 + bit, bits)
        return df.withColumn(
            _PLACE,
            z_prefix * 2**_TIEBREAK_BITS
            + pmod(xxhash64(self.key), lit(2**_TIEBREAK_BITS)),
        )

    def cuts(self, sample: DataFrame, n_files: int) -> list[int]:
        """Return the Z-values at which files start: evenly spaced quantiles, plus every change of null mask."""
        n_columns = len(self.rank_cuts)
        null_boundaries = (
            null_mask << (n_columns * self.n_bits + _TIEBREAK_BITS)
            for null_mask in range(1, 2**n_columns)
        )
        return sorted(
            {
                *null_boundaries,
                *(
                    self.placed(sample)
                    .agg(quantile_cuts(col(_PLACE), n_files))
                    .first()[0]
                    or ()
                ),
            }
        )
