"""Window functions that stay parallel under key skew.

A Spark window processes all rows of a key in one task. Here each hot key is range-partitioned into slices of
roughly equal size. The boundaries are sampled from the key's own rows, so neither their distribution over time nor
ties affect the balance. The window runs within each slice, and cross-slice state, such as a running sum, comes from
one summary row per slice. Hot-key rows are materialized first so that boundaries, summaries and windows don't each
recompute the input. All other keys use a regular window.

    timeline = Ordered.of(events, ["account_id"], ["event_time", "event_id"])
    timeline.with_measures(spent=running_sum(F.col("amount")), before=lag_row("event_time")).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.search import count_leading
from tallyhouse.operators.skew import HotKeys, hash_sample, find_hot_keys, key_hash
from tallyhouse.sources.workspace import materialize

_SLICE = "_slice"
_PLACE = "_place"
_ONE_KEY = "_one_key"
_SAMPLES_PER_SLICE = 32

_FRAME_TO_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)
_FRAME_UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into steps that can be computed per slice and then combined."""

    in_slice: Callable[[WindowSpec], Column]
    summary: Callable[[], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce
    backward: bool = False


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum of ``value`` up to and including the current row, or 0 if all those values are null."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(window.rowsBetween(*_FRAME_TO_CURRENT_ROW)),
        lambda: F.sum(value),
        lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*_FRAME_BEFORE_CURRENT_ROW)
        ),
        lambda slice_sum, preceding_sum: zeroifnull(slice_sum)
        + zeroifnull(preceding_sum),
    )


def running_max(value: Column) -> SlicedWindowFunction:
    """Return the maximum of ``value`` up to and including the current row."""
    return SlicedWindowFunction(
        lambda window: F.max(value).over(window.rowsBetween(*_FRAME_TO_CURRENT_ROW)),
        lambda: F.max(value),
        lambda maxima, window: F.max(maxima).over(
            window.rowsBetween(*_FRAME_BEFORE_CURRENT_ROW)
        ),
        greatest,
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the key, as a 64-bit integer."""
    return running_sum(lit(1))


def total(value: Column) -> SlicedWindowFunction:
    """Return the sum of ``value`` over all rows of the key."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(window.rowsBetween(*_FRAME_UNBOUNDED)),
        lambda: F.sum(value),
        lambda sums, window: F.sum(sums).over(window.rowsBetween(*_FRAME_UNBOUNDED)),
        lambda slice_sum, key_sum: coalesce(key_sum, slice_sum),
    )


def forward_fill(value: Column) -> SlicedWindowFunction:
    """Return the last non-null ``value`` at or before the current row."""
    return SlicedWindowFunction(
        lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(*_FRAME_TO_CURRENT_ROW)
        ),
        lambda: max_by(value, when(value.isNotNull(), col(_PLACE))),
        lambda last_values, window: last(last_values, ignorenulls=True).over(
            window.rowsBetween(*_FRAME_BEFORE_CURRENT_ROW)
        ),
    )


def backward_fill(value: Column) -> SlicedWindowFunction:
    """Return the first non-null ``value`` at or after the current row."""
    return replace(
        forward_fill(value),
        summary=lambda: min_by(value, when(value.isNotNull(), col(_PLACE))),
        backward=True,
    )


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the previous row, or null for a key's first row."""
    return _offset_function(struct(*columns), lag, max_by)


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the next row, or null for a key's last row."""
    return _offset_function(struct(*columns), lead, min_by)


def _offset_function(
    value: Column,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column, str], Column],
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        lambda window: offset_fn(value).over(window),
        lambda: boundary_agg(value, _PLACE),
        lambda boundary_values, window: offset_fn(boundary_values).over(window),
    )


@dataclass(frozen=True)
class Ordered:
    """Rows partitioned by ``keys`` and sorted ascending by ``order_by``. Null is treated as a regular key value."""

    _plain: DataFrame | None
    _sliced: DataFrame | None
    _keys: tuple[str, ...]
    _order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Ordered":
        """Detect hot keys and split them into slices. Detection triggers a Spark job.

        ``order_by`` must leave no ties within a key, and its last column must be nearly unique within the key. If
        ``keys`` is empty, all rows form one window partition.
        """
        if not keys:
            # Always 0, but not a literal: Spark would constant-fold that and plan joins on it as nested loop joins.
            df = df.withColumn(_ONE_KEY, xxhash64(order_by[-1]) % 1)
            keys = [_ONE_KEY]
        if not (hot := find_hot_keys(df, keys, row_key=order_by[-1:])):
            return cls.of_even(df, keys, order_by)
        sliced = cls.of_hot(df.filter(hot.holds(keys)), keys, order_by, hot)
        return (
            sliced
            if _ONE_KEY in keys
            else replace(sliced, _plain=df.filter(~hot.holds(keys)))
        )

    @classmethod
    def of_even(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Ordered":
        """Like ``of``, for rows that are known to have no hot keys."""
        return cls(df, None, tuple(keys), tuple(order_by))

    @classmethod
    def of_hot(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot: HotKeys
    ) -> "Ordered":
        """Like ``of``, for rows that all belong to the ``hot`` keys."""
        return cls(
            None,
            _assign_slices(materialize(df, "hot-keys"), keys, order_by, hot),
            tuple(keys),
            tuple(order_by),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all measures added so far."""
        parts = [
            part.drop(_SLICE, _ONE_KEY)
            for part in (self._plain, self._sliced)
            if part is not None
        ]
        return reduce(DataFrame.unionByName, parts)

    def filter(self, condition: Column) -> "Ordered":
        """Filter the rows, preserving the partitioning so that later measures need no extra shuffle."""
        return self._changed(lambda df: df.filter(condition))

    def with_measures(self, **measures: SlicedWindowFunction) -> "Ordered":
        """Add a column for each measure."""
        return self._changed(lambda df: self._measured(df, measures))

    def _changed(self, transform: Callable[[DataFrame], DataFrame]) -> "Ordered":
        plain, sliced = (
            None if part is None else transform(part)
            for part in (self._plain, self._sliced)
        )
        return replace(self, _plain=plain, _sliced=sliced)

    def _measured(
        self, df: DataFrame, measures: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        is_sliced = _SLICE in df.columns
        partition_by = [*self._keys, _SLICE] if is_sliced else self._keys
        windowed = df.withColumns(
            {
                name: m.in_slice(_window_spec(partition_by, self._order, m.backward))
                for name, m in measures.items()
            }
        )
        if is_sliced:
            join_condition = [
                col(column).eqNullSafe(col(f"_of_{column}")) for column in partition_by
            ]
            # Safe to broadcast: one row per slice, and at most a few slices per shuffle partition.
            windowed = windowed.join(
                broadcast(self._carried(measures)), join_condition, "left"
            )
        combined = [
            m.combine(col(name), col(f"_of_{name}") if is_sliced else lit(None)).alias(
                name
            )
            for name, m in measures.items()
        ]
        return windowed.select(*df.columns, *combined)

    def _carried(self, measures: dict[str, SlicedWindowFunction]) -> DataFrame:
        """For each slice of a hot key, compute the state each measure carries over from the key's other slices."""
        summaries = (
            self._sliced.withColumn(_PLACE, struct(*self._order))
            .groupBy(*self._keys, _SLICE)
            .agg(*(m.summary().alias(name) for name, m in measures.items()))
        )
        return summaries.select(
            *(col(column).alias(f"_of_{column}") for column in (*self._keys, _SLICE)),
            *(
                m.across_slices(
                    col(name), _window_spec(self._keys, [_SLICE], m.backward)
                ).alias(f"_of_{name}")
                for name, m in measures.items()
            ),
        )


def _window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(
        *(map(desc, order_by) if descending else order_by)
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Assign each row a slice index: the number of its key's sampled boundaries that sort at or before it."""
    stride = min(_SAMPLES_PER_SLICE, hot.piece_rows)
    max_boundaries = 2 * max(hot.pieces.values())
    keyed = df.withColumns({"_key_hash": key_hash(keys), _PLACE: struct(*order_by)})
    sample_rank = col("_number")
    boundaries = (
        keyed.filter(hash_sample([*keys, order_by[-1]], stride / hot.piece_rows))
        .withColumn(
            "_number",
            F.row_number().over(Window.partitionBy("_key_hash").orderBy(*order_by)),
        )
        .filter(sample_rank <= stride * max_boundaries)
        .filter(sample_rank % stride == 0)
        .groupBy("_key_hash")
        .agg(sort_array(collect_list(_PLACE)).alias("_cuts"))
    )
    with_boundaries = keyed.join(broadcast(boundaries), "_key_hash", "left")
    sliced = count_leading(
        with_boundaries,
        _SLICE,
        "_cuts",
        lambda boundary: boundary <= col(_PLACE),
        max_boundaries,
    )
    return sliced.select(*df.columns, _SLICE)
