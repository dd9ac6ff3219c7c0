"""Interval overlap join, implemented as an equijoin on segment tree nodes (dyadic cells).

When two intervals overlap, exactly one contains the other's start, with ties going to the left one. The value range is
split at quantiles of all starts to form the leaves of a segment tree. An interval is covered by at most two nodes per
level, and a start falls under one node per level. An interval and a start inside it therefore share exactly one node:
each pair is matched once, and an interval explodes into only a few rows regardless of its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from tallyhouse.operators.search import quantile_cuts, with_rank
from tallyhouse.operators.skew import grid_join, is_broadcastable

_CELL = "_cell"
_FIRST = "_first_leaf"
_LAST = "_last_leaf"

Bounds = tuple[str, str]


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_bounds: Bounds,
    right_bounds: Bounds,
    levels: int = 10,
) -> DataFrame:
    """Join the rows whose intervals overlap by a positive length. The two sides must not share any column names.

    Bounds name two numeric columns: the start and the exclusive end, where a null end is unbounded. Intervals with a
    null start or with end <= start match nothing. Both sides are scanned twice, so they should be materialized. The
    only false-positive candidates are pairs where one ends and the other starts in the same of the 2^``levels`` leaves.
    """
    left = left.filter(_ends_after(left_bounds[1], left_bounds[0]))
    right = right.filter(_ends_after(right_bounds[1], right_bounds[0]))
    starts = left.select(left_bounds[0]).union(right.select(right_bounds[0]))
    split_points = sorted(
        set(starts.agg(quantile_cuts(col(left_bounds[0]), 2**levels)).first()[0] or ())
    )
    # Positive cells join left intervals to right starts; negative cells join right intervals to left starts.
    left_cells = _explode_segment_tree_nodes(left, left_bounds, split_points, 1)
    right_cells = _explode_segment_tree_nodes(right, right_bounds, split_points, -1)
    if is_broadcastable(left_cells) or is_broadcastable(right_cells):
        candidates = left_cells.join(right_cells, _CELL)
    else:
        candidates = grid_join(left_cells, right_cells, [_CELL])
    matches_cell_sign = (col(left_bounds[0]) <= col(right_bounds[0])) == (
        col(_CELL) > 0
    )
    overlaps = _ends_after(left_bounds[1], right_bounds[0]) & _ends_after(
        right_bounds[1], left_bounds[0]
    )
    return candidates.filter(matches_cell_sign & overlaps).drop(_CELL)


def _ends_after(end_col: str, point_col: str) -> Column:
    return isnotnull(point_col) & (isnull(end_col) | (col(end_col) > col(point_col)))


def _explode_segment_tree_nodes(
    df: DataFrame, bounds: Bounds, split_points: list, sign: int
) -> DataFrame:
    """Explode each row into the nodes that cover its interval and the nodes that contain its start.

    The former are signed with ``sign`` and the latter with ``-sign``. Node n has children 2n and 2n + 1.
    """
    height = len(split_points).bit_length()
    ranked = with_rank(
        with_rank(df, _FIRST, bounds[0], split_points), _LAST, bounds[1], split_points
    )
    start_leaf = col(_FIRST) + 2**height
    stop_leaf = when(isnull(bounds[1]), 2**height).otherwise(col(_LAST) + 1) + 2**height
    level = col("_level")
    low = -call_function("shiftright", -start_leaf, level)
    high = call_function("shiftright", stop_leaf, level)
    covering_nodes = (
        when((low < high) & (bound % 2 == 1), sign * node)
        for bound, node in ((low, low), (high, high - 1))
    )
    cells = array(
        *covering_nodes, -sign * call_function("shiftright", start_leaf, level)
    )
    by_level = ranked.withColumn("_level", explode(sequence(lit(0), lit(height))))
    return by_level.select(*df.columns, explode(cells).alias(_CELL)).filter(
        isnotnull(_CELL)
    )
