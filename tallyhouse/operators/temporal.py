"""As-of and interval joins. Rows with a null key or timestamp never match."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    struct,
)

from tallyhouse.functions.nulls import drop_null_rows
from tallyhouse.functions.times import period_index
from tallyhouse.operators.ordered import Ordered, forward_fill
from tallyhouse.operators.search import count_leading
from tallyhouse.operators.skew import grid_join, is_broadcastable

# Maximum number of rows that an as-of lookup broadcasts, regardless of Spark's size estimate.
MAX_BROADCAST_ROWS = 200_000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time: str,
    row_id: str,
    into: str,
) -> DataFrame:
    """Add to each left row, as the struct ``into``, the latest right row with the same key at or before its time.

    Both sides have the columns ``on``, ``time`` and ``row_id``, and ties between right rows go to the greatest
    ``row_id``. The struct is null if there is no match. Both sides are unioned into one sorted timeline and the
    right rows are forward-filled, which avoids join fan-out.
    """
    candidates = drop_null_rows(right, *on, time).select(
        *on, time, row_id, _payload_struct(right, on).alias("_offer")
    )
    timeline = left.withColumn("_is_left", lit(True)).unionByName(
        candidates.withColumn("_is_left", lit(False)), allowMissingColumns=True
    )
    matched = Ordered.of(timeline, on, [time, "_is_left", row_id]).with_measures(
        **{into: forward_fill(col("_offer"))}
    )
    return matched.rows.filter("_is_left").select(*left.columns, into)


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time: str,
    row_id: str,
    into: str,
) -> DataFrame:
    """Run an ``asof_join`` against a right side that is expected to be small, such as a price list.

    If the right side passes a size check, it is broadcast and searched, so the left side is not shuffled.
    """
    if not is_broadcastable(right) or (n_rows := right.count()) > MAX_BROADCAST_ROWS:
        return asof_join(left, right, on, time, row_id, into)
    version = struct(
        col(time).alias("since"),
        col(row_id).alias("id"),
        _payload_struct(right, on).alias("row"),
    )
    histories = (
        drop_null_rows(right, *on, time)
        .groupBy(*on)
        .agg(sort_array(collect_list(version)).alias("_offers"))
    )
    joined = left.join(broadcast(histories), list(on), "left")
    matched = count_leading(
        joined, "_n_earlier", "_offers", lambda x: x["since"] <= col(time), n_rows
    )
    return matched.select(
        *left.columns, get("_offers", col("_n_earlier") - 1)["row"].alias(into)
    )


def interval_join(
    earlier: DataFrame,
    later: DataFrame,
    on: Sequence[str],
    earlier_time: str,
    later_time: str,
    span: timedelta,
) -> DataFrame:
    """Join rows by key where ``later_time`` is between ``earlier_time`` and ``earlier_time + span``, inclusive.

    A time bucket is added to the join key, so an earlier row is only compared with rows in its own bucket and the next.
    """
    bucket_size = max(span, timedelta(seconds=1))
    start = col(earlier_time)
    end = col(earlier_time) + lit(span)
    buckets = explode(
        sequence(period_index(start, bucket_size), period_index(end, bucket_size))
    )
    pairs = grid_join(
        drop_null_rows(earlier, *on, earlier_time).withColumn("_period", buckets),
        drop_null_rows(later, *on, later_time).withColumn(
            "_period", period_index(col(later_time), bucket_size)
        ),
        [*on, "_period"],
    )
    return pairs.filter(col(later_time).between(start, end)).drop("_period")


def _payload_struct(df: DataFrame, on: Sequence[str]) -> Column:
    return struct(*(column for column in df.columns if column not in on))
