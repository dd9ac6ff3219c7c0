"""Potential promotion reach by account segment."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    greatest,
    isnotnull,
    isnull,
    least,
    when,
)

from tallyhouse.functions.times import MICROSECOND, to_micros
from tallyhouse.operators.intervals import overlap_join
from tallyhouse.operators.ordered import Ordered, lag_row
from tallyhouse.plans.accounts.changes import segment_periods
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.workspace import materialize


def promotion_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each promotion and segment, the accounts that were in the segment while the promotion was active.

    ``n_accounts`` counts members at any point in the promotion, and ``n_throughout`` members for its full duration.
    ``account_days`` is the total overlap in days, or null if it is unbounded. A promotion with no end is open-ended,
    and one that doesn't end after its start is never active. Null is a valid segment; deleted accounts belong to none.
    """
    periods = segment_periods(
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "account_updates"),
    )
    entered_at = to_micros(col("valid_from")).alias("entered")
    left_at = to_micros(col("valid_to")).alias("left")
    memberships = materialize(
        periods.select("account_id", "segment", entered_at, left_at), "segment-stays"
    )
    memberships = (
        Ordered.of(memberships, ["account_id", "segment"], ["entered"])
        .with_measures(before=lag_row("left"))
        .rows
    )
    memberships = materialize(
        memberships.select(
            "segment", "entered", "left", col("before.left").alias("last_left")
        ),
        "segment-stays",
    )
    promotions = read_table(spark, data_dir, "promotions").select(
        "promotion_id",
        to_micros(col("starts_at")).alias("start"),
        to_micros(col("ends_at")).alias("end"),
    )
    # Count each account only at its first overlapping membership, so joined rows aggregate without a distinct shuffle.
    is_first_overlap = isnull("last_left") | (col("last_left") <= col("start"))
    overlap_end = least("left", "end")
    covers_promotion = (col("entered") <= col("start")) & overlap_end.eqNullSafe(
        col("end")
    )
    overlap_days = (overlap_end - greatest("entered", "start")) / (
        timedelta(days=1) // MICROSECOND
    )
    return (
        overlap_join(memberships, promotions, ("entered", "left"), ("start", "end"))
        .groupBy("promotion_id", "segment")
        .agg(
            count_if(is_first_overlap).alias("n_accounts"),
            count_if(covers_promotion).alias("n_throughout"),
            when(every(isnotnull(overlap_days)), F.sum(overlap_days)).alias(
                "account_days"
            ),
        )
    )
