"""Activity, reach and retention metrics for accounts and devices.

Activity is first reduced to distinct account-days or account-weeks. The date range then bounds the number of rows
per account, however active it is, so ordinary window functions are safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from tallyhouse.functions.nulls import drop_null_rows
from tallyhouse.functions.times import to_calendar_date
from tallyhouse.operators.statistics import SKETCH_BITS
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.stored import MergeOnReadTable
from tallyhouse.sources.workspace import materialize, resolve_store_folder


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of accounts first seen in the same week. Weeks start on Monday."""
    account_weeks = (
        _read_visits(spark, data_dir, "account_id")
        .select("account_id", trunc("day", "week").alias("week"))
        .distinct()
    )
    return (
        account_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("account_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(count("*").alias("n_active"))
        # Every account is active in its first week, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def rolling_active_accounts(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact active account counts over the trailing ``spans`` days, for every date from first to last activity.

    Each active day covers its account for the window length or until the account's next active day, whichever comes
    first. It is therefore enough to count active days by date and by the gap to the next one.
    """
    next_active_day = lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    interval_counts = (
        _read_visits(spark, data_dir, "account_id")
        .distinct()
        .select(
            "day",
            least(datediff(next_active_day, "day"), lit(max(spans))).alias("n_days"),
        )
        .groupBy("day", "n_days")
        .agg(count("*").alias("n_accounts"))
    )
    active_counts = (
        interval_counts.select(
            "day",
            "n_accounts",
            explode(sequence(lit(0), col("n_days") - 1)).alias("age"),
        )
        .groupBy(date_add("day", col("age")).alias("event_date"))
        .agg(
            *(
                F.sum(when(col("age") < span, col("n_accounts"))).alias(
                    f"active_{span}d"
                )
                for span in spans
            )
        )
    )
    date_spine = interval_counts.agg(
        sequence(F.min("day"), F.max("day")).alias("dates")
    ).select(explode("dates").alias("event_date"))
    return date_spine.join(active_counts, "event_date", "left").fillna(0)


def device_reach(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches and estimate distinct devices per day, week and month from them alone.

    New sketches are merged into the stored ones. Merging is idempotent, so the log can be batched or replayed.
    """
    sketches = MergeOnReadTable(
        spark,
        f"{resolve_store_folder(spark, store, 'device-reach')}/daily_sketches",
        lambda rows: rows.groupBy("day").agg(hll_union_agg("sketch").alias("sketch")),
    )
    visits_by_day = _read_visits(spark, data_dir, "device_id").groupBy("day")
    sketches.merge(
        visits_by_day.agg(hll_sketch_agg("device_id", SKETCH_BITS).alias("sketch"))
    )
    return reach_by_period(sketches.read())


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct device estimates per day, week (starting Monday) and month."""
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("sketch", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            count("*").cast("int").alias("n_days"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_devices"),
        )
    )


def audience_overlap(
    spark: SparkSession, data_dir: str, store: str | None = None, sample_bits: int = 16
) -> DataFrame:
    """Store daily theta sketches and estimate the devices shared, lost and gained between weeks from them alone.

    A sketch retains the 2^``sample_bits`` smallest device hashes, so smaller audiences are counted exactly. For larger
    ones, a count c out of u devices in the union of two weeks has a standard error of at most
    sqrt(c * u / 2^``sample_bits``). New sketches are merged into the stored ones, so the log can be batched or replayed.
    """
    sketches = MergeOnReadTable(
        spark,
        f"{resolve_store_folder(spark, store, 'audience-overlap')}/daily_sketches",
        lambda rows: rows.groupBy("day").agg(
            theta_union_agg("sketch", sample_bits).alias("sketch")
        ),
    )
    visits_by_day = _read_visits(spark, data_dir, "device_id").groupBy("day")
    sketches.merge(
        visits_by_day.agg(theta_sketch_agg("device_id", sample_bits).alias("sketch"))
    )
    return overlap_by_week(sketches.read(), sample_bits)


def overlap_by_week(sketches: DataFrame, sample_bits: int) -> DataFrame:
    """Estimate the device intersection and differences for each pair of weeks (starting Monday) with sketches."""
    weekly_sketches = sketches.groupBy(trunc("day", "week").alias("week")).agg(
        theta_union_agg("sketch", sample_bits)
    )
    weekly_sketches = materialize(
        weekly_sketches.toDF("week", "sketch"), "weekly-sketches"
    )
    # This unpartitioned window is safe: it sees only one date per week, not the sketches.
    earlier_weeks = collect_list("week").over(
        Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    )
    week_pairs = weekly_sketches.select(
        earlier_weeks.alias("earlier"), col("week").alias("week_b")
    )
    week_pairs = week_pairs.select(explode("earlier").alias("week_a"), "week_b")
    return (
        week_pairs.join(weekly_sketches.toDF("week_a", "a"), "week_a")
        .join(weekly_sketches.toDF("week_b", "b"), "week_b")
        .select(
            *("week_a", "week_b"),
            theta_sketch_estimate(theta_intersection("a", "b")).alias("approx_both"),
            theta_sketch_estimate(theta_difference("a", "b")).alias("approx_only_a"),
            theta_sketch_estimate(theta_difference("b", "a")).alias("approx_only_b"),
        )
    )


def _read_visits(spark: SparkSession, data_dir: str, visitor: str) -> DataFrame:
    events = drop_null_rows(
        read_table(spark, data_dir, "activity_log"), visitor, "event_time"
    )
    return events.select(visitor, to_calendar_date("event_time").alias("day"))
