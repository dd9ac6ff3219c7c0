"""Repeat purchase analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    lit,
    product,
    when,
)

from tallyhouse.functions.nulls import drop_null_rows
from tallyhouse.functions.times import to_calendar_date
from tallyhouse.operators.ranking import top_k
from tallyhouse.sources.catalog import read_table


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of buyers who place a second checkout within N days, by first-checkout channel.

    Uses the Kaplan-Meier estimator, because recent buyers are right-censored and would bias a plain average low.
    A buyer stays in the risk set (``n_waiting``) until they purchase again or the data ends. The result has a row
    for each day with at least one repeat purchase or censored buyer.

    The checkouts may be an extract of a longer history. ``is_new`` is true only for accounts created after the
    extract starts, whose first observed checkout is their first ever. All other accounts get a separate curve.
    """
    checkouts = read_table(spark, data_dir, "checkouts")
    start_time = checkouts.agg(F.min("placed_at")).scalar()
    end_date = checkouts.agg(to_calendar_date(F.max("placed_at"))).scalar()
    signups = read_table(spark, data_dir, "accounts").select("account_id", "created_at")
    first_two_checkouts = top_k(
        drop_null_rows(checkouts, "account_id"),
        ["account_id"],
        ["placed_at", "checkout_id"],
        2,
        "number",
    )
    buyers = first_two_checkouts.groupBy("account_id").agg(
        F.max(when(col("number") == 1, col("channel"))).alias("first_channel"),
        to_calendar_date(F.min("placed_at")).alias("first_day"),
        to_calendar_date(F.max(when(col("number") == 2, col("placed_at")))).alias(
            "second_day"
        ),
    )
    # These windows run over one row per curve and day, so the date range bounds their partition size.
    days_asc_window = Window.partitionBy("is_new", "first_channel").orderBy("days")
    days_desc_window = Window.partitionBy("is_new", "first_channel").orderBy(
        desc("days")
    )
    survival_prob = product(1 - col("n_returned") / col("n_waiting")).over(
        days_asc_window
    )
    return (
        buyers.join(signups, "account_id", "left")
        .withColumn("is_new", coalesce(col("created_at") >= start_time, lit(False)))
        .withColumn("days", datediff(coalesce("second_day", end_date), "first_day"))
        .groupBy("is_new", "first_channel", "days")
        .agg(count("*").alias("n_ended"), count("second_day").alias("n_returned"))
        .withColumn("n_waiting", F.sum("n_ended").over(days_desc_window))
        .select(
            "is_new",
            "first_channel",
            "days",
            "n_waiting",
            "n_returned",
            (1 - survival_prob).alias("returned_share"),
        )
    )
