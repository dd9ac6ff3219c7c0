"""Compare two event types per account and day.

The jobs are equivalent to a full outer join and to multiset union, intersection and difference. Both sides come from
the same log, so each job counts both types in a single scan and returns multiplicities as counts, not repeated rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, least, lit, nullif

from tallyhouse.functions.times import to_calendar_date
from tallyhouse.sources.catalog import read_deduplicated

_ACCOUNT_DAY_KEYS = ("account_id", "event_date")


def daily_purchases_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase and error counts for account-days with either. A type with no events has a null count."""
    daily_counts = _count_by_day(spark, data_dir, "purchase", "error").filter(
        col("account_id").isNotNull()
    )
    count_columns = [
        nullif(col(f"{event_type}s"), lit(0)).alias(f"n_{event_type}s")
        for event_type in ("purchase", "error")
    ]
    return daily_counts.select(*_ACCOUNT_DAY_KEYS, *count_columns)


def days_with_click_or_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account-days with a click or a purchase, with the combined count as ``n_copies``.

    Signed-out visitors count as one account.
    """
    daily_counts = _count_by_day(spark, data_dir, "click", "purchase")
    return daily_counts.select(
        *_ACCOUNT_DAY_KEYS, (col("clicks") + col("purchases")).alias("n_copies")
    )


def days_with_click_and_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account-days with both a click and a purchase, with the smaller count as ``n_copies``.

    Signed-out visitors count as one account.
    """
    daily_counts = _count_by_day(spark, data_dir, "click", "purchase")
    return daily_counts.select(
        *_ACCOUNT_DAY_KEYS, least("clicks", "purchases").alias("n_copies")
    ).filter(col("n_copies") > 0)


def days_with_spare_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account-days with more clicks than purchases, with the difference as ``n_copies``.

    Signed-out visitors count as one account.
    """
    clicks = col("clicks")
    purchases = col("purchases")
    daily_counts = _count_by_day(spark, data_dir, "click", "purchase").filter(
        clicks > purchases
    )
    return daily_counts.select(
        *_ACCOUNT_DAY_KEYS,
        (clicks - purchases).alias("n_copies"),
        (purchases == 0).alias("no_purchase"),
    )


def _count_by_day(spark: SparkSession, data_dir: str, *event_types: str) -> DataFrame:
    """Count distinct events of each type, in a column named ``<type>s``, for account-days that have any."""
    return (
        read_deduplicated(
            spark,
            data_dir,
            "activity_log",
            "event_id",
            "account_id",
            "event_type",
            "event_time",
        )
        .filter(col("event_type").isin(*event_types) & col("event_time").isNotNull())
        .groupBy("account_id", to_calendar_date("event_time").alias("event_date"))
        .agg(
            *(
                count_if(col("event_type") == event_type).alias(f"{event_type}s")
                for event_type in event_types
            )
        )
    )
