"""Profile the activity log by event type, product, value, account and arrival date.

Event types are compared exactly, so a misspelt type is reported as a separate type.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    element_at,
    exp,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    ln,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    percentile_approx,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions.numbers import decade, is_finite
from tallyhouse.functions.times import to_calendar_date, micros_between
from tallyhouse.operators.statistics import (
    SKETCH_BITS,
    exact_quantiles,
    heavy_hitters,
    trimmed_mean,
)
from tallyhouse.sources.catalog import read_deduplicated, read_table
from tallyhouse.sources.workspace import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and exact distinct counts of events, accounts, devices and products per event type."""
    return (
        read_table(spark, data_dir, "activity_log")
        .groupBy("event_type")
        .agg(
            count("*").alias("n_rows"),
            *(
                count_distinct(f"{entity}_id").alias(f"n_{entity}s")
                for entity in ("event", "account", "device", "product")
            ),
        )
    )


def estimated_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts and the p50, p95 and p99 of finite values per event type.

    Runs in a single pass and shuffles only sketches.
    """
    finite_value = when(is_finite(col("event_value")), col("event_value"))
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        read_table(spark, data_dir, "activity_log")
        .groupBy("event_type")
        .agg(
            count(finite_value).alias("n_values"),
            hll_sketch_estimate(hll_sketch_agg("account_id", SKETCH_BITS)).alias(
                "approx_accounts"
            ),
            percentile_approx(
                finite_value, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(quantiles)}
        )
        .drop("quantiles")
    )


def busiest_products(
    spark: SparkSession, data_dir: str, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return products that appear in at least ``share`` of the rows with a product id, with estimated row counts."""
    return heavy_hitters(
        read_table(spark, data_dir, "activity_log"), "product_id", share, tolerance
    )


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin event values by sign and order of magnitude, with each bin's count and geometric mean of absolute values."""
    value = col("event_value")
    value_kind = (
        when(value.isNull(), "missing")
        .when(~is_finite(value), "not_finite")
        .when(value == 0, "zero")
        .when(value > 0, "positive")
        .otherwise("negative")
    )
    magnitude = when(is_finite(value) & (value != 0), F.abs(value))
    return (
        read_deduplicated(spark, data_dir, "activity_log", "event_id", "event_value")
        .select(value_kind.alias("value_kind"), magnitude.alias("magnitude"))
        .groupBy("value_kind", decade(col("magnitude")).alias("decade"))
        .agg(
            count("*").alias("n_events"),
            exp(avg(ln("magnitude"))).alias("geometric_mean"),
        )
    )


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's event counts by type (e.g. 'click=3,view=10'), purchase count and most frequent type."""
    counts = col("counts")
    # The entries are sorted by type, so ties resolve to the type that sorts first.
    top_position = array_position(
        map_values(counts), array_max(map_values(counts))
    ).cast("int")
    entries = transform(
        map_entries(counts), lambda entry: concat_ws("=", entry["key"], entry["value"])
    )
    return (
        read_deduplicated(
            spark, data_dir, "activity_log", "event_id", "account_id", "event_type"
        )
        .filter(col("account_id").isNotNull() & col("event_type").isNotNull())
        .groupBy("account_id", "event_type")
        .agg(count("*").alias("n"))
        .groupBy("account_id")
        .agg(
            map_from_entries(sort_array(collect_list(struct("event_type", "n")))).alias(
                "counts"
            )
        )
        .select(
            "account_id",
            size(counts).alias("n_types"),
            try_element_at(counts, lit("purchase")).alias("n_purchases"),
            element_at(map_keys(counts), top_position).alias("top_type"),
            array_join(entries, ",").alias("type_counts"),
        )
    )


def typical_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed mean of each account's finite, non-negative event values, dropping 10% from each tail."""
    value = col("event_value")
    events = read_deduplicated(
        spark, data_dir, "activity_log", "event_id", "account_id", "event_value"
    ).filter(col("account_id").isNotNull() & (value >= 0) & is_finite(value))
    return trimmed_mean(events, ["account_id"], "event_value", "event_id", one_in=10)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of delivery delay in seconds per arrival date, to help choose a late-data threshold.

    Events from devices whose clock runs ahead have a negative delay and are also counted in ``n_ahead``.
    """
    delay_seconds = micros_between(col("event_time"), col("received_at")) / 1e6
    delays = (
        read_deduplicated(
            spark, data_dir, "activity_log", "event_id", "event_time", "received_at"
        )
        .filter(col("event_time").isNotNull())
        .select(
            to_calendar_date("received_at").alias("received_date"),
            delay_seconds.alias("seconds"),
        )
    )
    return exact_quantiles(
        materialize(delays, "delays"),
        ["received_date"],
        "seconds",
        {"median_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99},
        n_events=count("*"),
        n_ahead=count_if(col("seconds") < 0),
    )
