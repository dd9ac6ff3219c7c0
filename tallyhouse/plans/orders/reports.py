"""Aggregate reports on the order tables.

Prices are stored as doubles. Each is rounded to two decimal places and summed exactly, so totals don't depend on
row order. Invalid values (non-finite or out of range) are excluded from sums, but their rows are still counted.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_samp,
    datediff,
    grouping_id,
    isnotnull,
    stddev_samp,
    trunc,
    try_divide,
    weekday,
    when,
)

from tallyhouse.functions.numbers import (
    AMOUNT_LIMIT,
    RATE_LIMIT,
    hundredths,
    fixed_point_to_double,
    to_wide_decimal,
)
from tallyhouse.functions.times import to_calendar_date, in_time_range
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.statistics import exact_quantiles
from tallyhouse.sources.catalog import read_table


def revenue_by_region(
    spark: SparkSession, data_dir: str, year: int = 1997
) -> DataFrame:
    """Return the line item count and discounted revenue per customer region for orders placed in ``year``."""
    orders = (
        read_table(spark, data_dir, "orders")
        .filter(
            in_time_range(col("o_orderdate"), date(year, 1, 1), date(year + 1, 1, 1))
        )
        .select(col("o_orderkey").alias("l_orderkey"), "o_custkey")
    )
    lines = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_extendedprice", "l_discount"
    )
    net_price = hundredths(col("l_extendedprice")) * (
        100 - hundredths(col("l_discount"), RATE_LIMIT)
    )
    sum_exprs = [F.sum("n_lines").alias("n_lines"), F.sum("net").alias("net")]
    # Pre-aggregate to one row per join key to avoid skew from large customers or nations.
    return (
        lookup_join(lines, orders, ["l_orderkey"])
        .groupBy("o_custkey")
        .agg(
            count("*").alias("n_lines"), F.sum(to_wide_decimal(net_price)).alias("net")
        )
        .join(
            read_table(spark, data_dir, "customer"),
            col("o_custkey") == col("c_custkey"),
        )
        .groupBy("c_nationkey")
        .agg(*sum_exprs)
        .join(
            read_table(spark, data_dir, "nation"),
            col("c_nationkey") == col("n_nationkey"),
        )
        .join(
            read_table(spark, data_dir, "region"),
            col("n_regionkey") == col("r_regionkey"),
        )
        .groupBy("r_name")
        .agg(*sum_exprs)
        .select(
            "r_name", "n_lines", fixed_point_to_double(col("net"), 4).alias("revenue")
        )
    )


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity, price before and after discount and tax, and mean discount by return flag and line status."""
    lines = read_table(spark, data_dir, "lineitem").select(
        "l_returnflag",
        "l_linestatus",
        hundredths(col("l_quantity")).alias("quantity"),
        hundredths(col("l_extendedprice")).alias("price"),
        hundredths(col("l_discount"), RATE_LIMIT).alias("discount"),
        hundredths(col("l_tax"), RATE_LIMIT).alias("tax"),
    )
    # Discount and tax rates have low cardinality, so pre-aggregate and apply them per group instead of per line.
    totals_by_rate = lines.groupBy(
        "l_returnflag", "l_linestatus", "discount", "tax"
    ).agg(
        count("*").alias("n_lines"),
        F.sum(to_wide_decimal(col("quantity"))).alias("quantity"),
        F.sum(to_wide_decimal(col("price"))).alias("price"),
    )
    n_lines = col("n_lines")
    discount = col("discount")
    net_price = col("price") * (100 - discount)
    n_discounts = F.sum(when(discount.isNotNull(), n_lines))
    return totals_by_rate.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum(n_lines).alias("n_lines"),
        fixed_point_to_double(F.sum("quantity"), 2).alias("sum_quantity"),
        fixed_point_to_double(F.sum("price"), 2).alias("sum_price"),
        fixed_point_to_double(F.sum(net_price), 4).alias("sum_net"),
        fixed_point_to_double(F.sum(net_price * (100 + col("tax"))), 6).alias(
            "sum_charge"
        ),
        (F.sum(discount * n_lines) / (n_discounts * 100)).alias("avg_discount"),
    )


def order_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and value by status and priority (level 0), status (1), priority (2) and overall (3)."""
    dimensions = ["o_orderstatus", "o_orderpriority"]
    # The cube replicates its input for each grouping set, so pre-aggregate to the finest grain first.
    return (
        read_table(spark, data_dir, "orders")
        .groupBy(*dimensions)
        .agg(
            count("*").alias("n_orders"),
            F.sum(to_wide_decimal(hundredths(col("o_totalprice")))).alias("cents"),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            F.sum("n_orders").alias("n_orders"),
            fixed_point_to_double(F.sum("cents"), 2).alias("total_price"),
        )
        .select("grouping_level", *dimensions, "n_orders", "total_price")
    )


def price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line price mean, stddev, exact median and p95, and correlation with quantity, by return flag."""
    price = col("l_extendedprice")
    quantity = col("l_quantity")
    is_valid = (F.abs(price) < AMOUNT_LIMIT) & (F.abs(quantity) < AMOUNT_LIMIT)
    both_have_variance = (F.min(price) < F.max(price)) & (
        F.min(quantity) < F.max(quantity)
    )
    correlation = try_divide(
        covar_samp(quantity, price), stddev_samp(quantity) * stddev_samp(price)
    )
    return exact_quantiles(
        read_table(spark, data_dir, "lineitem").filter(is_valid),
        ["l_returnflag"],
        "l_extendedprice",
        {"median_price": 0.5, "p95_price": 0.95},
        n_lines=count("*"),
        mean_price=avg(price),
        stddev_price=stddev_samp(price),
        quantity_price_corr=when(both_have_variance, correlation),
    ).select(
        "l_returnflag",
        "n_lines",
        "mean_price",
        "stddev_price",
        "median_price",
        "p95_price",
        "quantity_price_corr",
    )


def shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize calendar days from order to shipment by order month, with counts of early and weekend shipments."""
    lines = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", to_calendar_date("l_shipdate").alias("shipped")
    )
    orders = read_table(spark, data_dir, "orders").select(
        col("o_orderkey").alias("l_orderkey"),
        to_calendar_date("o_orderdate").alias("ordered"),
    )
    delay = datediff("shipped", "ordered")
    return (
        lookup_join(
            lines.filter(isnotnull("shipped")),
            orders.filter(isnotnull("ordered")),
            ["l_orderkey"],
        )
        .groupBy(trunc("ordered", "month").alias("order_month"))
        .agg(
            count("*").alias("n_lines"),
            F.min(delay).alias("min_days"),
            F.max(delay).alias("max_days"),
            avg(delay).alias("avg_days"),
            count_if(delay < 0).alias("n_early"),
            count_if(weekday("shipped") >= 5).alias("n_weekend"),
        )
    )
