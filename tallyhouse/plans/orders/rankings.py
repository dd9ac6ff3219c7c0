"""Rankings of orders by price and customers by account balance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, col, desc, isnan, row_number

from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.ranking import rank_within, top_k
from tallyhouse.sources.catalog import read_table


def largest_orders(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` orders by finite price, ranked from 1. Ties are broken by lowest order key."""
    # Each task keeps only its local top n, and the unpartitioned ranking window processes just n rows.
    top_orders = (
        _read_priced_orders(spark, data_dir).orderBy(*_price_sort_order()).limit(n)
    )
    rank = row_number().over(Window.orderBy(*_price_sort_order()))
    return top_orders.select(
        "o_orderkey",
        rank.alias("price_rank"),
        "o_custkey",
        "o_orderdate",
        "o_totalprice",
    )


def largest_orders_per_customer(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return each customer's top ``n`` orders by finite price, ranked from 1. Ties are broken by lowest order key."""
    orders = _read_priced_orders(spark, data_dir).filter(col("o_custkey").isNotNull())
    ranked = top_k(orders, ["o_custkey"], _price_sort_order(), n, "price_rank")
    return ranked.select("o_custkey", "price_rank", "o_orderkey", "o_totalprice")


def customer_balance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's rank, dense rank and quartile within their nation, by descending balance."""
    balance = col("c_acctbal")
    columns = ["c_custkey", "c_nationkey", "c_acctbal"]
    customers = (
        read_table(spark, data_dir, "customer")
        .filter(balance.isNotNull() & ~isnan(balance))
        .select(*columns)
    )
    return rank_within(
        customers, ["c_nationkey"], -balance, "c_custkey", tiles=4
    ).select(
        *columns,
        col("rank").alias("balance_rank"),
        col("dense_rank").alias("balance_dense_rank"),
        col("tile").alias("quartile"),
    )


def _read_priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders").filter(is_finite(col("o_totalprice")))


def _price_sort_order() -> list[Column]:
    return [desc("o_totalprice"), asc("o_orderkey")]
