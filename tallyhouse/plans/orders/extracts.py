"""Row-level extracts of the order tables. Pass-through columns keep their source values."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallyhouse.functions.numbers import is_finite
from tallyhouse.functions.times import in_time_range
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.exchange import FORMAT_OPTIONS, read_export, write_export
from tallyhouse.sources.workspace import new_run_folder, resolve_store_folder


class PriceBand(NamedTuple):
    """A price range from ``low`` (inclusive) to ``high`` (exclusive)."""

    name: str
    low: int
    high: int


PRICE_BANDS = (
    PriceBand("small", 0, 10_000),
    PriceBand("medium", 10_000, 100_000),
    PriceBand("large", 100_000, 300_000),
    PriceBand("top", 300_000, 1_000_000),
)

HIGH_DISCOUNT = 0.05


def lines_shipped(
    spark: SparkSession,
    data_dir: str,
    start: date = date(1997, 1, 1),
    end: date = date(1997, 4, 1),
) -> DataFrame:
    """Return the part, quantity and price of line items shipped from ``start`` (inclusive) to ``end`` (exclusive)."""
    return (
        read_table(spark, data_dir, "lineitem")
        .filter(in_time_range(col("l_shipdate"), start, end))
        .select(
            "l_orderkey", "l_partkey", "l_quantity", "l_extendedprice", "l_shipdate"
        )
    )


def net_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's discounted price and discount band (none, low, high or invalid)."""
    price = col("l_extendedprice")
    discount = col("l_discount")
    is_valid = discount.between(0, 1)
    band = (
        when(discount == 0, "none")
        .when(discount < HIGH_DISCOUNT, "low")
        .otherwise("high")
    )
    return read_table(spark, data_dir, "lineitem").select(
        "l_orderkey",
        "l_linenumber",
        when(is_valid & is_finite(price), price * (1 - discount)).alias("net_price"),
        when(is_valid, band).otherwise("invalid").alias("discount_band"),
    )


def shortlisted_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mid-sized red parts and gears of type ECONOMY, PROMO or STANDARD, excluding Brand#13."""
    name, brand = col("p_name"), col("p_brand")
    return (
        read_table(spark, data_dir, "part")
        .filter(col("p_size").between(10, 30))
        .filter(col("p_type").isin("ECONOMY", "PROMO", "STANDARD"))
        .filter(name.startswith("red ") | name.endswith("gear"))
        .filter(brand.isNull() | (brand != "Brand#13"))
        .select("p_partkey", "p_name", "p_brand", "p_type", "p_size")
    )


def orders_with_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with the customer's market segment, dropping orders with no matching customer."""
    columns = ["o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"]
    orders = read_table(spark, data_dir, "orders").select(*columns)
    segments = read_table(spark, data_dir, "customer").select(
        col("c_custkey").alias("o_custkey"), "c_mktsegment"
    )
    return lookup_join(orders, segments, ["o_custkey"]).select(*columns, "c_mktsegment")


def orders_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with at least one returned line item."""
    returned_lines = read_table(spark, data_dir, "lineitem").filter(
        col("l_returnflag") == "R"
    )
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"
    )
    return orders.join(_distinct_order_keys(returned_lines), "o_orderkey", "left_semi")


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no line items."""
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate"
    )
    return orders.join(
        _distinct_order_keys(read_table(spark, data_dir, "lineitem")),
        "o_orderkey",
        "left_anti",
    )


def order_price_bands(
    spark: SparkSession, data_dir: str, bands: Sequence[PriceBand] = PRICE_BANDS
) -> DataFrame:
    """Assign each order to a price band, with null band columns if none matches.

    The bands are combined into a single expression to avoid the nested-loop join that a range condition would need.
    """
    price = col("o_totalprice")
    band_cases = [
        when((price >= band.low) & (price < band.high), struct(*map(lit, band)))
        for band in bands
    ]
    band = coalesce(*band_cases).cast(
        "struct<price_band: string, band_low: bigint, band_high: bigint>"
    )
    orders = read_table(spark, data_dir, "orders").withColumn("band", band)
    return orders.select("o_orderkey", "o_totalprice", "band.*")


def export_orders(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export all orders to new CSV, JSON and ORC folders, and return the rows as read back from each."""
    folder = new_run_folder(
        resolve_store_folder(spark, store, "order-exports"), "orders"
    )
    orders = read_table(spark, data_dir, "orders")
    exported_dfs = []
    for file_format in FORMAT_OPTIONS:
        write_export(orders, f"{folder}/{file_format}", file_format)
        exported_df = read_export(
            spark, f"{folder}/{file_format}", file_format, orders.schema
        )
        exported_dfs.append(
            exported_df.select(lit(file_format).alias("file_format"), *orders.columns)
        )
    return reduce(DataFrame.unionByName, exported_dfs)


def _distinct_order_keys(lines: DataFrame) -> DataFrame:
    """Deduplicate order keys. The join needs this shuffle anyway, and partial aggregation shrinks huge orders first."""
    return lines.select(col("l_orderkey").alias("o_orderkey")).distinct()
