"""Product counts and units sold (net of returns) by tag and category subtree, plus ABC classification."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    col,
    count,
    explode,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import fixed_point_to_double, to_wide_decimal
from tallyhouse.operators.hierarchy import subtree_totals
from tallyhouse.operators.ordered import Ordered, row_number, running_sum, total
from tallyhouse.sources.catalog import read_deduplicated, read_table
from tallyhouse.sources.workspace import materialize

# Cumulative percentages of total sales value at which classes A and B end.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count, count of products ever ordered and net units for each tag."""
    tags = array_distinct(array_remove(array_compact("tags"), ""))
    return (
        _read_products_with_units(spark, data_dir)
        .select(explode(tags).alias("tag"), "units")
        .groupBy("tag")
        .agg(
            count("*").alias("n_products"),
            count("units").alias("n_products_sold"),
            zeroifnull(F.sum("units")).alias("net_units"),
        )
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up category counts, product counts and net units over each category's subtree, at any depth.

    Categories in a cycle all belong to each other's subtrees, and each is counted once.
    """
    direct_totals = (
        _read_products_with_units(spark, data_dir)
        .groupBy("category_id")
        .agg(count("*").alias("n_products"), F.sum("units").alias("net_units"))
    )
    categories = read_table(spark, data_dir, "categories").join(
        direct_totals, "category_id", "left"
    )
    measures = ["n_categories", "n_products", "net_units"]
    return subtree_totals(
        categories.withColumn("n_categories", lit(1)),
        "category_id",
        "parent_id",
        measures,
    )


def product_value_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by net units times list price and assign ABC inventory classes.

    ``cumulative_share`` is the fraction of total value up to and including the product. Ties are broken by lowest
    product ID. Products without a positive value are excluded.
    """
    cents = col("cents")
    cumulative_cents = col("so_far")
    total_cents = col("in_all")
    product_values = _read_products_with_units(spark, data_dir).select(
        "product_id",
        (to_wide_decimal(col("units")) * col("price_cents")).alias("cents"),
    )
    positive_values = materialize(
        product_values.filter(cents > 0), "product-values"
    ).withColumn("minus_cents", -cents)
    ranked = Ordered.of(
        positive_values, [], ["minus_cents", "product_id"]
    ).with_measures(
        value_rank=row_number(), so_far=running_sum(cents), in_all=total(cents)
    )

    def is_prior_share_below(percent: int) -> Column:
        return (cumulative_cents - cents) * 100 < total_cents * percent

    value_class = (
        when(is_prior_share_below(CLASS_A_PERCENT), "A")
        .when(is_prior_share_below(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        "product_id",
        "value_rank",
        fixed_point_to_double(cents, 2).alias("list_value"),
        (cumulative_cents.cast("double") / total_cents.cast("double")).alias(
            "cumulative_share"
        ),
        value_class.alias("value_class"),
    )


def _read_products_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read products with their net ``units``, which is null for products never ordered."""
    # Aggregate before joining to avoid skew from best sellers.
    units = (
        read_deduplicated(
            spark,
            data_dir,
            "checkout_lines",
            "checkout_id",
            "line_no",
            "product_id",
            "quantity",
        )
        .groupBy("product_id")
        .agg(F.sum(zeroifnull("quantity")).alias("units"))
    )
    return read_table(spark, data_dir, "products").join(units, "product_id", "left")
