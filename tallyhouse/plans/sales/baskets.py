"""Market basket analysis of products frequently bought together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.pairs import frequent_pairs
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.workspace import Scratch


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Return product pairs bought together in at least ``min_baskets`` checkouts, with their counts and lift.

    Lift is the ratio of observed co-occurrence to that expected under independence. Baskets of any size are included.
    """
    purchases = (
        read_table(spark, data_dir, "checkout_lines")
        .filter(col("product_id").isNotNull() & (col("quantity") > 0))
        .select(col("checkout_id").alias("basket"), col("product_id").alias("item"))
    )
    with Scratch(spark, "baskets") as scratch:
        basket_items = scratch.save(purchases.distinct())
        n_baskets = basket_items.select("basket").distinct().count()
        pairs = frequent_pairs(basket_items, min_baskets)
    lift = (
        col("n_both").cast("double")
        * n_baskets
        / (col("n_a").cast("double") * col("n_b"))
    )
    return pairs.withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b"}
    ).withColumn("lift", lift)
