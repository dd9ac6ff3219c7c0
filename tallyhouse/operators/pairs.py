"""Exact item co-occurrence counts that avoid enumerating every pair in very large baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import Scratch

# A basket is large if its count of frequent items exceeds this. The value affects performance only, not results.
LARGE_BASKET_THRESHOLD = 32

# After prefix filtering, the remaining items of a large basket are self-joined in blocks of about this size.
ITEMS_PER_BLOCK = 1024


def frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    large_basket: int = LARGE_BASKET_THRESHOLD,
    block_items: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` in at least ``min_support`` baskets, with ``n_both``, ``n_a`` and ``n_b``.

    ``basket_items`` must contain distinct, non-null rows of ``basket`` and ``item``. It is scanned more than once, so
    it should be materialized.

    Infrequent items are dropped first. The prefix filter from set-similarity joins is then applied: each item is
    withheld from its ``min_support - 1`` largest baskets, if they are large. This removes at most that many of a
    pair's shared baskets, so every frequent pair still co-occurs at least once. Pairs that can't reach
    ``min_support`` even with their withheld baskets are pruned. The withheld baskets are then looked up for the
    remaining candidates, which makes the counts exact.
    """
    supports = (
        basket_items.groupBy("item")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_support)
    )
    with Scratch(basket_items.sparkSession, "pairs") as scratch:
        frequent_items = scratch.save(lookup_join(basket_items, supports, ["item"]))
        large_basket_sizes = (
            frequent_items.groupBy("basket")
            .agg(count("*").alias("size"))
            .filter(col("size") > large_basket)
        )
        large_basket_items = scratch.keep(
            lookup_join(
                frequent_items.select("basket", "item"), large_basket_sizes, ["basket"]
            )
        )
        pair_counts = _count_cooccurrences(
            _withhold_largest_baskets(
                frequent_items, large_basket_items, min_support - 1
            ),
            block_items,
        )
        candidates = scratch.keep(
            pair_counts.filter(
                col("n_met") + _max_withheld_cooccurrences() >= min_support
            )
        )
    return _add_withheld_cooccurrences(candidates, large_basket_items).filter(
        col("n_both") >= min_support
    )


def _withhold_largest_baskets(
    basket_items: DataFrame, large_basket_items: DataFrame, n_baskets: int
) -> DataFrame:
    """Remove each item from its ``n_baskets`` largest baskets, considering only large ones.

    ``withheld`` lists those baskets, or is null if the item is in no large basket. ``n_spare`` counts the item's
    remaining large baskets, capped at the number another item could have been withheld from.
    """
    is_top_ranked = col("rank") <= n_baskets
    withheld = (
        top_k(
            large_basket_items,
            ["item"],
            [desc("size"), "basket"],
            max(2 * n_baskets, 1),
            "rank",
        )
        .groupBy("item")
        .agg(
            sort_array(collect_list(when(is_top_ranked, col("basket")))).alias(
                "withheld"
            ),
            count_if(~is_top_ranked).alias("n_spare"),
        )
    )
    is_withheld = coalesce(array_contains("withheld", col("basket")), lit(False))
    return lookup_join(basket_items, withheld, ["item"], "left").filter(~is_withheld)


def _max_withheld_cooccurrences() -> Column:
    """Return an upper bound on a pair's co-occurrences in withheld baskets.

    A basket withheld for only one item can contain the other only if it is among that other item's ``n_spare`` baskets.
    """
    n_common = size(array_intersect("withheld_a", "withheld_b"))
    one_sided_bounds = [
        least(size(f"withheld_{a}") - n_common, col(f"n_spare_{b}"))
        for a, b in ("ab", "ba")
    ]
    return zeroifnull(n_common + one_sided_bounds[0] + one_sided_bounds[1])


def _count_cooccurrences(basket_items: DataFrame, block_items: int) -> DataFrame:
    """Count each pair's co-occurrences as ``n_met``. A basket of n blocks is joined as n * n cells, spread across tasks."""
    block_counts = (
        basket_items.filter(col("withheld").isNotNull())
        .groupBy("basket")
        .agg(ceil(count("*") / block_items).alias("n_blocks"))
        .filter(col("n_blocks") > 1)
    )
    with_block_counts = lookup_join(
        basket_items, block_counts, ["basket"], "left", row_key=["item"]
    ).fillna({"n_blocks": 1})
    assigned_block = pmod(xxhash64("item"), col("n_blocks"))
    all_blocks = explode(sequence(lit(0).cast("bigint"), col("n_blocks") - 1))

    def build_join_side(
        suffix: str, assigned_col: str, replicated_col: str
    ) -> DataFrame:
        item_cols = [
            col(column).alias(f"{column}_{suffix}")
            for column in ("item", "n", "withheld", "n_spare")
        ]
        return with_block_counts.select(
            "basket",
            *item_cols,
            assigned_block.alias(assigned_col),
            all_blocks.alias(replicated_col),
        )

    return (
        build_join_side("a", "row", "column")
        .join(build_join_side("b", "column", "row"), ["basket", "row", "column"])
        .filter(col("item_a") < col("item_b"))
        .groupBy(
            "item_a",
            "item_b",
            "n_a",
            "n_b",
            "withheld_a",
            "withheld_b",
            "n_spare_a",
            "n_spare_b",
        )
        .agg(count("*").alias("n_met"))
    )


def _add_withheld_cooccurrences(
    candidates: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Compute ``n_both`` by adding the baskets that contain both items but were withheld for at least one of them."""
    pair_cols = ["item_a", "item_b", "n_a", "n_b", "n_met"]
    other_item = when(
        array_contains("withheld_a", col("basket")), col("item_b")
    ).otherwise(col("item_a"))
    probes = candidates.withColumn(
        "basket", explode_outer(array_union("withheld_a", "withheld_b"))
    )
    return (
        lookup_join(
            probes.select(*pair_cols, "basket", other_item.alias("item")),
            large_basket_items,
            ["basket", "item"],
            "left",
        )
        .groupBy(*pair_cols)
        .agg((col("n_met") + count("size")).alias("n_both"))
        .select("item_a", "item_b", "n_both", "n_a", "n_b")
    )
