"""Data quality checks for the order feeds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import to_wide_decimal
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import Scratch, resolve_store_folder

CHECKOUT_KEY = ("checkout_id",)
LINE_KEY = ("checkout_id", "line_no")


def check_order_feeds(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Check checkouts and their lines for duplicates, missing values, orphaned references and mismatched totals.

    Returns one row per check. The keys of all failing rows are written to the ``failures`` table with the check name.
    """
    failures = StoredTable(
        spark, f"{resolve_store_folder(spark, store, 'feed-checks')}/failures"
    )
    raw_lines, checkouts, products, accounts = (
        read_table(spark, data_dir, name)
        for name in ("checkout_lines", "checkouts", "products", "accounts")
    )
    with Scratch(spark, "feed-checks") as scratch:
        lines = scratch.save(
            raw_lines.groupBy(*raw_lines.columns).agg(count("*").alias("n_copies"))
        )
        failures.replace(_find_failures(lines, checkouts, products, accounts))
        n_lines, n_raw_lines = lines.agg(
            count("*"), zeroifnull(F.sum("n_copies"))
        ).first()
    n_checked = dict.fromkeys(_line_checks(), n_lines) | dict.fromkeys(
        _checkout_checks(), checkouts.count()
    )
    n_checked["repeated_line"] = n_raw_lines
    report = [
        struct(
            lit(name).alias("check_name"),
            lit(n_rows).cast("bigint").alias("n_checked"),
            zeroifnull(F.sum(when(col("check_name") == name, col("n_failed")))).alias(
                "n_failed"
            ),
        )
        for name, n_rows in n_checked.items()
    ]
    return failures.read().agg(array(*report).alias("report")).select(inline("report"))


def _line_checks() -> dict[str, Column]:
    """Map each line check to an expression that counts how many times a line fails it."""
    return {
        "repeated_line": col("n_copies") - 1,
        "line_missing_value": isnull("product_id")
        | isnull("quantity")
        | isnull("unit_cents"),
        "line_unknown_checkout": isnull("known_checkout_id"),
        "line_unknown_product": isnotnull("product_id") & isnull("known_product_id"),
    }


def _checkout_checks() -> dict[str, Column]:
    """Map each checkout check to its failure condition."""
    return {
        "checkout_unknown_account": isnotnull("account_id")
        & isnull("known_account_id"),
        "checkout_without_lines": isnull("line_cents"),
        "checkout_total_mismatch": col("line_cents") != col("total_cents"),
    }


def _find_failures(
    lines: DataFrame, checkouts: DataFrame, products: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Run all checks in one pass over the deduplicated lines and one over the checkouts."""
    lines_with_products = _flag_valid_references(
        lines, LINE_KEY, products, "product_id"
    )
    flagged_lines = _flag_valid_references(
        lines_with_products, LINE_KEY, checkouts, "checkout_id"
    )
    line_cents = zeroifnull(
        F.sum(to_wide_decimal(col("unit_cents")) * col("quantity"))
    ).alias("line_cents")
    checkout_totals = checkouts.select("checkout_id", "account_id", "total_cents")
    flagged_checkouts = _flag_valid_references(
        checkout_totals, CHECKOUT_KEY, accounts, "account_id"
    )
    with_line_totals = flagged_checkouts.join(
        lines.groupBy("checkout_id").agg(line_cents), "checkout_id", "left"
    )
    return _collect_failed_checks(flagged_lines, LINE_KEY, _line_checks()).unionByName(
        _collect_failed_checks(with_line_totals, CHECKOUT_KEY, _checkout_checks()),
        allowMissingColumns=True,
    )


def _flag_valid_references(
    df: DataFrame, row_key: Sequence[str], table: DataFrame, foreign_key: str
) -> DataFrame:
    """Add ``known_<foreign_key>``, which is true if the row's foreign key exists in ``table`` and null otherwise."""
    return lookup_join(
        df,
        table.select(foreign_key, lit(True).alias(f"known_{foreign_key}")),
        [foreign_key],
        "left",
        row_key,
    )


def _collect_failed_checks(
    df: DataFrame, keys: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    results = [
        struct(
            lit(name).alias("check_name"), failure_expr.cast("bigint").alias("n_failed")
        )
        for name, failure_expr in checks.items()
    ]
    return df.select(inline(array(*results)), *keys).filter(col("n_failed") > 0)
