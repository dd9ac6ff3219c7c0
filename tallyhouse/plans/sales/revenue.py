"""Revenue reporting, payment reconciliation and promotion sales."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    trunc,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import to_wide_decimal
from tallyhouse.functions.times import to_calendar_date
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.temporal import asof_join, asof_lookup
from tallyhouse.plans.accounts.changes import account_changes
from tallyhouse.sources.catalog import read_deduplicated, read_table


def daily_revenue_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate checkout counts and exact USD revenue by day and currency, using the FX rate as of checkout time.

    Failed (null) quotes are ignored, and a corrected quote supersedes the original. A checkout without a rate or a
    total is counted as unconverted.
    """
    return _aggregate_usd_revenue(
        _read_checkouts_in_usd(spark, data_dir),
        to_calendar_date("time").alias("order_date"),
        "currency",
    )


def weekly_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate checkout counts and USD revenue by week and by the account's segment as of checkout time.

    The point-in-time join keeps later segment changes from restating history. Account state comes from the latest
    change or snapshot at or before the checkout; the snapshot wins timestamp ties. ``buyer`` is ``guest`` without an
    account, ``unknown`` if the account was deleted or not yet recorded, and ``account`` otherwise. Weeks start on
    Monday.
    """
    changes = account_changes(read_table(spark, data_dir, "account_updates")).select(
        "account_id",
        col("changed_at").alias("time"),
        col("update_id").alias("id"),
        "is_deleted",
        "segment",
    )
    snapshot = read_table(spark, data_dir, "accounts").select(
        "account_id", "updated_at", lit(2**63 - 1), lit(False), "segment"
    )
    account_history = changes.distinct().union(snapshot)
    checkouts = asof_join(
        _read_checkouts_in_usd(spark, data_dir),
        account_history,
        ["account_id"],
        "time",
        "id",
        into="state",
    )
    buyer = (
        when(isnull("account_id"), "guest")
        .when(~col("state.is_deleted"), "account")
        .otherwise("unknown")
    )
    week = trunc(to_calendar_date("time"), "week").alias("order_week")
    return _aggregate_usd_revenue(
        checkouts, week, buyer.alias("buyer"), col("state.segment").alias("segment")
    )


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile due and captured amounts for each placed or paid checkout, and report its refunds."""
    kind = col("payment_kind")

    def sum_cents(payment_kind: str) -> Column:
        return F.sum(when(kind == payment_kind, col("amount_cents")))

    payment_totals = (
        read_deduplicated(
            spark,
            data_dir,
            "payments",
            "payment_id",
            "checkout_id",
            "payment_kind",
            "amount_cents",
        )
        .filter(kind.isin("capture", "refund") & col("checkout_id").isNotNull())
        .groupBy("checkout_id")
        .agg(
            sum_cents("capture").alias("captured_cents"),
            sum_cents("refund").alias("refunded_cents"),
        )
    )
    checkouts = read_table(spark, data_dir, "checkouts").select(
        "checkout_id",
        col("total_cents").alias("due_cents"),
        lit(True).alias("was_placed"),
    )
    due = col("due_cents")
    captured = col("captured_cents")
    outcome = (
        when(col("was_placed").isNull(), "unknown_checkout")
        .when(due.isNull(), "no_total")
        .when(captured == due, "settled")
        .when(captured > due, "overpaid")
        .when(captured == 0, "unpaid")
        .otherwise("underpaid")
    )
    return (
        checkouts.join(payment_totals, "checkout_id", "full")
        .withColumns(
            {name: zeroifnull(name) for name in ("captured_cents", "refunded_cents")}
        )
        .select(
            "checkout_id", due, captured, "refunded_cents", outcome.alias("outcome")
        )
    )


def promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, units, checkouts and accounts for sales in each promotion's category while it was active.

    Returns and subcategories are excluded. A sale is attributed to every promotion that was active at the time.
    """
    promotions = read_table(spark, data_dir, "promotions").select(
        "promotion_id", "category_id", "starts_at", "ends_at"
    )
    promoted_products = (
        read_table(spark, data_dir, "products")
        .select("product_id", "category_id")
        .join(promotions.select("category_id").distinct(), "category_id", "left_semi")
    )
    lines = read_deduplicated(
        spark,
        data_dir,
        "checkout_lines",
        "checkout_id",
        "line_no",
        "product_id",
        "quantity",
    )
    # The grain is one row per checkout and category, so joining promotions gives one per checkout and promotion.
    purchases = (
        lookup_join(
            lines.filter(col("quantity") > 0),
            promoted_products,
            ["product_id"],
            row_key=["checkout_id", "line_no"],
        )
        .groupBy("checkout_id", "category_id")
        .agg(count("*").alias("n_lines"), F.sum("quantity").alias("n_units"))
        .join(
            read_table(spark, data_dir, "checkouts").select(
                "checkout_id", "account_id", "placed_at"
            ),
            "checkout_id",
        )
    )
    placed_at = col("placed_at")
    ends_at = col("ends_at")
    sales = (
        lookup_join(purchases, promotions, ["category_id"])
        .filter(
            (placed_at >= col("starts_at")) & (ends_at.isNull() | (placed_at < ends_at))
        )
        .groupBy("promotion_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_units").alias("n_units"),
            count("*").alias("n_checkouts"),
            count_distinct("account_id").alias("n_accounts"),
        )
    )
    return (
        promotions.select("promotion_id").join(sales, "promotion_id", "left").fillna(0)
    )


def _read_checkouts_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read checkouts with their totals converted to USD as ``dollars``, which is null without a rate or a total."""
    checkouts = read_table(spark, data_dir, "checkouts").select(
        col("checkout_id").alias("id"),
        col("placed_at").alias("time"),
        "account_id",
        "currency",
        "total_cents",
    )
    rates = (
        read_table(spark, data_dir, "fx_rates")
        .filter(col("usd_per_unit").isNotNull())
        .select(
            col("rate_id").alias("id"),
            col("valid_from").alias("time"),
            "currency",
            "usd_per_unit",
        )
    )
    amount_usd = to_wide_decimal(col("total_cents")) * (
        col("rate.usd_per_unit") * Decimal("0.01")
    )
    with_rates = asof_lookup(checkouts, rates, ["currency"], "time", "id", into="rate")
    return with_rates.select(
        "id", "time", "account_id", "currency", amount_usd.alias("dollars")
    )


def _aggregate_usd_revenue(
    checkouts: DataFrame, *group_cols: Column | str
) -> DataFrame:
    return checkouts.groupBy(*group_cols).agg(
        count("*").alias("n_checkouts"),
        count_if(col("dollars").isNull()).alias("n_unconverted"),
        F.sum("dollars").cast("double").alias("revenue_usd"),
    )
