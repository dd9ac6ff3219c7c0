"""Line-level accounting: payment allocation and FIFO matching of returns to sales."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.nulls import drop_null_rows
from tallyhouse.functions.numbers import to_wide_decimal
from tallyhouse.operators.ordered import (
    Ordered,
    backward_fill,
    lag_row,
    row_number,
    running_max,
    running_sum,
    total,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.bucketed import Bucketed, BucketedTable, Layout
from tallyhouse.sources.catalog import read_deduplicated, read_table
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import materialize, resolve_store_folder

FEEDS = ("checkouts", "checkout_lines", "payments")

# Maps each ledger amount column to the payment kind allocated to it.
_PAYMENT_KIND_BY_COLUMN = {"captured_cents": "capture", "refunded_cents": "refund"}
_CHECKOUT_KEYS = ["checkout_id"]
_ACCOUNT_PRODUCT_KEYS = ["account_id", "product_id"]


def allocate_payments(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store the order feeds bucketed by checkout and write a ledger that allocates captures and refunds to lines.

    Amounts are prorated by quantity times price. A line without a positive quantity and price gets nothing, unless
    that applies to every line of the checkout, in which case the amount is split equally. Shares are rounded down and
    leftover cents are assigned by the largest remainder method, with ties broken by lowest line number, so the lines
    sum exactly to the checkout total. A checkout with no lines gets one row with a null line number.
    Redelivered rows are deduplicated, and rows for unknown checkouts are dropped.
    """
    folder = resolve_store_folder(spark, store, "ledger")
    feeds = {name: read_table(spark, data_dir, name) for name in FEEDS}
    layout = Layout.of("checkout_id", *feeds.values())
    bucketed_feeds = [
        BucketedTable(spark, f"{folder}/{name}").replace(df, layout)
        for name, df in feeds.items()
    ]
    ledger = StoredTable(spark, f"{folder}/ledger")
    ledger.replace(build_ledger_lines(*bucketed_feeds))
    return ledger.read()


def build_ledger_lines(
    checkouts: Bucketed, lines: Bucketed, payments: Bucketed
) -> DataFrame:
    """Build the ledger from three tables with the same bucket layout. Only rows with hot checkout keys are shuffled."""
    checkout_totals = checkouts.even.join(
        _aggregate_payments(payments.even).hint("merge"), _CHECKOUT_KEYS, "left"
    )
    ledger = _allocate_to_lines(
        checkout_totals.join(lines.even.hint("merge"), _CHECKOUT_KEYS, "left"),
        Ordered.of_even,
    )
    if hot_keys := checkouts.layout.hot:
        checkout_totals = checkouts.crowded.join(
            _aggregate_payments(payments.crowded), _CHECKOUT_KEYS, "left"
        )
        empty_checkouts = checkout_totals.join(
            lines.crowded.select(_CHECKOUT_KEYS).distinct(), _CHECKOUT_KEYS, "left_anti"
        )
        hot_lines = lines.crowded.join(
            broadcast(checkout_totals), _CHECKOUT_KEYS
        ).unionByName(empty_checkouts, allowMissingColumns=True)
        ledger = ledger.union(
            _allocate_to_lines(hot_lines, partial(Ordered.of_hot, hot=hot_keys))
        )
    return ledger


def _aggregate_payments(payments: DataFrame) -> DataFrame:
    kind_col = col("payment_kind")
    amount = to_wide_decimal(col("amount_cents"))
    sum_exprs = (
        F.sum(when(kind_col == kind, amount)).alias(name)
        for name, kind in _PAYMENT_KIND_BY_COLUMN.items()
    )
    return payments.groupBy(_CHECKOUT_KEYS).agg(*sum_exprs)


def _allocate_to_lines(
    lines: DataFrame,
    make_ordered: Callable[[DataFrame, Sequence[str], Sequence[str]], Ordered],
) -> DataFrame:
    """Replace the checkout totals on each line with its prorated share. Intermediate products may reach 38 digits."""
    quantity = col("quantity")
    price = col("unit_cents")
    line_value = when(
        (quantity > 0) & (price > 0), to_wide_decimal(quantity) * to_wide_decimal(price)
    )
    line_columns = ["checkout_id", "line_no", "product_id", "currency"]
    df = lines.select(
        *line_columns,
        line_value.alias("value"),
        *(zeroifnull(name).alias(name) for name in _PAYMENT_KIND_BY_COLUMN),
    )
    df = (
        make_ordered(df, _CHECKOUT_KEYS, ["line_no"])
        .with_measures(worth=total(col("value")), size=total(lit(1)))
        .rows
    )
    weight = when(isnull("worth"), 1).otherwise(zeroifnull("value"))
    total_weight = coalesce("worth", "size")
    for name in _PAYMENT_KIND_BY_COLUMN:
        remainder = pmod(col(name) * weight, total_weight)
        share = call_function("div", col(name) * weight - remainder, total_weight)
        by_remainder = make_ordered(
            df.withColumns({"share": share, "gain": -remainder}),
            _CHECKOUT_KEYS,
            ["gain", "line_no"],
        )
        gets_extra_cent = col("place") <= col(name) - col("given")
        df = (
            by_remainder.with_measures(place=row_number(), given=total(col("share")))
            .rows.withColumn(name, col("share") + gets_extra_cent.cast("bigint"))
            .select(*df.columns)
        )
    return df.select(*line_columns, *_PAYMENT_KIND_BY_COLUMN)


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned unit to the account's oldest prior purchase of that product not yet returned (FIFO).

    Lines are ordered by checkout time, checkout ID and line number. The result has one row per matched return and
    sale, plus a row with null sale columns for any units of a return that no prior sale covers. Returns without a
    known checkout, an account or a product are entirely unmatched. Redelivered lines are deduplicated.
    """
    lines = read_deduplicated(
        spark,
        data_dir,
        "checkout_lines",
        "checkout_id",
        "line_no",
        "product_id",
        "quantity",
    )
    checkouts = read_table(spark, data_dir, "checkouts").select(
        "checkout_id", "account_id", "placed_at"
    )
    units = col("quantity").cast("bigint")

    def get_enriched_lines(condition: Column) -> DataFrame:
        return lookup_join(
            lines.filter(condition),
            checkouts,
            _CHECKOUT_KEYS,
            "left",
            row_key=["line_no"],
        )

    returns = materialize(get_enriched_lines(units < 0), "returns")
    sales = lookup_join(
        drop_null_rows(get_enriched_lines(units > 0), *_ACCOUNT_PRODUCT_KEYS),
        returns.select(_ACCOUNT_PRODUCT_KEYS).distinct(),
        _ACCOUNT_PRODUCT_KEYS,
    )
    history = sales.unionByName(
        drop_null_rows(returns, *_ACCOUNT_PRODUCT_KEYS)
    ).withColumn("line", struct("checkout_id", "line_no"))
    matches = materialize(
        _match_returns_fifo(materialize(history, "returned-products"), units),
        "matched-returns",
    )

    matched_units = matches.groupBy("checkout_id", "line_no").agg(
        F.sum("n_units").alias("n_covered")
    )
    unmatched_units = returns.join(
        matched_units, ["checkout_id", "line_no"], "left"
    ).select(
        "checkout_id",
        "line_no",
        *_ACCOUNT_PRODUCT_KEYS,
        (-units - zeroifnull("n_covered")).alias("n_units"),
    )
    result = matches.unionByName(
        unmatched_units.filter(col("n_units") > 0), allowMissingColumns=True
    )
    return result.withColumnsRenamed(
        {"checkout_id": "return_checkout_id", "line_no": "return_line_no"}
    )


def _match_returns_fifo(history: DataFrame, units: Column) -> DataFrame:
    """Compute the units matched between each return and sale using running totals instead of an explicit queue.

    Sold units are numbered sequentially. A sale's end offset is the cumulative units sold; a return's is the
    cumulative units returned minus the running maximum shortfall. All units between two consecutive offsets belong to
    the next sale and the next return.
    """
    cumulative_sold = col("sold")
    cumulative_returned = col("asked")
    is_sale = units > 0
    end_offsets = (
        Ordered.of(history, _ACCOUNT_PRODUCT_KEYS, ["placed_at", "line"])
        .with_measures(
            sold=running_sum(when(is_sale, units)),
            asked=running_sum(when(~is_sale, -units)),
        )
        .with_measures(
            shortfall=running_max(
                greatest(cumulative_returned - cumulative_sold, lit(0))
            )
        )
        .rows.withColumn(
            "end",
            when(is_sale, cumulative_sold).otherwise(
                cumulative_returned - col("shortfall")
            ),
        )
    )
    intervals = Ordered.of(
        end_offsets, _ACCOUNT_PRODUCT_KEYS, ["end", "placed_at", "line"]
    ).with_measures(
        before=lag_row("end"),
        sale=backward_fill(when(is_sale, col("line"))),
        taker=backward_fill(when(~is_sale, col("line"))),
    )
    n_units = col("end") - zeroifnull("before.end")
    return intervals.rows.filter(isnotnull("taker") & (n_units > 0)).select(
        "taker.*",
        col("sale.checkout_id").alias("sale_checkout_id"),
        col("sale.line_no").alias("sale_line_no"),
        *_ACCOUNT_PRODUCT_KEYS,
        n_units.alias("n_units"),
    )
