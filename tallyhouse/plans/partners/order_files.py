"""Load and audit partner order files.

The input has one row per text line, so even a very large file is read in parallel. Line 1 is the header.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tallyhouse.functions.records import MALFORMED, Field, parse_records
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.stored import MergeOnReadTable
from tallyhouse.sources.workspace import Scratch, resolve_store_folder

# Order line schema. Fields are listed in column order, which is also the validation order.
ORDER_LINE_FIELDS = (
    Field("order_ref", "string", "bad_ref"),
    Field("order_date", "date", "bad_date", r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    Field(
        "quantity",
        "int",
        "bad_quantity",
        r"[0-9]{1,9}",
        check=lambda quantity: quantity > 0,
    ),
    Field("amount", "decimal(12,2)", "bad_amount", r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?"),
    Field("note"),
)

REJECTION_REASONS = (
    MALFORMED,
    *(field.reason for field in ORDER_LINE_FIELDS if field.reason),
)
HEADER_LINE = 1


def load_partner_orders(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert valid lines into the ``orders`` table and return it; write invalid lines to ``quarantine`` with a reason.

    Orders may be resent with corrections, in which case the most recently received line is kept. The load is
    idempotent: reloading the same files changes neither table.
    """
    folder = resolve_store_folder(spark, store, "partner-orders")
    orders = order_table(spark, folder)
    quarantine = quarantine_table(spark, folder)
    lines = read_table(spark, data_dir, "partner_files").filter(
        col("line_no") != HEADER_LINE
    )
    parsed = parse_records(lines, "raw_line", ORDER_LINE_FIELDS)
    is_invalid = col("reason").isNotNull()
    with Scratch(spark, "partner-lines") as scratch:
        # Materialize before writing to both tables so that each line is parsed only once.
        validated = scratch.save(
            parsed.withColumn("raw_line", when(is_invalid, col("raw_line")))
        )
        quarantine.merge(
            validated.filter(is_invalid).select(
                "file_name", "line_no", "reason", "raw_line"
            )
        )
        orders.merge(validated.filter(~is_invalid).drop("reason", "raw_line"))
    return orders.read().select(
        *(field.name for field in ORDER_LINE_FIELDS), "file_name", "line_no"
    )


def order_table(spark: SparkSession, store: str) -> MergeOnReadTable:
    """Return the table of loaded orders, each with its source file and line number."""
    version_columns = ["received_at", "file_name", "line_no"]
    return MergeOnReadTable(
        spark,
        f"{store}/orders",
        lambda df: latest_per_key(df, ["order_ref"], version_columns),
    )


def quarantine_table(spark: SparkSession, store: str) -> MergeOnReadTable:
    """Return the deduplicated table of rejected lines, each with its raw text and first validation error."""
    return MergeOnReadTable(spark, f"{store}/quarantine", lambda df: df.distinct())


def audit_partner_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's total lines, valid lines and rejected lines per reason, excluding the header."""
    status = col("verdict")
    # Keep the header row with a null verdict so that header-only files are still reported.
    line_statuses = (
        parse_records(
            read_table(spark, data_dir, "partner_files"), "raw_line", ORDER_LINE_FIELDS
        )
        .withColumn(
            "verdict",
            when(col("line_no") != HEADER_LINE, coalesce("reason", lit("valid"))),
        )
        .select("file_name", "line_no", status)
        .distinct()
    )
    count_exprs = [
        count_if(status == name).alias(f"n_{name}")
        for name in (*REJECTION_REASONS, "valid")
    ]
    return line_statuses.groupBy("file_name").agg(
        count(status).alias("n_lines"), *count_exprs
    )
