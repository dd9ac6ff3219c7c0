"""Input table schemas and readers.

Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``. Timestamps are timezone-naive
and represent UTC. Feeds have at-least-once delivery, so rows that share a feed's key are exact duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Shop feeds. Keys: event_id, update_id, (checkout_id, line_no), payment_id, (file_name, line_no).
    "activity_log": """
        event_id bigint, account_id bigint, device_id bigint, event_type string, event_time timestamp_ntz,
        received_at timestamp_ntz, product_id bigint, event_value double, page_url string, props string""",
    "account_updates": """
        update_id bigint, account_id bigint, change_kind string, changed_at timestamp_ntz,
        received_at timestamp_ntz, email string, segment string, credit_cents bigint""",
    "checkout_lines": "checkout_id bigint, line_no int, product_id bigint, quantity int, unit_cents bigint",
    "payments": """
        payment_id bigint, checkout_id bigint, payment_kind string, paid_at timestamp_ntz, amount_cents bigint,
        pay_method string, billing_country string, network_country string, prior_tries int,
        payer_age_days int, disputed int""",
    "partner_files": "file_name string, line_no int, raw_line string, received_at timestamp_ntz",
    # Shop snapshot exports. The first column of each is its primary key.
    "accounts": """
        account_id bigint, full_name string, email string, segment string, credit_cents bigint,
        address struct<country: string, city: string, postcode: string>, referrer_id bigint,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "products": """
        product_id bigint, category_id bigint, title string, description string, price_cents bigint,
        tags array<string>""",
    "checkouts": """
        checkout_id bigint, account_id bigint, placed_at timestamp_ntz, channel string, currency string,
        total_cents bigint""",
    "categories": "category_id bigint, parent_id bigint, category_name string",
    "promotions": """
        promotion_id bigint, category_id bigint, starts_at timestamp_ntz, ends_at timestamp_ntz,
        promotion_name string""",
    "fx_rates": "rate_id bigint, currency string, valid_from timestamp_ntz, usd_per_unit decimal(12,6)",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    # Wholesale order tables. The first column is the primary key, except in lineitem, which has none.
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
}

# Cap the micro-batch size so that a backlog is processed and committed incrementally.
MAX_BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream using its declared schema."""
    # Spark can stream a single file only if the path is a glob. This pattern matches just the table.
    pattern = table_path(data_dir, name).removesuffix(".parquet") + "[.]parquet"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        # By default, Spark silently skips files that arrive with a modification time over a week old.
        .option("maxFileAge", "36500d")
        .parquet(pattern)
    )


def read_deduplicated(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` of a feed and drop duplicate deliveries. The columns must include the feed's key.

    Partial aggregation removes duplicates before the shuffle, so even a row delivered millions of times is cheap.
    Filters on the result are still pushed down to the scan.
    """
    return read_table(spark, data_dir, name).select(*columns).distinct()
