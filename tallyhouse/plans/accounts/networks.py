"""Group related accounts by referral tree, shared devices and matching personal details."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, count, explode, lit, lower, nullif

from tallyhouse.functions.text import normalize_unicode, collapse_whitespace
from tallyhouse.operators.components import group_by_shared_tokens
from tallyhouse.operators.hierarchy import find_roots
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.catalog import read_table


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with the root of its referral tree, its depth and the tree size.

    Accounts that are part of a referral cycle, or lead into one, are flagged and have a null root.
    """
    with_roots = find_roots(
        read_table(spark, data_dir, "accounts"), "account_id", "referrer_id"
    )
    tree_sizes = with_roots.groupBy("root_id").agg(count("*").alias("tree_size"))
    return lookup_join(with_roots, tree_sizes, ["root_id"], "left").select(
        "account_id",
        "root_id",
        col("depth").cast("int"),
        "tree_size",
        col("root_id").isNull().alias("is_looped"),
    )


def device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active account with its shared-device cluster and the cluster's account and device counts.

    A cluster is a connected component, identified by its minimum account id.
    """
    clusters = group_by_shared_tokens(
        read_table(spark, data_dir, "activity_log"), "account_id", "device_id"
    )
    return clusters.toDF("account_id", "cluster_id", "n_accounts", "n_devices")


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate accounts, each with the minimum account id of its group as ``person_id``.

    Two accounts match if they share an email address, or the same name, country and postcode.
    Matching ignores case, extra whitespace and Unicode composition. Blank values never match.
    """

    def clean_text(column: str) -> Column:
        return nullif(collapse_whitespace(col(column)), lit(""))

    # Cleaned values contain no newlines, so a newline-delimited key can't collide with another key or an email.
    name, country, postcode = map(
        clean_text, ("full_name", "address.country", "address.postcode")
    )
    name_address_key = concat(name, lit("\n"), country, lit("\n"), postcode)
    match_keys = read_table(spark, data_dir, "accounts").select(
        "account_id",
        explode(array(clean_text("email"), name_address_key)).alias("mark"),
    )
    match_keys = match_keys.filter(col("mark").isNotNull()).withColumn(
        "mark", lower(normalize_unicode(col("mark"), "NFC"))
    )
    account_groups = group_by_shared_tokens(match_keys, "account_id", "mark")
    return account_groups.filter(col("n_members") > 1).select(
        "account_id",
        col("group_id").alias("person_id"),
        col("n_members").alias("n_accounts"),
    )
