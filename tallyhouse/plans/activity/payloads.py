"""Extract typed fields from the semi-structured parts of an event: its JSON properties and page URL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, posexplode, when

from tallyhouse.functions.json_text import (
    is_json_object,
    parse_json_fields,
    get_string_field,
)
from tallyhouse.functions.urls import (
    param_name,
    param_value,
    extract_query,
    split_query_params,
)
from tallyhouse.sources.catalog import read_table

PROPERTIES_SCHEMA = (
    "k bigint, client struct<os: string, build: bigint>, flags array<string>"
)


def event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each event's properties are a JSON object, and extract the fields that have the expected type."""
    props = col("props")
    # Deduplicate after parsing so that the shuffle moves a few fields instead of the raw JSON.
    return (
        read_table(spark, data_dir, "activity_log")
        .withColumn("is_object", is_json_object(props))
        .withColumn(
            "members",
            parse_json_fields(when(col("is_object"), props), PROPERTIES_SCHEMA),
        )
        .select(
            "event_id",
            "is_object",
            "members.k",
            get_string_field(props, col("members"), "client", "os").alias("client_os"),
            col("members.client.build").alias("client_build"),
            array_size("members.flags").alias("n_flags"),
        )
        .distinct()
    )


def page_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each event's page URL into one row per decoded query parameter, numbered from 1."""
    return (
        read_table(spark, data_dir, "activity_log")
        .filter(col("page_url").contains("?"))
        .select("event_id", extract_query(col("page_url")).alias("query"))
        .distinct()
        .select(
            "event_id",
            posexplode(split_query_params(col("query"))).alias("place", "piece"),
        )
        .select(
            "event_id",
            (col("place") + 1).alias("param_no"),
            param_name(col("piece")).alias("param_name"),
            param_value(col("piece")).alias("param_value"),
        )
    )
