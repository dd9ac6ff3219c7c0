"""Predict dispute risk for captured payments and monitor the model's features for drift."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    length,
    lit,
    ln,
    log1p,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.sources.catalog import read_deduplicated
from tallyhouse.sources.workspace import new_run_folder, resolve_store_folder

CUTOFF = datetime(2024, 4, 15)
NUMERIC_FEATURES = ("amount_cents", "prior_tries", "payer_age_days")
CATEGORICAL_FEATURES = ("pay_method", "billing_country", "network_country")

# Feature hashing needs no vocabulary, so unseen or malformed categorical values don't cause failures.
HASH_BUCKETS = 1024
REGULARIZATION = 0.002


def dispute_risk(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train on labelled captures before ``cutoff`` and predict the dispute probability of those on or after it.

    The model is a logistic regression. Each run saves it to a new directory and scores with the reloaded copy. If the
    training data doesn't contain both classes, training is skipped and the risk is the historical dispute rate.
    """
    captures = _read_captures(spark, data_dir)
    is_before_cutoff = col("paid_at") < timestamp_literal(cutoff)
    train_df = captures.filter(is_before_cutoff & col("disputed").isin(0, 1))
    inference_df = captures.filter(~is_before_cutoff).drop("disputed")
    dispute_rate = train_df.agg(zeroifnull(avg("disputed"))).first()[0]
    if dispute_rate in (0, 1):
        return inference_df.select(
            "payment_id", "paid_at", lit(dispute_rate).alias("risk")
        )
    model_path = new_run_folder(
        resolve_store_folder(spark, store, "dispute-risk"), "model"
    )
    train_dispute_model(train_df).save(model_path)
    return score_disputes(PipelineModel.load(model_path), inference_df).select(
        "payment_id", "paid_at", "risk"
    )


def payment_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Measure drift in each dispute model feature between captures before ``cutoff`` and those on or after it.

    ``stability_index`` is the population stability index (PSI). It is near 0 when there is no drift, and values above
    0.2 conventionally call for retraining. It is null if either period has no captures. Numeric features are binned by
    bit length, and nulls get their own bin. A pseudocount of 0.5 is added to each bin so that bins present in only one
    period still contribute.
    """
    bit_lengths = {
        name: when(col(name) > 0, length(F.bin(name))).when(col(name) <= 0, 0)
        for name in NUMERIC_FEATURES
    }
    bins = {name: value.cast("string") for name, value in bit_lengths.items()} | {
        name: col(name) for name in CATEGORICAL_FEATURES
    }
    features = array(
        *(
            struct(lit(name).alias("input_name"), value.alias("bin"))
            for name, value in bins.items()
        )
    )
    is_before_cutoff = col("paid_at") < timestamp_literal(cutoff)
    before = col("n_before") + 0.5
    after = col("n_after") + 0.5
    # PSI is the sum of (p - q) * ln(p / q) over the bin proportions. The period totals inside the logarithm cancel
    # out, so there is no need to join them back to each bin.
    log_ratio = ln(after / before)
    psi = F.sum(after * log_ratio) / F.sum(after) - F.sum(before * log_ratio) / F.sum(
        before
    )
    return (
        _read_captures(spark, data_dir)
        .select("paid_at", inline(features))
        .groupBy("input_name", "bin")
        .agg(
            count_if(is_before_cutoff).alias("n_before"),
            count_if(~is_before_cutoff).alias("n_after"),
        )
        .groupBy("input_name")
        .agg(
            count("*").alias("n_bins"),
            when((F.sum("n_before") > 0) & (F.sum("n_after") > 0), psi).alias(
                "stability_index"
            ),
        )
    )


def train_dispute_model(captures: DataFrame) -> PipelineModel:
    """Fit the dispute pipeline. The ``disputed`` label must be 0 or 1, and both classes must be present."""
    numeric_features = _numeric_feature_columns()
    stages = [
        FeatureHasher(
            inputCols=list(CATEGORICAL_FEATURES),
            outputCol="categories",
            numFeatures=HASH_BUCKETS,
        ),
        VectorAssembler(
            inputCols=[*numeric_features, "categories"], outputCol="features"
        ),
        LogisticRegression(
            labelCol="disputed", regParam=REGULARIZATION, elasticNetParam=0.5, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(captures.withColumns(numeric_features))


def score_disputes(model: PipelineModel, captures: DataFrame) -> DataFrame:
    """Return ``captures`` with a ``risk`` column holding the predicted dispute probability."""
    scored = model.transform(captures.withColumns(_numeric_feature_columns()))
    return scored.select(
        *captures.columns, vector_to_array("probability")[1].alias("risk")
    )


def _read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [
        "payment_id",
        "payment_kind",
        "paid_at",
        "disputed",
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
    ]
    return read_deduplicated(spark, data_dir, "payments", *columns).filter(
        col("payment_kind") == "capture"
    )


def _numeric_feature_columns() -> dict[str, Column]:
    """Return log-scaled numeric features, missing-value indicators and a country mismatch flag, all non-null."""
    is_abroad = col("billing_country") != col("network_country")
    return {
        **{f"log_{name}": log1p(greatest(name, lit(0))) for name in NUMERIC_FEATURES},
        **{f"no_{name}": isnull(name).cast("double") for name in NUMERIC_FEATURES},
        "is_abroad": zeroifnull(is_abroad.cast("double")),
        "no_country": is_abroad.isNull().cast("double"),
    }
