"""Buyer segmentation by purchase frequency, recency and volume."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from tallyhouse.functions.times import to_calendar_date
from tallyhouse.sources.catalog import read_deduplicated, read_table
from tallyhouse.sources.workspace import Scratch

FEATURE_COLUMNS = ("n_checkouts", "recency_days", "n_units")

# K-means has converged once no centroid moves more than this many standard deviations.
TOLERANCE = 0.005
MAX_ITERATIONS = 200


def buyer_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 5
) -> DataFrame:
    """Return each buyer's checkout count, days since last checkout, units bought and segment number.

    Segments are k-means clusters of these three features, log-transformed and standardized.
    """
    with Scratch(spark, "segments") as scratch:
        buyers = scratch.keep(_build_buyer_features(spark, data_dir))
        if buyers.isEmpty():
            return buyers.withColumn("segment_no", lit(0))
        features = _standardize_features(buyers)
        # Collapse buyers with identical features into one weighted point, which greatly reduces the k-means input.
        points = scratch.save(
            buyers.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("weight"))
        )
        centroids = _fit_centroids(points, features, n_segments)
    return buyers.withColumn(
        "segment_no", _nearest_centroid(features, centroids)["segment_no"]
    )


def _build_buyer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    checkouts = read_table(spark, data_dir, "checkouts")
    units = (
        read_deduplicated(
            spark, data_dir, "checkout_lines", "checkout_id", "line_no", "quantity"
        )
        .filter(col("quantity") > 0)
        .groupBy("checkout_id")
        .agg(F.sum("quantity").alias("units"))
    )
    latest_date = checkouts.agg(to_calendar_date(F.max("placed_at"))).scalar()
    return (
        checkouts.filter(col("account_id").isNotNull())
        .join(units, "checkout_id", "left")
        .groupBy("account_id")
        .agg(
            count("*").alias("n_checkouts"),
            F.max("placed_at").alias("latest"),
            F.sum("units").alias("units"),
        )
        .select(
            "account_id",
            "n_checkouts",
            datediff(latest_date, to_calendar_date("latest")).alias("recency_days"),
            zeroifnull("units").alias("n_units"),
        )
    )


def _standardize_features(buyers: DataFrame) -> list[Column]:
    """Return the z-score of ln(1 + x) across all buyers for each feature, or 0 if the feature is constant."""
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    stats = buyers.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features)
    ).first()
    return [
        (x - mean) / stddev if varies else lit(0.0)
        for x, (mean, stddev, varies) in zip(log_features, stats)
    ]


def _fit_centroids(
    points: DataFrame, features: Sequence[Column], n_segments: int
) -> list[list[float]]:
    """Fit k-means centroids with no empty clusters. Return fewer than ``n_segments`` only if there are fewer points."""
    first_points = points.select(*features).head(n_segments + 1)
    if len(first_points) <= n_segments:
        return sorted(map(list, first_points))
    vectors = points.select(
        array_to_vector(array(*features)).alias("features"), "weight"
    )
    model = KMeans(
        k=n_segments, weightCol="weight", tol=TOLERANCE, maxIter=MAX_ITERATIONS, seed=1
    ).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # K-means can produce empty clusters. Reseed each with the point that is farthest from its nearest centroid.
    while True:
        assigned = points.select(
            _nearest_centroid(features, centroids).alias("nearest"),
            array(*features).alias("point"),
        )
        farthest_points = (
            assigned.groupBy("nearest.segment_no")
            .agg(F.max(struct("nearest.distance", "point")))
            .collect()
        )
        centroids = sorted(centroids[segment_no] for segment_no, _ in farthest_points)
        distance, point = max(farthest for _, farthest in farthest_points)
        if len(centroids) == n_segments or distance == 0:
            return centroids
        centroids.append(point)


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``segment_no``."""
    distances = [
        sum((x - c) * (x - c) for x, c in zip(features, centroid))
        for centroid in centroids
    ]
    candidates = [
        struct(d.alias("distance"), lit(i).alias("segment_no"))
        for i, d in enumerate(distances)
    ]
    return array_min(array(*candidates))
