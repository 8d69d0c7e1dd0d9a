"""Cluster bidders into four segments by bid count, bid amount and decay window length."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.jobs import job
from sealbook.plans.commitments.lifecycle import read_opened_commitments
from sealbook.scratch import materialize
from sealbook.store import Store

FEATURES = ["log_count", "mean_log_bid", "mean_log_window"]
NUM_SEGMENTS = 4
MAX_WINDOW_MS = 3_600_000

# A feature with a smaller standard deviation is constant up to floating-point error.
MIN_STDDEV = 1e-9


def compute_bidder_features(opened: DataFrame) -> DataFrame:
    """Aggregate features per bidder from positive bids with a plausible decay window."""
    return (
        opened.selectExpr(
            "bidder", "bid", "decayendtimestamp - decaystarttimestamp AS window_ms"
        )
        .filter(
            f"bidder IS NOT NULL AND bid > 0 AND window_ms BETWEEN 1 AND {MAX_WINDOW_MS}"
        )
        .groupBy("bidder")
        .agg(
            F.expr("ln(count(*)) AS log_count"),
            F.expr("avg(ln(bid)) AS mean_log_bid"),
            F.expr("avg(ln(window_ms)) AS mean_log_window"),
        )
    )


def with_segment(features: DataFrame) -> DataFrame:
    """Add `segment` by running k-means on the features standardised to mean 0 and variance 1."""
    stats = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_columns = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats)
        if stddev and stddev > MIN_STDDEV
    ]
    if not scaled_columns:
        return features.withColumn("segment", F.lit(0))
    assembled = features.withColumn(
        "features", array_to_vector(F.array(*scaled_columns))
    )
    kmeans = KMeans(
        k=NUM_SEGMENTS, predictionCol="segment", seed=1, maxIter=100, tol=1e-3
    )
    return kmeans.fit(assembled).transform(assembled).drop("features")


@job
def bidder_segments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cluster the bidders into four segments, and publish each segment's centroid and size."""
    segmented = with_segment(
        materialize(compute_bidder_features(read_opened_commitments(spark, data_dir)))
    )
    centroids = segmented.groupBy("segment").agg(
        F.count("*").alias("bidders"), *(F.avg(name).alias(name) for name in FEATURES)
    )
    Store(spark, store_dir).derived("bidder_segment_centres").replace(centroids)
    return segmented
