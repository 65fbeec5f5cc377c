"""Patient segmentation by service utilization, using k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.sources.scratch import Materializer, pins_its_steps

UTILIZATION_COLUMNS = (
    "total_encounters",
    "facilities_visited",
    "total_claim_amount",
    "total_labs",
)

_MAX_FIT_ATTEMPTS = 10


@pins_its_steps
def assign_segments(
    profiles: DataFrame,
    segments: int = 5,
    measures: Sequence[str] = UTILIZATION_COLUMNS,
    seed: int = 1,
    *,
    pin: Materializer,
) -> DataFrame:
    """Return each patient's ``segment`` and ``point``, an array of their log-scaled, standardized ``measures``."""
    log_features = pin(
        profiles.select(
            "patient_id", *[F.log1p(F.greatest(m, F.lit(0))).alias(m) for m in measures]
        )
    )
    stats = log_features.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in measures]
    ).first()
    z_scores = [
        (F.col(m) - mean) / stddev if stddev else F.lit(0.0)
        for m, (mean, stddev) in zip(measures, stats)
    ]
    points = log_features.select("patient_id", F.array(*z_scores).alias("point"))
    if not any(stddev for _, stddev in stats):
        return points.withColumn("segment", F.lit(0))
    model = _fit_kmeans(points, segments, seed)
    return model.transform(
        points.withColumn("features", array_to_vector("point"))
    ).drop("features")


def segment_centres(
    assignments: DataFrame, measures: Sequence[str] = UTILIZATION_COLUMNS
) -> DataFrame:
    """Return each segment's patient count and centroid, with the centroid expressed as z-scores."""
    centroid = [
        F.avg(F.col("point")[index]).alias(name) for index, name in enumerate(measures)
    ]
    return assignments.groupBy("segment").agg(F.count("*").alias("patients"), *centroid)


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means on distinct points weighted by patient count, retrying with a new seed if a cluster is empty."""
    weighted_points = (
        points.groupBy("point")
        .count()
        .select(array_to_vector("point").alias("features"), "count")
        .persist()
    )
    try:
        num_clusters = min(segments, weighted_points.count())
        kmeans = KMeans(
            k=num_clusters,
            weightCol="count",
            predictionCol="segment",
            maxIter=50,
            tol=0.01,
        )
        for attempt in range(_MAX_FIT_ATTEMPTS):
            model = (
                kmeans.setSeed(seed + attempt)
                .setInitMode("random" if attempt else "k-means||")
                .fit(weighted_points)
            )
            if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
                return model
        raise RuntimeError(
            f"k-means left a segment empty in each of {_MAX_FIT_ATTEMPTS} attempts"
        )
    finally:
        weighted_points.unpersist()
