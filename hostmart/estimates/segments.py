"""Market segmentation of current listings using k-means on price, size, stays and reviews."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    expr,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from hostmart.market.panel import get_latest_month
from hostmart.sources.scratch import materialize

# Maps each feature column to the transform applied before standardisation.
FEATURE_TRANSFORMS = {
    "price": log,
    "accommodates": F.col,
    "stays": F.col,
    "number_of_reviews": log1p,
}

Centroids = Sequence[Sequence[float]]


def segment_listings(
    panel: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a zero-based segment number to each active listing in the latest month that has complete features."""
    is_current = F.col("is_active") & (F.col("month_start") == get_latest_month(panel))
    listings = panel.filter(is_current).filter(
        " AND ".join(f"{name} >= 0" for name in FEATURE_TRANSFORMS)
    )
    listings = listings.withColumn("point", _standardise_features(listings))
    points = materialize(listings.groupBy("point").count())
    centroids = _fit_centroids(points, num_segments, seed)
    return listings.select(
        "listing_id",
        *FEATURE_TRANSFORMS,
        _find_nearest_centroid(centroids)["segment"].alias("segment"),
    )


def _standardise_features(listings: DataFrame) -> Column:
    features = [
        transform(name).cast("double") for name, transform in FEATURE_TRANSFORMS.items()
    ]
    stat_exprs = (
        struct(avg(col), stddev_pop(col), F.min(col) < F.max(col)) for col in features
    )
    feature_stats = zip(features, listings.agg(*stat_exprs).first())
    return array(
        *(
            (col - mean) / std if has_variance else lit(0.0)
            for col, (mean, std, has_variance) in feature_stats
        )
    )


def _fit_centroids(points: DataFrame, num_segments: int, seed: int) -> Centroids:
    if len(first_points := points.take(num_segments + 1)) <= num_segments:
        return sorted(row.point for row in first_points) or [
            [0.0] * len(FEATURE_TRANSFORMS)
        ]
    kmeans = KMeans(k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=0.01)
    model = kmeans.fit(points.withColumn("features", array_to_vector("point")))
    return _reseed_empty_clusters(
        [centroid.tolist() for centroid in model.clusterCenters()], points, num_segments
    )


def _reseed_empty_clusters(
    centroids: Centroids, points: DataFrame, num_segments: int
) -> Centroids:
    """Reseed each cluster that k-means left empty with the point farthest from its nearest centroid."""
    while True:
        assignments = points.select(
            "point", _find_nearest_centroid(centroids).alias("nearest")
        )
        farthest_points = (
            assignments.groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", "point")))
            .collect()
        )
        if len(farthest_points) == num_segments:
            return sorted(centroids)
        centroids = [centroids[segment] for segment, _ in farthest_points] + [
            max(farthest for _, farthest in farthest_points).point
        ]


def _find_nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and that centroid's index as `segment`."""
    distances = (
        " + ".join(
            f"pow(point[{i}] - ({coord!r}D), 2)" for i, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    candidates = (
        expr(f"struct({distance} AS distance, {segment} AS segment)")
        for segment, distance in enumerate(distances)
    )
    return array_min(array(*candidates))
