"""Segment accounts by k-means clustering on their retweet, reply and quote shares."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, avg, col, count, lit, struct

from postpulse.functions.labels import status_type_flags
from postpulse.learning.models import MOST_ITERATIONS, warn_if_not_converged
from postpulse.operators.authors import authored_posts
from postpulse.session import cached, run_concurrently
from postpulse.sources import scratch

SHARES = {
    "retweet_share": "is_retweet",
    "reply_share": "is_reply",
    "quote_share": "is_quote",
}

# k-means can converge to a poor local optimum, so try several initializations. Random init always has k distinct centroids.
_KMEANS_INITS = (("k-means||", 1), ("k-means||", 2), ("random", 3))


def _fit_centroids(authors: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the best centroids from several k-means runs, fitted on distinct points weighted by account count."""
    distinct_points = scratch.save(authors.groupBy(*SHARES).count(), "points")
    if distinct_points.size <= num_segments:
        return sorted(
            list(point) for point in distinct_points.rows.select(*SHARES).collect()
        )

    with cached(
        distinct_points.rows.select(
            array_to_vector(array(*SHARES)).alias("features"), "count"
        )
    ) as points:

        def fit_kmeans(init_mode, seed):
            kmeans = KMeans(
                k=num_segments,
                weightCol="count",
                initMode=init_mode,
                seed=seed,
                maxIter=MOST_ITERATIONS,
                tol=0.0,
            )
            model = kmeans.fit(points)
            warn_if_not_converged("k-means", model.summary.numIter)
            num_empty_clusters = num_segments - sum(
                size > 0 for size in model.summary.clusterSizes
            )
            return (
                num_empty_clusters,
                model.summary.trainingCost,
                sorted(centroid.tolist() for centroid in model.clusterCenters()),
            )

        runs = run_concurrently(
            authors.sparkSession,
            [lambda init=init: fit_kmeans(*init) for init in _KMEANS_INITS],
        )
    distinct_points.discard()
    return min(runs)[-1]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid):
        return sum((col(name) - value) ** 2 for name, value in zip(SHARES, centroid))

    candidates = [
        struct(squared_distance(centroid), lit(index).alias("segment"))
        for index, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))["segment"] if candidates else lit(0)


def segment_authors(
    statuses: DataFrame, centroids_path: str, num_segments: int = 4
) -> DataFrame:
    """Return each account's three shares and `segment`, and write the centroids and cluster sizes to a new table."""
    shares = [
        avg(col(flag_col).cast("int")).alias(share_col)
        for share_col, flag_col in SHARES.items()
    ]
    points = (
        authored_posts(statuses, **status_type_flags())
        .groupBy("author_id")
        .agg(*shares)
    )
    authors = scratch.save(points, "author-shares").rows
    segmented = authors.withColumn(
        "segment", _nearest_centroid(_fit_centroids(authors, num_segments))
    )
    centroid_cols = [avg(name).alias(name) for name in SHARES]
    segmented.groupBy("segment").agg(
        *centroid_cols, count("*").alias("size")
    ).write.parquet(centroids_path)
    return segmented
