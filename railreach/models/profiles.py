"""Cluster stations into profiles by tourism, ridership, accessibility and punctuality."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.operators.ranking import with_row_number
from railreach.operators.scratch import checkpointed
from railreach.operators.sizing import checkpoint_and_measure
from railreach.tourism.scores import MEASURE_WEIGHTS

NUM_PROFILES = 6

# Centroids have converged once they move by less than the precision of the scores.
_CONVERGENCE_TOLERANCE = 0.1
_MAX_ITERATIONS = 200


def assign_profiles(scores: DataFrame, num_profiles: int = NUM_PROFILES) -> DataFrame:
    """Cluster stations with k-means and return their four scores and 1-based `profile`."""
    filled_scores = (F.coalesce(score, F.lit(0.0)) for score in MEASURE_WEIGHTS)
    stations = checkpointed(
        scores.select("uic", *MEASURE_WEIGHTS, F.array(*filled_scores).alias("point"))
    )
    distinct_points = checkpoint_and_measure(stations.groupBy("point").count())
    if distinct_points.rows <= num_profiles:
        numbered = stations.join(
            with_row_number(distinct_points.frame, "profile", ["point"]), "point"
        )
        return numbered.select("uic", *MEASURE_WEIGHTS, F.col("profile").cast("int"))

    points = distinct_points.frame.withColumn(
        "features", array_to_vector(F.col("point"))
    )
    kmeans = KMeans(
        k=num_profiles,
        weightCol="count",
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        seed=0,
    )
    model = kmeans.fit(points)
    assignments = model.transform(points)
    sizes = list(model.summary.clusterSizes)
    # Small inputs can leave a cluster empty. If so, reassign one point to it from the largest cluster.
    for empty_cluster in [
        profile for profile in range(num_profiles) if sizes[profile] == 0
    ]:
        largest_cluster = sizes.index(max(sizes))
        point = (
            assignments.filter(F.col("prediction") == largest_cluster)
            .agg(F.max("point"))
            .first()[0]
        )
        reassigned = F.when(F.col("point") == F.lit(point), empty_cluster).otherwise(
            F.col("prediction")
        )
        assignments, sizes[largest_cluster] = (
            assignments.withColumn("prediction", reassigned),
            sizes[largest_cluster] - 1,
        )
    profile = (F.col("prediction") + 1).alias("profile")
    return stations.join(assignments, "point").select("uic", *MEASURE_WEIGHTS, profile)
