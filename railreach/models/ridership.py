"""Estimate station ridership from size class, facilities and nearby POIs."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.models.holdout import is_held_out
from railreach.operators.scratch import checkpointed
from railreach.tourism.proximity import RADII_KM

_RIDGE_PENALTY = 0.01

# Target encoding smoothing: each size class gets this many pseudo-observations at the global mean.
_CLASS_PRIOR_WEIGHT = 3


def estimate_ridership(stations: DataFrame, poi_counts: DataFrame) -> DataFrame:
    """Return each station's actual `voyageurs` and an estimate from ridge regression on a log scale.

    `stations` must provide `segment_drg`, `places_velo`, `total_pmr_cumul` and `voyageurs` per `uic`.
    """
    poi_features = (
        poi_counts.groupBy("uic").pivot("rayon_km", list(RADII_KM)).sum("nb_poi")
    )
    label = F.when(~F.col("is_test"), F.log("voyageurs"))
    examples = checkpointed(
        stations.join(poi_features, "uic", "left")
        .fillna({"segment_drg": ""})
        .withColumn("is_test", is_held_out("uic"))
        .withColumn("label", label)
    )
    base_columns = ["uic", "voyageurs", "is_test"]
    mean_label, min_label, max_label = examples.agg(
        F.avg("label"), F.min("label"), F.max("label")
    ).first()
    if mean_label is None:
        return examples.select(
            *base_columns, F.lit(None).cast("double").alias("predicted_voyageurs")
        )

    smoothed_mean = (F.sum("label") + mean_label * _CLASS_PRIOR_WEIGHT) / (
        F.count("label") + _CLASS_PRIOR_WEIGHT
    )
    class_means = examples.groupBy("segment_drg").agg(
        F.coalesce(smoothed_mean, F.lit(mean_label)).alias("level")
    )
    count_columns = ["places_velo", "total_pmr_cumul", *map(str, RADII_KM)]
    features = [
        F.col("level"),
        *(F.log1p(F.greatest(name, F.lit(0))) for name in count_columns),
        *(F.signum(F.greatest(name, F.lit(0))) for name in count_columns),
    ]
    examples = examples.join(class_means, "segment_drg").select(
        *base_columns, "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LinearRegression(regParam=_RIDGE_PENALTY).fit(
        examples.dropna(subset="label")
    )
    # Clip predictions to the training label range to guard against extreme feature values.
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return model.transform(examples).select(
        *base_columns, F.exp(clipped).alias("predicted_voyageurs")
    )
