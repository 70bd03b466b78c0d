"""Estimate running times between stops from the timetable, to impute missing or invalid values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.models.holdout import is_held_out
from railreach.operators.joins import enrich
from railreach.operators.scratch import checkpointed

_LINK_KEYS = ["from_station", "to_station", "product"]


def estimate_running_times(segments: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each segment's `run_s` (null unless positive) and an estimate fitted on training trips only.

    A link is a station pair and a product. Links in the training set use the geometric mean of their
    running times. Other links fall back to a power law of distance, fitted per product.
    """
    examples = checkpointed(
        segments.join(trips, "trip_id")
        .withColumn("is_test", is_held_out("trip_id"))
        .selectExpr(
            *("trip_id", "stop_sequence", "from_station", "to_station", "is_test"),
            "concat_ws(':', train_mode, code) AS product",
            "if(run_s > 0, run_s, NULL) AS run_s",
            "if(run_s > 0 AND NOT is_test, ln(run_s), NULL) AS log_s",
            "log1p(km) AS log_km",
        )
    )
    link_means = examples.groupBy(*_LINK_KEYS).agg(
        *(F.avg(name).alias(name) for name in ("log_s", "log_km"))
    )
    coefficients = examples.groupBy("product").agg(
        F.regr_intercept("log_s", "log_km").alias("intercept"),
        F.regr_slope("log_s", "log_km").alias("slope"),
    )
    # A few links of similar length give an unstable slope. Time should grow with distance, at most quadratically.
    power_law_estimate = F.expr(
        "if(slope BETWEEN 0 AND 2, intercept + slope * log_km, NULL)"
    )
    predicted = F.exp(
        F.coalesce("log_s", power_law_estimate, examples.agg(F.avg("log_s")).scalar())
    )
    estimates = link_means.join(coefficients, "product").select(
        *_LINK_KEYS, predicted.alias("predicted_s")
    )
    return enrich(examples, estimates, _LINK_KEYS).select(
        "trip_id", "stop_sequence", "run_s", "is_test", "predicted_s"
    )
