"""Predict trip duration from distance, route and pickup time."""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.basics import all_not_null, array_literal, is_finite, sum_of
from cabstand.functions.wallclock import (
    is_weekend,
    is_duration_between,
    trip_duration_minutes,
)
from cabstand.models import evaluation
from cabstand.operators.joins import broadcast_if_small
from cabstand.operators.running import exact_percentiles
from cabstand.schemas import PICKUP_TIME, POSITION, ROUTE
from cabstand.storage.lake import Lake
from cabstand.storage.scratch import checkpoint

SHORTEST_MINUTES, LONGEST_MINUTES = 1, 180

# Distances outside this range are treated as meter faults and imputed from the route average.
_PLAUSIBLE_MILES_RANGE = (0.05, 100)

# Knots, in miles, of the piecewise linear fit of log duration on log distance.
_SPLINE_KNOTS = (0.5, 1, 2, 4, 8, 16)

# 24 weekday hours followed by 24 weekend hours.
_NUM_HOUR_CATEGORIES = 48

# Resolution of the log distance bins; each is about 0.5% wide.
_BINS_PER_LOG_MILE = 200


@dataclass(frozen=True)
class DurationModel:
    """Regression of log duration on a linear spline of log distance and the hour category.

    Noise in trip durations is multiplicative rather than additive. A least-squares fit in log
    space therefore estimates the median, which keeps the absolute error low.
    """

    route_distances: DataFrame
    usual_log_miles: float
    intercept: float
    slopes: list[float]
    hour_terms: list[float]

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit the model on trips labeled with ``actual_minutes``.

        Trips with the same binned features are first aggregated into one weighted row, so the
        solver's input does not grow with the table.
        """
        route_distances = checkpoint(
            trips.groupBy(*ROUTE).agg(
                F.avg(_log_miles()).alias("route_log_miles"),
                F.count(_log_miles()).alias("measured"),
            )
        )
        total_log_miles = F.sum(F.col("route_log_miles") * F.col("measured"))
        mean_log_miles = route_distances.agg(
            F.try_divide(total_log_miles, F.sum("measured"))
        ).first()[0]
        if mean_log_miles is None:
            intercept = trips.agg(F.avg(F.log("actual_minutes"))).first()[0] or 0.0
            return cls(
                route_distances,
                0.0,
                intercept,
                [0.0] * (len(_SPLINE_KNOTS) + 1),
                [0.0] * _NUM_HOUR_CATEGORIES,
            )

        distance_bin = (
            F.rint(F.col("log_miles") * _BINS_PER_LOG_MILE) / _BINS_PER_LOG_MILE
        )
        binned = checkpoint(
            _with_log_miles(trips, route_distances, mean_log_miles)
            .groupBy(
                distance_bin.alias("log_miles"), _hour_category().alias("hour_kind")
            )
            .agg(
                F.avg(F.log("actual_minutes")).alias("label"),
                F.count("*").alias("weight"),
            )
        )
        one_hot_hours = [
            (F.col("hour_kind") == category).cast("double")
            for category in range(_NUM_HOUR_CATEGORIES)
        ]
        features = array_to_vector(
            F.array(*_distance_terms(F.col("log_miles")), *one_hot_hours)
        )
        regression = LinearRegression(
            weightCol="weight", solver="normal", regParam=1e-4
        )
        model = regression.fit(binned.withColumn("features", features))
        coefficients = model.coefficients.toArray().tolist()
        slopes = coefficients[:-_NUM_HOUR_CATEGORIES]
        hour_terms = coefficients[-_NUM_HOUR_CATEGORIES:]
        return cls(route_distances, mean_log_miles, model.intercept, slopes, hour_terms)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, which stays in range even for null or invalid inputs."""
        terms = _distance_terms(F.col("log_miles"))
        distance_effect = sum_of(
            term * slope for term, slope in zip(terms, self.slopes, strict=True)
        )
        hour_effect = F.coalesce(
            F.get(array_literal(self.hour_terms), _hour_category()), F.lit(0.0)
        )
        minutes = F.exp(self.intercept + distance_effect + hour_effect)
        clipped = F.least(
            F.greatest(minutes, F.lit(SHORTEST_MINUTES)), F.lit(LONGEST_MINUTES)
        )
        imputed = _with_log_miles(trips, self.route_distances, self.usual_log_miles)
        return imputed.select(*trips.columns, clipped.alias("predicted_minutes"))


def evaluate_duration_model(
    trips: DataFrame, lake: Lake, cutoff: datetime.date = datetime.date(2025, 1, 1)
) -> evaluation.Evaluation:
    """Train on valid trips before ``cutoff`` and evaluate on those on or after it."""
    valid_trips = trips.filter(is_duration_between(SHORTEST_MINUTES, LONGEST_MINUTES))
    labeled_trips = valid_trips.withColumn("actual_minutes", trip_duration_minutes())
    train_df, test_df = evaluation.split_at(labeled_trips, cutoff)
    predictions = _with_baseline(
        DurationModel.fit(train_df).predict(test_df), train_df
    ).select(*POSITION, "actual_minutes", "predicted_minutes", "baseline_minutes")
    metric_fn = partial(
        evaluation.mean_absolute_error,
        actual="actual_minutes",
        model="predicted_minutes",
        baseline="baseline_minutes",
    )
    return evaluation.store_evaluation("trip_duration", predictions, metric_fn, lake)


def _with_baseline(trips: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the median training duration per whole-mile bucket, defaulting to the overall median."""
    overall_key = float("inf")
    distance = F.col("trip_distance")
    whole_miles = F.when(is_finite(distance), F.rint(distance - F.pmod(distance, 1.0)))
    bucketed = train_df.withColumn(
        "miles", F.explode(F.array(whole_miles, F.lit(overall_key)))
    )
    medians = checkpoint(
        exact_percentiles(
            bucketed.filter(all_not_null("miles")),
            "actual_minutes",
            ["miles"],
            {"median": 50},
        )
    )
    overall_median = (
        medians.filter(F.col("miles") == overall_key).select("median").scalar()
    )
    return trips.join(
        broadcast_if_small(medians), whole_miles == F.col("miles"), "left"
    ).select(
        *trips.columns, F.coalesce("median", overall_median).alias("baseline_minutes")
    )


def _with_log_miles(
    trips: DataFrame, route_distances: DataFrame, default: float
) -> DataFrame:
    """Add ``log_miles``, imputing invalid values with the route average, or else ``default``."""
    joined = trips.join(broadcast_if_small(route_distances), list(ROUTE), "left")
    return joined.withColumn(
        "log_miles", F.coalesce(_log_miles(), "route_log_miles", F.lit(default))
    )


def _log_miles() -> Column:
    miles = F.col("trip_distance")
    return F.when(miles.between(*_PLAUSIBLE_MILES_RANGE), F.log(miles))


def _distance_terms(log_miles: Column) -> list[Column]:
    return [
        log_miles,
        *[F.greatest(log_miles - math.log(knot), F.lit(0.0)) for knot in _SPLINE_KNOTS],
    ]


def _hour_category() -> Column:
    return F.hour(PICKUP_TIME) + F.when(is_weekend(PICKUP_TIME), 24).otherwise(0)
