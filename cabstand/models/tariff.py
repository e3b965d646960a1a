"""Estimate the effective meter tariff of each monthly file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.wallclock import is_duration_between, trip_duration_minutes
from cabstand.operators.joins import materialize_lookup

_METERED_RATE_CODE = 1

# Miles and minutes are treated as collinear if 1 - correlation**2 is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def fare_tariff_model(trips: DataFrame) -> DataFrame:
    """Fit fare = ``base_fare`` + ``per_mile`` * miles + ``per_minute`` * minutes by least squares.

    Only valid metered trips are used. All files are fitted in one aggregation, from their means
    and covariances. If the fit is not unique, the coefficients and ``rmse`` are null.
    """
    miles = F.col("trip_distance")
    minutes = F.col("minutes")
    fare = F.col("fare_amount")
    metered_trips = (
        trips.filter(F.col("ratecodeid") == _METERED_RATE_CODE)
        .filter(is_duration_between(1, 180))
        .filter((miles > 0) & (miles <= 100) & (fare > 0) & (fare <= 500))
        .select("source_file", miles, trip_duration_minutes().alias("minutes"), fare)
    )

    var_miles = F.var_pop(miles)
    var_minutes = F.var_pop(minutes)
    cov_miles_minutes = F.covar_pop(miles, minutes)
    cov_miles_fare = F.covar_pop(miles, fare)
    cov_minutes_fare = F.covar_pop(minutes, fare)
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    has_unique_fit = (
        (F.min(miles) < F.max(miles))
        & (F.min(minutes) < F.max(minutes))
        & (determinant > var_miles * var_minutes * _COLLINEARITY_TOLERANCE)
    )
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
    ) / determinant
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
    ) / determinant
    coefficients = {
        "base_fare": F.avg(fare)
        - per_mile * F.avg(miles)
        - per_minute * F.avg(minutes),
        "per_mile": per_mile,
        "per_minute": per_minute,
    }
    tariffs = metered_trips.groupBy("source_file").agg(
        *[
            F.when(has_unique_fit, value).alias(name)
            for name, value in coefficients.items()
        ]
    )

    # Compute RMSE from residuals; deriving it from covariances loses precision on a close fit.
    fitted = (
        F.col("base_fare") + F.col("per_mile") * miles + F.col("per_minute") * minutes
    )
    return (
        metered_trips.join(materialize_lookup(tariffs), "source_file")
        .groupBy("source_file")
        .agg(
            F.count("*").alias("trips_used"),
            *[F.first(name).alias(name) for name in coefficients],
            F.sqrt(F.avg((fare - fitted) * (fare - fitted))).alias("rmse"),
        )
    )
