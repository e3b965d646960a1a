"""Audit trips for zone key integrity, fare total mismatches and per-route fare outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions import money
from cabstand.functions.basics import all_not_null, is_finite, sum_of
from cabstand.operators.joins import materialize_lookup
from cabstand.operators.running import exact_percentiles
from cabstand.schemas import CHARGES, POSITION, ROUTE


def zone_key_audit(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the lookup row count, trip counts and join key status of each location id."""

    def tag_location(location_col: str, role: str) -> Column:
        return F.struct(
            F.col(location_col).cast("long").alias("locationid"),
            F.lit(role).alias("role"),
        )

    endpoints = F.array(
        tag_location("pulocationid", "pickups"),
        tag_location("dolocationid", "dropoffs"),
    )
    location_refs = trips.select(F.inline(endpoints)).unionByName(
        zones.select("locationid", F.lit("lookup_rows").alias("role"))
    )
    roles = ("lookup_rows", "pickups", "dropoffs")
    status = (
        F.when(F.col("lookup_rows") == 0, "missing")
        .when(F.col("lookup_rows") > 1, "repeated")
        .when(F.col("pickups") + F.col("dropoffs") == 0, "unused")
        .otherwise("ok")
    )
    return (
        location_refs.filter(all_not_null("locationid"))
        .groupBy("locationid")
        .agg(*[F.count_if(F.col("role") == role).alias(role) for role in roles])
        .withColumn("status", status)
    )


def fare_total_mismatches(trips: DataFrame) -> DataFrame:
    """Per file and vendor, count totals that differ from their summed charges by a cent or more."""
    exact_gap = money.exact("total_amount") - sum_of(
        F.coalesce(money.exact(charge), F.lit(0)) for charge in CHARGES
    )
    # Fast path: most totals can be verified with doubles; only the rest need decimal arithmetic.
    charges = [
        F.when(is_finite(charge), F.col(charge)).otherwise(0.0) for charge in CHARGES
    ]
    within_tolerance = F.abs(F.col("total_amount") - sum_of(charges)) < 0.005
    fits_double_precision = sum_of(map(F.abs, charges)) < 1e9
    gap = F.col("gap")
    mismatch = F.when(F.abs(gap) * 100 >= 1, gap)
    return (
        trips.filter(is_finite("total_amount"))
        .withColumn(
            "gap", F.when(~(within_tolerance & fits_double_precision), exact_gap)
        )
        .groupBy("source_file", "vendorid")
        .agg(
            F.count("*").alias("trips_checked"),
            F.count(mismatch).alias("mismatches"),
            F.coalesce(money.round_to_cents(F.sum(mismatch)), F.lit(0.0)).alias(
                "net_gap"
            ),
        )
    )


def route_fare_outliers(
    trips: DataFrame, min_trips: int = 8, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips whose fare exceeds ``Q3 + iqr_multiplier * IQR`` for their route.

    Routes with fewer than ``min_trips`` positive fares are skipped.
    """
    fares = trips.filter(
        all_not_null(*ROUTE) & (F.col("fare_amount") > 0) & is_finite("fare_amount")
    )
    quartiles = {"lower_quartile": 25, "upper_quartile": 75}
    q1, q3 = map(money.exact, quartiles)
    thresholds = (
        exact_percentiles(fares, "fare_amount", ROUTE, quartiles)
        .filter(F.col("value_count") >= min_trips)
        .select(*ROUTE, *quartiles, (q3 + (q3 - q1) * iqr_multiplier).alias("fence"))
    )
    fare = F.col("fare_amount")
    return (
        fares.join(materialize_lookup(thresholds), list(ROUTE))
        .filter((fare > F.col("upper_quartile")) & (money.exact(fare) > F.col("fence")))
        .select(*POSITION, *ROUTE, fare, *quartiles)
    )
