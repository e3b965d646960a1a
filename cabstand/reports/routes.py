"""Reports on routes, the ordered pairs of pickup and drop-off location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions import money
from cabstand.functions.basics import all_not_null, is_finite, integer_divide
from cabstand.functions.wallclock import (
    SECOND,
    is_weekend,
    is_duration_between,
    micros_between,
    month_of,
    trip_duration_micros,
    trip_duration_minutes,
)
from cabstand.operators.running import exact_percentiles
from cabstand.operators.timeline import count_neighbours, with_next_event
from cabstand.operators.zones import with_zone_labels
from cabstand.schemas import DROPOFF_TIME, PICKUP_TIME, POSITION, ROUTE


def top_routes_per_month(
    trips: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each pickup month's busiest routes with zone names and revenue; lower ids win ties."""
    rank_window = Window.partitionBy("pickup_month").orderBy(
        F.desc("trips_count"), *ROUTE
    )
    top_routes = (
        trips.filter(all_not_null(PICKUP_TIME, *ROUTE))
        .groupBy(month_of(PICKUP_TIME).alias("pickup_month"), *ROUTE)
        .agg(F.count("*").alias("trips_count"), money.total_revenue())
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
    )
    labelled_routes = with_zone_labels(
        top_routes, zones, "zone_name", puzone="pulocationid", dozone="dolocationid"
    )
    return labelled_routes.select(
        "pickup_month",
        "route_rank",
        *ROUTE,
        "puzone",
        "dozone",
        "trips_count",
        "total_revenue",
    )


def route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Return the exact median, 90th and 99th percentile trip duration per route, in seconds."""
    percentiles = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}
    valid_trips = trips.filter(
        all_not_null(*ROUTE) & (F.col(DROPOFF_TIME) > F.col(PICKUP_TIME))
    )
    return exact_percentiles(
        valid_trips, trip_duration_micros(), ROUTE, percentiles
    ).select(
        *ROUTE,
        F.col("value_count").alias("trips_count"),
        *[(F.col(name) / SECOND).alias(name) for name in percentiles],
    )


def borough_speeds(
    trips: DataFrame, zones: DataFrame, max_speed_mph: int = 80
) -> DataFrame:
    """Return the average speed within each borough, by pickup hour on weekdays and weekends.

    Speed is total distance divided by total duration, over trips that start and end in the same
    borough, last 1 to 180 minutes and average at most ``max_speed_mph``.
    """
    miles = F.col("trip_distance")
    minutes = trip_duration_minutes()
    is_plausible = (
        is_duration_between(1, 180)
        & (miles > 0)
        & (miles * 60 <= minutes * max_speed_mph)
    )
    location_columns = {"borough": "pulocationid", "end_borough": "dolocationid"}
    return (
        with_zone_labels(
            trips.filter(is_plausible), zones, "borough", **location_columns
        )
        .filter(F.col("borough") == F.col("end_borough"))
        .groupBy(
            "borough",
            is_weekend(PICKUP_TIME).alias("is_weekend"),
            F.hour(PICKUP_TIME).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("trips_count"),
            F.round(F.sum(miles) / F.sum(minutes) * 60, 6).alias("miles_per_hour"),
        )
    )


def wait_for_next_pickup(trips: DataFrame) -> DataFrame:
    """For each drop-off, return the next pickup at the same location and the wait in seconds."""
    dropoff_columns = ("dolocationid", DROPOFF_TIME)
    pickup_columns = ("pulocationid", PICKUP_TIME)
    return with_next_event(
        trips, POSITION, after=dropoff_columns, event=pickup_columns
    ).select(
        *POSITION,
        "dolocationid",
        F.col("next_event").alias("next_pickup"),
        (micros_between(DROPOFF_TIME, "next_event") / SECOND).alias("wait_seconds"),
    )


def poolable_trips(trips: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Count each route's paid trips that start within ``within_seconds`` of another.

    Pair counts are derived from each trip's neighbour count, without materializing the pairs.
    """
    is_paid = (F.col("total_amount") > 0) & is_finite("total_amount")
    paid_trips = trips.filter(all_not_null(PICKUP_TIME, *ROUTE) & is_paid)
    pickup_count = F.col("events")
    neighbour_count = F.col("neighbours")
    return (
        count_neighbours(paid_trips, ROUTE, PICKUP_TIME, within_seconds * SECOND)
        .groupBy(*ROUTE)
        .agg(
            F.sum(pickup_count).alias("trips_count"),
            F.sum(F.when(neighbour_count > 0, pickup_count).otherwise(0)).alias(
                "poolable_trips"
            ),
            integer_divide(F.sum(pickup_count * neighbour_count), 2).alias(
                "pair_count"
            ),
        )
    )
