"""Pickup and drop-off demand by time and location.

Every report aggregates trips by day or hour before applying window functions, so window input
size depends on the number of periods and locations rather than on the number of trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.basics import all_not_null, percentage, integer_divide
from cabstand.functions.wallclock import (
    date_of,
    truncate_to_hour,
    month_number,
    weekday_of,
)
from cabstand.operators.timeline import daily_peak_concurrency
from cabstand.schemas import DROPOFF_TIME, PICKUP_TIME

_HOURS_PER_WEEK = 7 * 24
_BASELINE_WEEKS = 4


def daily_share_within_month(trips: DataFrame) -> DataFrame:
    """Compute each date's share of its month's trips and its percentile rank within the month.

    ``previous_month_trips`` is the trip count on the same day of the previous month, or null if
    that day does not exist (e.g. for 31 March).
    """
    daily_counts = (
        trips.filter(all_not_null(PICKUP_TIME))
        .groupBy(date_of(PICKUP_TIME).alias("date"))
        .agg(F.count("*").alias("trips_count"))
    )
    month_window = Window.partitionBy(month_number("date"))
    same_day_window = Window.partitionBy(F.dayofmonth("date")).orderBy(
        month_number("date")
    )
    previous_month_trips = F.coalesce(
        F.max("trips_count").over(same_day_window.rangeBetween(-1, -1)), F.lit(0)
    )
    day_exists = F.dayofmonth(F.add_months("date", -1)) == F.dayofmonth("date")
    return daily_counts.select(
        "date",
        "trips_count",
        percentage("trips_count", F.sum("trips_count").over(month_window)).alias(
            "perc_of_month"
        ),
        F.percent_rank()
        .over(month_window.orderBy("trips_count"))
        .alias("percentile_in_month"),
        F.when(day_exists, previous_month_trips).alias("previous_month_trips"),
    )


def hour_of_week_demand(trips: DataFrame) -> DataFrame:
    """Count pickups per location for all 168 hours of the week, filling empty hours with zero."""
    hour_of_week = (weekday_of(PICKUP_TIME) - 1) * 24 + F.hour(PICKUP_TIME)
    profiles = (
        trips.filter(all_not_null(PICKUP_TIME, "pulocationid"))
        .groupBy("pulocationid", hour_of_week.alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            ),
            F.sum("count").alias("all_pickups"),
        )
    )
    hour = F.col("hour")
    pickups = F.coalesce(F.try_element_at("by_hour", hour), F.lit(0))
    all_hours = F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1))
    return profiles.withColumn("hour", F.explode(all_hours)).select(
        "pulocationid",
        (integer_divide(hour, 24) + 1).cast("int").alias("weekday"),
        (hour % 24).alias("hour_of_day"),
        pickups.alias("pickups"),
        (pickups / F.col("all_pickups")).alias("location_share"),
    )


def dropoff_moving_average(trips: DataFrame) -> DataFrame:
    """Count daily drop-offs per location, with a 7-day moving average and week-over-week change."""
    daily_counts = (
        trips.filter(all_not_null(DROPOFF_TIME, "dolocationid"))
        .groupBy("dolocationid", date_of(DROPOFF_TIME).alias("date"))
        .agg(F.count("*").alias("num_of_drops"))
    )
    location_window = Window.partitionBy("dolocationid").orderBy(F.unix_date("date"))
    rolling_sum = F.sum("num_of_drops").over(location_window.rangeBetween(-6, 0))
    week_ago_count = F.coalesce(
        F.sum("num_of_drops").over(location_window.rangeBetween(-7, -7)), F.lit(0)
    )
    return daily_counts.select(
        "*",
        (rolling_sum / 7).alias("week_average"),
        (F.col("num_of_drops") - week_ago_count).alias("week_change"),
    )


def daily_pickups(trips: DataFrame) -> DataFrame:
    """Count ``pickups`` per location and ``date``, omitting combinations with no pickups."""
    return (
        trips.filter(all_not_null(PICKUP_TIME, "pulocationid"))
        .groupBy("pulocationid", date_of(PICKUP_TIME).alias("date"))
        .agg(F.count("*").alias("pickups"))
    )


def unusual_demand_days(trips: DataFrame) -> DataFrame:
    """Return days when a location's pickups are at least double or at most half its baseline.

    The baseline is the average for the same weekday over the previous four weeks. A location is
    evaluated only if it had pickups on all four days. Dates with no pickups at any location are
    skipped, so the end of the data is not reported as a slump.
    """
    weeks_ago = F.col("weeks_ago")
    pickups = F.col("pickups")
    expected = F.col("expected")
    pickups_with_baseline = (
        daily_pickups(trips)
        .withColumn(
            "weeks_ago", F.explode(F.sequence(F.lit(0), F.lit(_BASELINE_WEEKS)))
        )
        .groupBy("pulocationid", F.date_add("date", weeks_ago * 7).alias("date"))
        .agg(
            F.sum(F.when(weeks_ago == 0, pickups).otherwise(0)).alias("pickups"),
            F.avg(F.when(weeks_ago > 0, pickups)).alias("expected"),
            F.count_if(weeks_ago > 0).alias("weeks_seen"),
        )
        .withColumn("has_data", F.max(pickups).over(Window.partitionBy("date")) > 0)
    )
    direction = F.when(pickups >= expected * 2, "surge").when(
        pickups <= expected / 2, "slump"
    )
    return (
        pickups_with_baseline.filter(
            F.col("has_data") & (F.col("weeks_seen") == _BASELINE_WEEKS)
        )
        .select(
            "pulocationid", "date", "pickups", "expected", direction.alias("direction")
        )
        .filter(all_not_null("direction"))
    )


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Count hourly arrivals and departures per location, with the net flow since midnight."""

    def build_event(location_col: str, time_col: str, is_arrival: bool) -> Column:
        return F.struct(
            F.col(location_col).alias("locationid"),
            truncate_to_hour(time_col).alias("hour_start"),
            F.lit(is_arrival).alias("is_arrival"),
        )

    events = F.array(
        build_event("pulocationid", PICKUP_TIME, False),
        build_event("dolocationid", DROPOFF_TIME, True),
    )
    hourly_counts = (
        trips.select(F.inline(events))
        .filter(all_not_null("locationid", "hour_start"))
        .groupBy("locationid", "hour_start")
        .agg(
            F.count_if("is_arrival").alias("arrivals"),
            F.count_if(~F.col("is_arrival")).alias("departures"),
        )
    )
    day_window = Window.partitionBy("locationid", date_of("hour_start")).orderBy(
        "hour_start"
    )
    running_balance = F.sum(F.col("arrivals") - F.col("departures")).over(day_window)
    return hourly_counts.withColumn("day_balance", running_balance)


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per pickup date and when it was first reached.

    Includes ongoing trips from earlier dates. Intervals are half-open, so a trip that ends exactly
    when another starts does not overlap it.
    """
    valid_trips = trips.filter(F.col(DROPOFF_TIME) > F.col(PICKUP_TIME))
    peaks = daily_peak_concurrency(valid_trips, PICKUP_TIME, DROPOFF_TIME)
    return peaks.toDF("date", "peak_trips", "peak_time")
