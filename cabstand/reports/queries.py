"""Entry points for running reports on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.sampling import stratified_sample
from cabstand.operators.zones import with_pickup_zone
from cabstand.reports import demand, estimates, revenue, routes
from cabstand.schemas import POSITION
from cabstand.sources.dataset import Dataset


def borough_revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per pickup borough, with growth and year-to-date totals."""
    return revenue.borough_revenue_month_over_month(
        Dataset(spark, data_dir).joined_trips()
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and revenue for drill-down from citywide totals to zone and month."""
    return revenue.revenue_rollup(Dataset(spark, data_dir).joined_trips())


def service_zone_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares, tips, tolls, taxes and surcharges per service zone and payment type."""
    return revenue.service_zone_charges(Dataset(spark, data_dir).joined_trips())


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and mean duration per origin-destination borough pair."""
    return revenue.borough_flow_matrix(Dataset(spark, data_dir).joined_trips())


def daily_share_within_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's share of trips and percentile rank within its month."""
    return demand.daily_share_within_month(Dataset(spark, data_dir).trips())


def hour_of_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per location for all 168 hours of the week."""
    return demand.hour_of_week_demand(Dataset(spark, data_dir).trips())


def dropoff_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily drop-offs per location, with a 7-day moving average and week-over-week change."""
    return demand.dropoff_moving_average(Dataset(spark, data_dir).trips())


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a location's pickups are far above or below its baseline."""
    return demand.unusual_demand_days(Dataset(spark, data_dir).trips())


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly arrivals and departures per location, with the net flow since midnight."""
    return demand.zone_net_flow(Dataset(spark, data_dir).trips())


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return demand.peak_concurrent_trips(Dataset(spark, data_dir).trips())


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per month."""
    dataset = Dataset(spark, data_dir)
    return routes.top_routes_per_month(dataset.trips(), dataset.zones())


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles for typical and tail trip durations per route."""
    return routes.route_duration_percentiles(Dataset(spark, data_dir).trips())


def borough_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic speed within each borough by hour."""
    dataset = Dataset(spark, data_dir)
    return routes.borough_speeds(dataset.trips(), dataset.zones())


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each drop-off to the next pickup at the same location."""
    return routes.wait_for_next_pickup(Dataset(spark, data_dir).trips())


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per route, the trips that start within five minutes of another."""
    return routes.poolable_trips(Dataset(spark, data_dir).trips())


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of totals, tips and distances."""
    return estimates.approx_fare_quantiles(Dataset(spark, data_dir).trips())


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct route count per day and over a trailing 28-day window."""
    return estimates.approx_distinct_routes(Dataset(spark, data_dir).trips())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (route, pickup hour) pairs that reach a minimum share of all trips."""
    return estimates.approx_frequent_routes(Dataset(spark, data_dir).trips())


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Return a reproducible, weighted 1% stratified sample covering every pickup location."""
    return stratified_sample(
        Dataset(spark, data_dir).trips(), "pulocationid", POSITION, seed=seed
    )
