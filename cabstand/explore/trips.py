"""Exploratory queries on the trips in a dataset folder."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.functions import money, months
from cabstand.functions.basics import all_not_null, percentage
from cabstand.functions.wallclock import date_of, month_of, trip_duration_micros
from cabstand.operators import csv_records
from cabstand.operators.frames import union_all
from cabstand.operators.zones import with_dropoff_zone, with_pickup_zone
from cabstand.schemas import (
    DROPOFF_TIME,
    PICKUP_TIME,
    POSITION,
    ROUTE,
    TRIP_WITH_SOURCE,
)
from cabstand.sources.dataset import TABLE_NAMES, Dataset
from cabstand.sources.parquet import read_parquet


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table from Parquet footers, without scanning the data."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        dataset.read(name).select(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in TABLE_NAMES
    )


def preview_trips(spark: SparkSession, data_dir: str, rows: int = 1000) -> DataFrame:
    """Return a limited number of arbitrary trips as a quick preview."""
    return Dataset(spark, data_dir).trips().limit(rows)


def empty_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an empty DataFrame with the trip table's schema, as a template for a new table."""
    return read_parquet(spark, Dataset(spark, data_dir).path("trips")).limit(0)


def trips_with_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the original and reissued monthly files, keeping duplicates."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        df.select(*TRIP_WITH_SOURCE.names)
        for df in (dataset.trips(), dataset.reissues())
    )


def trips_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with its pickup borough, zone and service zone."""
    dataset = Dataset(spark, data_dir)
    return with_pickup_zone(dataset.trips(), dataset.zones())


def trips_with_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with its drop-off borough and zone."""
    dataset = Dataset(spark, data_dir)
    return with_dropoff_zone(dataset.trips(), dataset.zones())


def trips_with_both_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with their source position and both zone names, bypassing the catalog."""
    return Dataset(spark, data_dir).joined_trips()


def high_tip_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records of paid trips whose tip exceeds the trip cost."""
    return Dataset(spark, data_dir).trips().filter(money.is_high_tip())


def trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup and drop-off dates."""
    return _select_per_trip(
        spark,
        data_dir,
        pickup_date=date_of(PICKUP_TIME),
        dropoff_date=date_of(DROPOFF_TIME),
    )


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's signed duration in microseconds."""
    return _select_per_trip(spark, data_dir, time_taken=trip_duration_micros())


def exact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's total as the exact decimal used in revenue aggregations."""
    return _select_per_trip(spark, data_dir, exact_total=money.exact("total_amount"))


def rounded_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's total rounded to cents, half away from zero."""
    return _select_per_trip(
        spark, data_dir, rounded_total=money.round_to_cents(money.exact("total_amount"))
    )


def totals_without_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's total minus its tip, unrounded."""
    return _select_per_trip(
        spark, data_dir, without_tip=F.col("total_amount") - F.col("tip_amount")
    )


def trip_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's date, duration, tip and cost, the inputs to the tip reports."""
    return _select_per_trip(
        spark,
        data_dir,
        trip_date=date_of(PICKUP_TIME),
        time_taken=trip_duration_micros(),
        tip_amount=F.col("tip_amount"),
        trip_cost=money.trip_cost().cast("double"),
    )


def csv_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pickup and drop-off timestamps of every record in the valid CSV files."""
    lines = Dataset(spark, data_dir).csv_lines()
    trips = csv_records.parse_accepted_trips(lines, csv_records.validate_files(lines))
    return trips.select("file_name", "line_no", PICKUP_TIME, DROPOFF_TIME)


def distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pickup and drop-off location pairs, including null IDs."""
    return Dataset(spark, data_dir).trips().select(*ROUTE).distinct()


def daily_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per drop-off date and location."""
    trips = Dataset(spark, data_dir).trips()
    grouped = trips.groupBy(date_of(DROPOFF_TIME).alias("date"), "dolocationid")
    return grouped.agg(F.count("*").alias("num_of_drops"))


def max_values_per_dropoff_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum total amount and passenger count per drop-off location."""
    grouped = Dataset(spark, data_dir).trips().groupBy("dolocationid")
    return grouped.agg(
        F.max("total_amount").alias("highest_fee"),
        F.max("passenger_count").alias("highest_passenger_count"),
    )


def revenue_per_file_and_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue per monthly file and vendor."""
    trips = Dataset(spark, data_dir).trips()
    return trips.groupBy("source_file", "vendorid").agg(money.total_revenue())


def daily_trips_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup date, with the grand total on each row."""
    trips = Dataset(spark, data_dir).trips()
    return _counts_with_total(trips, date_of(PICKUP_TIME).alias("date"))


def file_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly file's percentage of all trips."""
    counts = _counts_with_total(Dataset(spark, data_dir).trips(), F.col("source_file"))
    return counts.withColumn("perc_trips", percentage("trips_count", "all_trips")).drop(
        "all_trips"
    )


def busiest_day_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest date in each pickup month, breaking ties by earliest date."""
    return spark.sql(
        """
        WITH days AS (
            SELECT CAST(tpep_pickup_datetime AS DATE) AS date, COUNT(*) AS trips_count
            FROM {trips}
            WHERE tpep_pickup_datetime IS NOT NULL
            GROUP BY ALL
        )
        SELECT TRUNC(date, 'month') AS pickup_month,
               MIN_BY(date, STRUCT(-trips_count, date)) AS date,
               MAX(trips_count) AS trips_count
        FROM days
        GROUP BY ALL
        """,
        trips=Dataset(spark, data_dir).trips(),
    )


def monthly_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and the expected file and table names for each pickup month."""
    dated_trips = Dataset(spark, data_dir).trips().filter(all_not_null(PICKUP_TIME))
    counts = dated_trips.groupBy(month_of(PICKUP_TIME).alias("first_day")).count()
    label = months.month_label("first_day")
    return counts.select(
        label.alias("month"),
        months.file_name_column(label).alias("file_name"),
        months.table_name_column(label).alias("table_name"),
        F.col("count").alias("trips_count"),
    )


def trips_by_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all trips by drop-off date and location, nulls last."""
    trips = _select_per_trip(
        spark, data_dir, date=date_of(DROPOFF_TIME), location=F.col("dolocationid")
    )
    return trips.orderBy(F.asc_nulls_last("date"), F.asc_nulls_last("location"))


def tips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all tips by pickup date ascending, then by amount descending."""
    tips = _select_per_trip(
        spark, data_dir, date=date_of(PICKUP_TIME), tip_amount=F.col("tip_amount")
    )
    return tips.orderBy(F.asc_nulls_last("date"), F.desc_nulls_first("tip_amount"))


def locations_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup locations sorted by revenue, descending."""
    totals = (
        Dataset(spark, data_dir)
        .trips()
        .groupBy("pulocationid")
        .agg(money.total_revenue())
    )
    return totals.orderBy(F.desc_nulls_first("total_revenue"))


def _select_per_trip(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return Dataset(spark, data_dir).trips().select(*POSITION, *aliased_columns)


def _counts_with_total(trips: DataFrame, period_key: Column) -> DataFrame:
    """Count trips per key and add the grand total as ``all_trips``.

    The unpartitioned window is safe because its input has only one row per day or month.
    """
    counts = trips.groupBy(period_key).agg(F.count("*").alias("trips_count"))
    return counts.withColumn(
        "all_trips", F.sum("trips_count").over(Window.partitionBy())
    )
