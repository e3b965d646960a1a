"""Revenue reports. Each report takes trips joined to their zones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions import money
from cabstand.functions.basics import is_finite
from cabstand.functions.wallclock import (
    MINUTE,
    month_number,
    month_of,
    trip_duration_micros,
)
from cabstand.schemas import CHARGES, DROPOFF_TIME, PICKUP_TIME

# The smallest amount that does not round to zero at six decimal places.
_MIN_CHARGE = 5e-7


def borough_revenue_month_over_month(joined_trips: DataFrame) -> DataFrame:
    """Return monthly revenue, month-over-month growth and year-to-date totals per pickup borough.

    ``previous_revenue`` refers to the previous calendar month, so it is null after a gap.
    """
    monthly_revenue = (
        joined_trips.filter(F.col(PICKUP_TIME).isNotNull())
        .groupBy(month_of(PICKUP_TIME).alias("pickup_month"), "puborough")
        .agg(F.round(money.exact_sum("total_amount"), 2).alias("revenue"))
    )
    month_window = Window.partitionBy("puborough").orderBy(month_number("pickup_month"))
    ytd_window = Window.partitionBy("puborough", F.year("pickup_month")).orderBy(
        "pickup_month"
    )
    revenue = F.col("revenue")
    previous_revenue = F.max(revenue).over(month_window.rangeBetween(-1, -1))
    revenue_change = (revenue - previous_revenue).cast("double")
    return monthly_revenue.select(
        "pickup_month",
        "puborough",
        revenue.cast("double").alias("total_revenue"),
        previous_revenue.cast("double").alias("previous_revenue"),
        F.try_divide(revenue_change, F.abs(previous_revenue).cast("double")).alias(
            "growth"
        ),
        F.sum(revenue).over(ytd_window).cast("double").alias("year_to_date"),
    )


def revenue_rollup(joined_trips: DataFrame) -> DataFrame:
    """Return trip counts and revenue overall, per pickup borough, per zone, and per zone and month.

    ``depth`` is the number of active grouping columns, which distinguishes subtotals from null
    keys. Trips are pre-aggregated at the finest grain, so each is aggregated once, not four times.
    """
    rollup_columns = ["puborough", "puzone", "pickup_month"]
    pre_aggregated = (
        joined_trips.withColumn("pickup_month", month_of(PICKUP_TIME))
        .groupBy(*rollup_columns)
        .agg(
            F.count("*").alias("trips"),
            money.exact_sum("total_amount").alias("revenue"),
        )
    )
    return (
        pre_aggregated.rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("trips").alias("trips_count"),
            money.round_to_cents(F.sum("revenue")).alias("total_revenue"),
        )
        .select("depth", *rollup_columns, "trips_count", "total_revenue")
    )


def service_zone_charges(joined_trips: DataFrame) -> DataFrame:
    """Break revenue down into the eight itemized charges, per service zone and payment type."""

    def aggregate_charge(charge: str) -> Column:
        amount = F.when(is_finite(charge), F.col(charge))
        return F.struct(
            F.lit(charge).alias("charge"),
            F.count_if(amount >= _MIN_CHARGE).alias("charged_trips"),
            F.count_if(amount <= -_MIN_CHARGE).alias("refunded_trips"),
            money.round_to_cents(money.exact_sum(charge)).alias("net_amount"),
        )

    group_keys = ["service_zone", "payment_type"]
    charge_totals = joined_trips.groupBy(*group_keys).agg(
        F.array(*map(aggregate_charge, CHARGES)).alias("charges")
    )
    return charge_totals.select(*group_keys, F.inline("charges"))


def borough_flow_matrix(joined_trips: DataFrame) -> DataFrame:
    """Return trip counts, revenue and mean duration per pair of pickup and drop-off boroughs."""
    has_positive_duration = F.col(DROPOFF_TIME) > F.col(PICKUP_TIME)
    flows = joined_trips.groupBy("puborough", "doborough").agg(
        F.count("*").alias("trips_count"),
        money.total_revenue(),
        (F.avg(F.when(has_positive_duration, trip_duration_micros())) / MINUTE).alias(
            "mean_minutes"
        ),
    )
    origin_trip_count = F.sum("trips_count").over(Window.partitionBy("puborough"))
    return flows.select(
        "puborough",
        "doborough",
        "trips_count",
        (F.col("trips_count") / origin_trip_count).alias("origin_share"),
        "total_revenue",
        "mean_minutes",
    )
