"""Single-pass aggregations for tables too large to sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.basics import all_not_null, is_finite
from cabstand.functions.wallclock import date_of
from cabstand.schemas import PICKUP_TIME, ROUTE
from cabstand.storage.scratch import checkpoint

_MEASURES = ("total_amount", "tip_amount", "trip_distance")

# KLL sketch size (k). This value keeps the rank error within 0.03% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 10_000

# Number of parallel buckets per file in the first stage of merging per-task sketches.
_SKETCH_MERGE_BUCKETS = 256

# 2**14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
_TRAILING_DAYS = 28


def approx_fare_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of totals, tips and distances, per file and overall.

    Overall rows have a null ``source_file``. Each task builds KLL sketches, which are merged in
    two stages. ``percentile_approx`` would send every partial aggregate to a single task.
    """
    merge_bucket = F.spark_partition_id() % _SKETCH_MERGE_BUCKETS
    sketch = F.col("sketch")
    merged_sketches = (
        trips.select("source_file", merge_bucket.alias("lane"), *_MEASURES)
        .unpivot(["source_file", "lane"], list(_MEASURES), "measure", "value")
        .filter(is_finite("value"))
        .groupBy("source_file", "lane", "measure")
        .agg(F.kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("source_file", F.explode(F.array("source_file", F.lit(None))))
        .groupBy("source_file", "measure")
        .agg(F.kll_merge_agg_double(sketch, _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    estimates = [
        F.struct(
            F.lit(percentile).alias("percentile"),
            F.kll_sketch_get_n_double(sketch).alias("value_count"),
            F.kll_sketch_get_quantile_double(sketch, F.lit(percentile / 100)).alias(
                "estimate"
            ),
        )
        for percentile in percentiles
    ]
    return merged_sketches.select(
        "source_file", "measure", F.inline(F.array(*estimates))
    )


def approx_distinct_routes(trips: DataFrame) -> DataFrame:
    """Estimate the distinct route count per date and over a trailing 28-day window.

    Trips are scanned once to build daily HyperLogLog sketches, which are merged for each window.
    """

    def estimate_distinct(sketch: Column) -> Column:
        # Union the sketch with itself to make the estimate independent of input order.
        merged = F.hll_union_agg(sketch)
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    route_hash = F.xxhash64(*ROUTE)
    daily_sketches = (
        trips.filter(all_not_null(PICKUP_TIME, *ROUTE))
        .groupBy(date_of(PICKUP_TIME).alias("day"))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(route_hash, _SKETCH_BITS).alias("routes"),
        )
    )
    is_same_day = F.col("days_ago") == 0
    return (
        daily_sketches.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.lit(_TRAILING_DAYS - 1)))
        )
        .groupBy(F.date_add("day", F.col("days_ago")).alias("date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("trips"))).alias("trips_count"),
            estimate_distinct(F.when(is_same_day, F.col("routes"))).alias("routes_day"),
            estimate_distinct(F.col("routes")).alias("routes_28_days"),
        )
        .filter(all_not_null("trips_count"))
    )


def approx_frequent_routes(
    trips: DataFrame, share_denominator: int = 2000
) -> DataFrame:
    """Return (route, pickup hour) pairs with at least ``1 / share_denominator`` of all trips.

    Cardinality is bounded by the number of routes and hours, so the pairs are counted directly and
    ``estimated_trips`` is exact. A sketch would have to be merged in a single task.
    """
    route_hour_counts = (
        trips.filter(all_not_null(PICKUP_TIME, *ROUTE))
        .groupBy(*ROUTE, F.hour(PICKUP_TIME).alias("hour_of_day"))
        .agg(F.count("*").alias("estimated_trips"))
    )
    checkpointed_counts = checkpoint(route_hour_counts)
    total_trips = checkpointed_counts.agg(F.sum("estimated_trips")).first()[0] or 0
    frequent_routes = checkpointed_counts.filter(
        F.col("estimated_trips") * share_denominator >= total_trips
    )
    return frequent_routes.withColumn("all_trips", F.lit(total_trips).cast("long"))
