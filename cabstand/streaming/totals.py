"""Streaming aggregations. State size scales with time periods and locations, not trip volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions import money
from cabstand.functions.basics import is_finite
from cabstand.functions.wallclock import date_of, month_of
from cabstand.operators.issues import ISSUE
from cabstand.operators.zones import with_zones
from cabstand.schemas import DROPOFF_TIME, PICKUP_TIME
from cabstand.storage.lake import Lake
from cabstand.storage.merge import DELETED, merge
from cabstand.streaming import runner
from cabstand.streaming.runner import RunningStream


def start_borough_revenue_stream(
    trips_df: DataFrame,
    zones_df: DataFrame,
    lake: Lake,
    trigger_interval: str | None = None,
) -> RunningStream:
    """Maintain ``live_borough_revenue``: trip count and revenue per pickup date and borough."""
    totals_df = (
        with_zones(trips_df, zones_df)
        .groupBy(date_of(PICKUP_TIME).alias("date"), "puborough")
        .agg(F.count("*").alias("trips_count"), money.total_revenue())
        .withColumn("month", month_of("date"))
    )
    table = lake.table("live_borough_revenue", ["month"])
    return runner.start_upsert_stream(
        totals_df, ["date", "puborough"], table, trigger_interval
    )


def start_demand_windows_stream(
    trips_df: DataFrame,
    lake: Lake,
    trigger_interval: str | None = None,
    window_duration: str = "1 hour",
    slide_duration: str = "30 minutes",
) -> RunningStream:
    """Maintain ``live_zone_demand``: drop-off count and max total per location and time window."""
    finite_total = F.when(is_finite("total_amount"), F.col("total_amount"))
    demand_df = (
        trips_df.groupBy(
            F.window(DROPOFF_TIME, window_duration, slide_duration), "dolocationid"
        )
        .agg(
            F.count("*").alias("num_of_drops"), F.max(finite_total).alias("highest_fee")
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
        .withColumn("month", month_of("window_start"))
    )
    table = lake.table("live_zone_demand", ["month"])
    return runner.start_upsert_stream(
        demand_df, ["window_start", "dolocationid"], table, trigger_interval
    )


def start_latest_issue_totals_stream(
    reissues_df: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> RunningStream:
    """Maintain ``latest_issue_totals``: daily totals from the latest version of each file.

    A newer version replaces all totals from older ones; late-arriving older versions are ignored.
    """
    key_columns = ["source_file", "pickup_date"]
    totals_df = (
        reissues_df.groupBy(*ISSUE, date_of(PICKUP_TIME).alias("pickup_date"))
        .agg(F.count("*").alias("trips_count"), money.total_revenue())
        .select(*key_columns, "issued_at", "trips_count", "total_revenue")
    )
    table = lake.table("latest_issue_totals", ["source_file"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_window = Window.partitionBy("source_file")
        dedupe_window = Window.partitionBy(*key_columns).orderBy(
            F.desc("issued_at"), F.desc("is_change")
        )
        existing_df = table.read(batch_df.schema).withColumn("is_change", F.lit(False))
        changes_df = (
            existing_df.unionByName(batch_df.withColumn("is_change", F.lit(True)))
            .withColumn(
                DELETED, F.col("issued_at") < F.max("issued_at").over(file_window)
            )
            .withColumn("is_touched", F.bool_or("is_change").over(file_window))
            .withColumn("rank", F.row_number().over(dedupe_window))
            .filter(F.col("is_touched") & (F.col("rank") == 1))
            .select(*batch_df.columns, DELETED)
        )
        merge(table, changes_df, key_columns, runner.get_batch_journal(table, batch_id))

    return runner.start_foreach_batch(
        totals_df, merge_batch, table, totals_df.schema, trigger_interval
    )
