"""Entry points for running the streaming jobs on a dataset directory.

Each job processes the available data, stops and returns its table. Rerun it with the same
``lake_dir`` to process only new files; without ``lake_dir`` it starts over in a new scratch lake.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.wallclock import date_of
from cabstand.operators.frames import union_all
from cabstand.schemas import PICKUP_TIME, TRIP_COLUMNS
from cabstand.sources.dataset import Dataset
from cabstand.storage.lake import Lake
from cabstand.streaming import ingest, totals


def stream_csv_to_lake(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest CSV trip files as they arrive, and count the stored trips per file and pickup date."""
    # A size limit could split the lines of one CSV file across micro-batches.
    lines_df = Dataset(spark, data_dir).stream("trip_csv_lines", batch_bytes=None)
    trips_df = (
        ingest.CsvConversion(Lake.at(spark, lake_dir)).start_on_lines(lines_df).result()
    )
    return trips_df.groupBy("file_name", date_of(PICKUP_TIME).alias("pickup_date")).agg(
        F.count("*").alias("trips_count")
    )


def stream_dedupe_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store trips from the monthly files and their reissues."""
    dataset = Dataset(spark, data_dir)
    streams = [
        dataset.stream(name).select(*TRIP_COLUMNS)
        for name in ("trips", "trip_reissues")
    ]
    deduped_df = ingest.store_distinct_trips(
        union_all(streams), Lake.at(spark, lake_dir)
    ).result()
    return deduped_df.select(*TRIP_COLUMNS)


def stream_daily_borough_revenue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate daily revenue per borough, including late-arriving trips."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    stream = totals.start_borough_revenue_stream(
        dataset.stream("trips"), dataset.zones(), lake
    )
    return stream.result().drop("month")


def stream_zone_demand_windows(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate drop-offs per location over one-hour windows that slide every 30 minutes."""
    trips_df = Dataset(spark, data_dir).stream("trips")
    return (
        totals.start_demand_windows_stream(trips_df, Lake.at(spark, lake_dir))
        .result()
        .drop("month")
    )


def stream_latest_issue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain daily totals using only the latest version of each monthly file."""
    reissues_df = Dataset(spark, data_dir).stream("trip_reissues")
    return totals.start_latest_issue_totals_stream(
        reissues_df, Lake.at(spark, lake_dir)
    ).result()
