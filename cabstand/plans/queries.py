"""Entry points that run the batch jobs on a dataset folder. Each reads back and returns its output.

The dataset's tables replace downloaded files: ``TripArchive`` is the equivalent of ``TripFolder``,
and the line tables of ``csv.open_lines``. The CLI runs the same jobs on files.

Lake tables are written to ``lake_dir``, defaulting to scratch space. Database tables are written
to ``url``; see :meth:`cabstand.storage.database.Database.at` for the default.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions import money
from cabstand.operators.frames import union_with_label, union_all
from cabstand.plans import (
    corrections,
    recovery,
)
from cabstand.schemas import (
    POSITION,
    PUBLISHED_ZONE_COLUMNS,
    TRIP_WITH_SOURCE,
    TRIP,
    TRIP_COLUMNS,
)
from cabstand.sources.dataset import Dataset
from cabstand.storage.database import Database, nullify_non_finite
from cabstand.storage.lake import Lake


def append_deliveries(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append every reissued row to a table of all trips, and return row counts per source file."""
    dataset = Dataset(spark, data_dir)
    table = corrections.get_delivery_table(Lake.at(spark, lake_dir))
    table.replace(dataset.trips().drop("file_row"))
    row_counts = corrections.append_deliveries(
        table, [dataset.reissues().drop("issued_at")]
    )
    return row_counts.join(corrections.count_distinct_trips(table), "source_file")


def reload_reissued_months(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the monthly files, then overwrite or add those that the publisher has reissued."""
    dataset = Dataset(spark, data_dir)
    monthly_trips = corrections.MonthlyTrips(Lake.at(spark, lake_dir))
    monthly_trips.load(dataset.trips())
    return monthly_trips.apply(dataset.reissues())


def merge_revenue_after_reissue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the daily borough revenue report, then merge in changes from the reissued files."""
    dataset = Dataset(spark, data_dir)
    report = corrections.RevenueReport(Lake.at(spark, lake_dir), dataset.zones())
    report.build(dataset.trips())
    return report.apply(dataset.reissues())
