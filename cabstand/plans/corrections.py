"""Ingest incremental deliveries and corrected versions of monthly files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.errors import RowCountMismatch
from cabstand.functions import money
from cabstand.functions.basics import all_of
from cabstand.functions.wallclock import date_of, month_of
from cabstand.operators.conform import require_schema
from cabstand.operators.frames import union_all
from cabstand.operators.issues import (
    ISSUE,
    newest_issues,
    rows_of_issues,
    rows_of_reissued_files,
)
from cabstand.operators.joins import join_null_safe
from cabstand.operators.zones import with_zones
from cabstand.schemas import VERSIONED_TRIP, PICKUP_TIME, TRIP_WITH_SOURCE
from cabstand.session import get_rows_per_task, get_num_partitions, using_settings
from cabstand.storage.lake import Lake, Table
from cabstand.storage.merge import DELETED, merge
from cabstand.storage.scratch import checkpoint


def get_delivery_table(lake: Lake) -> Table:
    """Return ``delivered_trips``, with row groups small enough to spread evenly across tasks."""
    return lake.table(
        "delivered_trips", row_group_rows=max(get_rows_per_task(lake.spark) // 4, 1)
    )


def append_deliveries(table: Table, deliveries: Sequence[DataFrame]) -> DataFrame:
    """Append trips unchanged, and return each file's before, appended and after row counts.

    Nothing is written unless every delivery matches the table's schema exactly.
    """
    incoming = union_all(
        [require_schema(delivery, TRIP_WITH_SOURCE) for delivery in deliveries]
    )
    # A DataFrame keeps the file listing it was created with, so this is a pre-append snapshot.
    snapshot = table.read(TRIP_WITH_SOURCE)
    table.append(incoming)
    states = {
        "rows_before": snapshot,
        "rows_appended": incoming,
        "rows_after": table.register(TRIP_WITH_SOURCE),
    }
    labelled = union_all(
        df.select("source_file", F.lit(name).alias("state"))
        for name, df in states.items()
    )
    counts = [F.count_if(F.col("state") == name).alias(name) for name in states]
    report = checkpoint(labelled.groupBy("source_file").agg(*counts))
    if not report.filter("rows_after != rows_before + rows_appended").isEmpty():
        raise RowCountMismatch(
            f"{table.name} did not grow by the rows that were appended"
        )
    return report


def count_distinct_trips(table: Table) -> DataFrame:
    """Return the exact number of ``distinct_trips`` per source file in a table.

    Nearly all trips are unique, so each task holds its entire input, before and after the shuffle.
    Both stages are therefore partitioned by row count rather than compressed size.
    """
    spark = table.lake.spark
    trips = table.read(TRIP_WITH_SOURCE)
    num_partitions = str(get_num_partitions(spark, trips.count()))
    settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
    }
    with using_settings(spark, settings):
        by_file = trips.distinct().groupBy("source_file")
        return checkpoint(by_file.agg(F.count("*").alias("distinct_trips")))


def as_initial_version(trips: DataFrame) -> DataFrame:
    """Mark trips as the initial version by setting ``issued_at`` to null."""
    versioned = trips.withColumn("issued_at", F.lit(None).cast("timestamp_ntz"))
    return versioned.select(*VERSIONED_TRIP.names)


def get_superseding_rows(reissues: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of each file's latest version, unless it or a newer one is already stored."""
    stored_versions = newest_issues(rows_of_reissued_files(existing, reissues)).toDF(
        "source_file", "held"
    )
    is_newer = F.col("held").isNull() | (F.col("issued_at") > F.col("held"))
    new_versions = (
        newest_issues(reissues)
        .join(stored_versions, "source_file", "left")
        .filter(is_newer)
    )
    return rows_of_issues(reissues, checkpoint(new_versions.select(*ISSUE)))


class MonthlyTrips:
    """The ``monthly_trips`` table, which holds the latest known version of each monthly file."""

    def __init__(self, lake: Lake):
        self._table = lake.table("monthly_trips", ["source_file"])

    def load(self, trips: DataFrame) -> None:
        """Overwrite the table with the initial version of each file."""
        self._table.replace(as_initial_version(trips))

    def apply(self, reissues: DataFrame) -> DataFrame:
        """Overwrite or add only the partitions of reissued files, and return the table."""
        self._table.replace_partitions(
            get_superseding_rows(reissues, self._table.read(VERSIONED_TRIP))
        )
        return self._table.register(VERSIONED_TRIP)


class RevenueReport:
    """A materialized daily borough revenue report that corrections update incrementally.

    Late-arriving trips mean that one date can span several files, so unrounded partial aggregates
    per file are stored alongside the report. A correction replaces only its own file's aggregates,
    and trips from other files are never re-read.
    """

    _KEY = ("date", "puborough")
    _MEASURES = ("trips_count", "total_revenue")
    _SHARE_SCHEMA = (
        "source_file string, issued_at timestamp_ntz, date date, puborough string, "
        "trips_count long, revenue decimal(38,6)"
    )

    def __init__(self, lake: Lake, zones: DataFrame):
        self._zones = zones
        self._report = lake.table("borough_revenue", ["month"])
        self._shares = lake.table("borough_revenue_by_file", ["source_file"])

    def build(self, trips: DataFrame) -> None:
        """Rebuild the report from the initial version of each file."""
        self._shares.replace(self._contributions(as_initial_version(trips)))
        self._report.replace(self._totals().hint("rebalance", "month"))

    def apply(self, reissues: DataFrame) -> DataFrame:
        """Insert, update and delete the report rows affected by the reissued files.

        Returns the report with the ``merge_action`` that this call applied to each row.
        """
        corrected = get_superseding_rows(reissues, self._stored_shares())
        self._shares.replace_partitions(self._contributions(corrected))

        totals = self._totals()
        changes = checkpoint(self._changes(self._report.read(totals.schema), totals))
        is_deleted = F.col("merge_action") == "deleted"
        merge(
            self._report,
            changes.select(*totals.columns, is_deleted.alias(DELETED)),
            self._KEY,
        )

        actions = changes.select(*self._KEY, "merge_action")
        report = self._report.register(totals.schema).drop("month")
        return join_null_safe(report, actions, self._KEY, "left").fillna(
            {"merge_action": "unchanged"}
        )

    def _contributions(self, versioned_trips: DataFrame) -> DataFrame:
        return (
            with_zones(versioned_trips, self._zones)
            .groupBy(*ISSUE, date_of(PICKUP_TIME).alias("date"), "puborough")
            .agg(
                F.count("*").alias("trips_count"),
                money.exact_sum("total_amount").alias("revenue"),
            )
            .hint("rebalance", "source_file")
        )

    def _stored_shares(self) -> DataFrame:
        return self._shares.read(StructType.fromDDL(self._SHARE_SCHEMA))

    def _totals(self) -> DataFrame:
        return (
            self._stored_shares()
            .groupBy(*self._KEY)
            .agg(
                F.sum("trips_count").alias("trips_count"),
                money.round_to_cents(F.sum("revenue")).alias("total_revenue"),
            )
            .withColumn("month", month_of("date"))
        )

    def _changes(self, existing: DataFrame, new_totals: DataFrame) -> DataFrame:
        old_totals = existing.withColumnsRenamed(
            {name: f"old_{name}" for name in self._MEASURES}
        )
        is_unchanged = all_of(
            F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in self._MEASURES
        )
        action = (
            F.when(F.col("trips_count").isNull(), "deleted")
            .when(F.col("old_trips_count").isNull(), "inserted")
            .otherwise("updated")
        )
        joined = join_null_safe(new_totals, old_totals, [*self._KEY, "month"], "full")
        return joined.filter(~is_unchanged).select(
            *new_totals.columns, action.alias("merge_action")
        )
