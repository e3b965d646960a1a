import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cabstand.errors import SourceError
from cabstand.plans import corrections, queries
from cabstand.schemas import VERSIONED_TRIP, TRIP_WITH_SOURCE, ZONE
from cabstand.session import using_settings
from tests.builders import (
    row_multiset,
    list_data_files,
    parse_date,
    monthly_file_name,
    make_df,
    with_file_rows,
    rows,
    parse_timestamp,
    make_trip,
    make_trips_df,
    write_dataset,
    make_zone,
)
from tests.metering import collect_job_metrics

JANUARY = monthly_file_name("2024-01")
FEBRUARY = monthly_file_name("2024-02")


def make_reissue_df(spark, issued_at, trips):
    return make_df(
        spark,
        [{**row, "issued_at": parse_timestamp(issued_at)} for row in trips],
        VERSIONED_TRIP,
    )


def test_append_preserves_existing_files_and_duplicates(spark, lake):
    table = lake.table("trips")
    delivery_df = make_df(spark, [make_trip()] * 2, TRIP_WITH_SOURCE)
    corrections.append_deliveries(table, [delivery_df])
    files_before = list_data_files(table.path)
    assert rows(corrections.append_deliveries(table, [delivery_df, delivery_df])) == [
        (JANUARY, 2, 4, 6)
    ]
    assert files_before < list_data_files(table.path)


def test_append_writes_nothing_if_any_delivery_has_schema_drift(spark, lake):
    table = lake.table("trips")
    delivery_df = make_df(spark, [make_trip()], TRIP_WITH_SOURCE)
    drifted_df = delivery_df.withColumn("passenger_count", F.lit(1.5))
    with pytest.raises(SourceError, match="passenger_count"):
        corrections.append_deliveries(table, [delivery_df, drifted_df])
    assert not table.exists()


def test_distinct_trip_count_bounds_shuffle_rows_per_task(spark, tmp_path):
    trips = [make_trip(minutes=n) for n in range(120_000)] + [make_trip()] * 60_000
    data_dir = write_dataset(tmp_path, {"trips": with_file_rows(trips)})
    settings = {
        "spark.cabstand.task.rows": "4000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def run_query():
        report = queries.append_deliveries(spark, data_dir)
        assert rows(report) == [(JANUARY, 180_000, 0, 180_000, 120_000)]

    with using_settings(spark, settings):
        metrics = collect_job_metrics(spark, tmp_path, run_query)
    assert max(metrics.rows_sent) <= 6000 and max(metrics.rows_received) <= 6000


def test_only_newer_reissue_overwrites_month(spark, lake):
    monthly_trips = corrections.MonthlyTrips(lake)
    monthly_trips.load(
        make_trips_df(
            spark, [make_trip(), make_trip(), make_trip(source_file=FEBRUARY)]
        )
    )
    february_files = {
        path for path in list_data_files(lake.root) if FEBRUARY in str(path)
    }

    newer_df = make_reissue_df(spark, "2024-09-01", [make_trip(total_amount=9.0)])
    expected = {(JANUARY, 9.0): 1, (FEBRUARY, 15.0): 1}
    assert (
        row_multiset(monthly_trips.apply(newer_df), "source_file", "total_amount")
        == expected
    )
    files_after_reissue = list_data_files(lake.root)
    assert february_files and february_files < files_after_reissue

    for stale_df in (
        newer_df,
        make_reissue_df(spark, "2024-05-01", [make_trip(total_amount=5.0)]),
    ):
        assert (
            row_multiset(monthly_trips.apply(stale_df), "source_file", "total_amount")
            == expected
        )
        assert list_data_files(lake.root) == files_after_reissue


def test_failed_overwrite_preserves_existing_month(spark, lake):
    monthly_trips = corrections.MonthlyTrips(lake)
    monthly_trips.load(make_trips_df(spark, [make_trip(), make_trip()]))
    newer_df = make_reissue_df(spark, "2024-09-01", [make_trip()]).repartition(1)
    with pytest.raises(PySparkException, match="task failed"):
        monthly_trips.apply(
            newer_df.withColumn("extra", F.raise_error("task failed").cast("double"))
        )
    assert row_multiset(monthly_trips.apply(newer_df.limit(0)), "issued_at") == {
        None: 2
    }


def test_revenue_report_updates_only_rows_affected_by_reissue(spark, lake):
    unchanged_date, updated_date, deleted_date, inserted_date, february_date = (
        f"2024-{date}" for date in ("01-10", "01-11", "03-12", "01-13", "02-14")
    )
    february_file_trips = [
        make_trip(updated_date, source_file=FEBRUARY),
        make_trip(february_date, source_file=FEBRUARY),
    ]
    report = corrections.RevenueReport(
        lake, make_df(spark, [make_zone(1, "North")], ZONE)
    )
    report.build(
        make_trips_df(
            spark,
            [
                make_trip(unchanged_date),
                make_trip(updated_date),
                make_trip(deleted_date),
                *february_file_trips,
            ],
        )
    )
    february_path = lake.table("borough_revenue", ["month"]).partition_path(
        "2024-02-01"
    )
    february_files = list_data_files(february_path)

    reissue_df = make_reissue_df(
        spark,
        "2024-09-01",
        [
            make_trip(unchanged_date),
            make_trip(updated_date, total_amount=1.0),
            make_trip(inserted_date),
        ],
    )
    merged_rows = sorted(rows(report.apply(reissue_df)))
    assert merged_rows == [
        (parse_date(unchanged_date), "North", 1, 15.0, "unchanged"),
        (parse_date(updated_date), "North", 2, 16.0, "updated"),
        (parse_date(inserted_date), "North", 1, 15.0, "inserted"),
        (parse_date(february_date), "North", 1, 15.0, "unchanged"),
    ]
    assert february_files and list_data_files(february_path) == february_files
    assert sorted(rows(report.apply(reissue_df))) == [
        (*row[:4], "unchanged") for row in merged_rows
    ]
