"""Test the stored outputs of the data quality jobs, beyond what their SQL definitions cover."""

from cabstand.quality import duplicates, quarantine
from cabstand.schemas import FILE_LINE, TRIP_COLUMNS, ZONE
from cabstand.sources.dataset import Dataset
from tests.builders import (
    CSV_HEADER,
    row_multiset,
    make_csv_record,
    make_file_lines,
    make_df,
    rows,
    make_trip,
    make_trips_df,
    make_zone,
)
from tests.metering import collect_job_metrics


def test_valid_records_are_stored_as_trips_and_rerun_overwrites_both_outputs(
    spark, lake
):
    def run_quarantine(*records):
        lines_df = make_df(
            spark, make_file_lines({"a.txt": [CSV_HEADER, *records]}), FILE_LINE
        )
        return quarantine.quarantine_csv_records(lines_df, lake)

    outputs = run_quarantine(make_csv_record(extra="1.2.3"), make_csv_record())
    assert rows(outputs.valid) == [
        ("a.txt", 3, *[make_trip()[name] for name in TRIP_COLUMNS])
    ]
    assert rows(outputs.quarantined, "line_no", "column_name") == [(2, "extra")]

    outputs = run_quarantine(make_csv_record(), make_csv_record())
    assert (outputs.valid.count(), outputs.quarantined.count()) == (2, 0)


def test_quarantined_trips_preserve_all_columns(spark, lake):
    trips_df = make_trips_df(
        spark, [make_trip(), make_trip(minutes=-1, route=(1, 9), total_amount=0.0)]
    )
    zones_df = make_df(
        spark, [make_zone(1, "North"), make_zone(2, None), make_zone(2, None)], ZONE
    )
    outputs = quarantine.quarantine_invalid_trips(trips_df, zones_df, lake)
    valid_row, invalid_row = rows(trips_df)
    assert rows(outputs.valid) == [valid_row]
    assert rows(outputs.quarantined) == [
        (*invalid_row, "negative_duration,unknown_dropoff,bad_total")
    ]


def test_both_outputs_are_written_without_sorting(spark, lake, tmp_path):
    trips_df = make_trips_df(spark, [make_trip(), make_trip(total_amount=0.0)] * 50)
    zones_df = make_df(spark, [make_zone(1, "North"), make_zone(2, "South")], ZONE)
    metrics = collect_job_metrics(
        spark,
        tmp_path,
        lambda: quarantine.quarantine_invalid_trips(trips_df, zones_df, lake),
    )
    write_plans = [plan for plan in metrics.plans if "WriteFiles" in plan]
    assert write_plans and not any("Sort" in plan for plan in write_plans)
    assert (
        lake.read("trips_valid").count() == lake.read("trips_quarantined").count() == 50
    )


def test_deduplication_is_idempotent(spark, awkward_dir):
    deduped_df = duplicates.dedupe_trips(Dataset(spark, awkward_dir).trips())
    assert row_multiset(duplicates.dedupe_trips(deduped_df), "copies") == {
        1: deduped_df.count()
    }
