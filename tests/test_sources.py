from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cabstand.errors import SourceError
from cabstand.operators import csv_records
from cabstand.schemas import TRIP_WITH_POSITION, TRIP
from cabstand.session import using_settings
from cabstand.sources import csv, queries
from cabstand.sources.positions import with_row_ordinal
from cabstand.storage import filesystem
from tests.builders import (
    CSV_HEADER,
    make_csv_record,
    parse_date,
    rows,
    parse_timestamp,
    write_error_page,
    write_text,
)

TINY_SPLITS = {"spark.sql.files.maxPartitionBytes": "2000"}


def test_line_numbers_are_preserved_across_splits(spark, downloads):
    lines = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 1500)]
    names = ["plain [1]+ü.csv", "packed.csv.gz"]
    paths = [write_text(downloads / name, lines) for name in names]
    with using_settings(spark, TINY_SPLITS), csv.open_lines(spark, paths) as lines_df:
        assert sorted(rows(lines_df)) == sorted(
            (name, line_no, line)
            for name in names
            for line_no, line in enumerate(lines, start=1)
        )
        staged_files = lines_df.inputFiles()
    assert staged_files and not any(
        filesystem.exists(spark, path) for path in staged_files
    )
    assert all(Path(path).exists() for path in paths)


def test_row_ordinals_are_contiguous_across_splits_and_files(spark, downloads):
    write_text(downloads / "a.csv", ["n", *map(str, range(2000))])
    write_text(downloads / "b.csv.gz", ["n", *map(str, range(2000, 2500))])
    with using_settings(spark, TINY_SPLITS):
        numbered_df = with_row_ordinal(csv.read_csv(spark, str(downloads)))
    assert sorted(rows(numbered_df)) == [(n, n) for n in range(2500)]


def test_validate_files_classifies_each_failure_type(spark, downloads):
    # These corrupt files are synthetic.
    records = [CSV_HEADER, *[make_csv_record(pulocationid=str(n)) for n in range(3000)]]
    gzip_bytes = Path(write_text(downloads / "whole.csv.gz", records)).read_bytes()
    (downloads / "cut.csv.gz").write_bytes(gzip_bytes[: len(gzip_bytes) // 2])
    (downloads / "empty.csv").touch()
    (downloads / "windows.csv").write_bytes("\r\n".join(records).encode("utf-8-sig"))
    write_error_page(downloads / "page.csv.gz")
    write_error_page(downloads / "page.csv")
    write_text(downloads / "notes.txt", records)
    write_text(downloads / "short.csv", [*records, "1,2"])

    with csv.open_lines(spark, csv.list_files(spark, str(downloads))) as lines_df:
        assert dict(
            rows(csv_records.validate_files(lines_df), "file_name", "verdict")
        ) == {
            "whole.csv.gz": "ok",
            "windows.csv": "ok",
            "cut.csv.gz": "bad_archive",
            "page.csv.gz": "bad_archive",
            "empty.csv": "bad_header",
            "page.csv": "bad_header",
            "notes.txt": "bad_name",
            "short.csv": "bad_record",
        }


def test_empty_download_directory_raises_source_error(spark, downloads):
    with pytest.raises(SourceError), csv.open_lines(
        spark, csv.list_files(spark, str(downloads))
    ):
        pass


def test_schema_inference_uses_all_files_and_ignores_headers_and_nulls(
    spark, downloads
):
    write_text(
        downloads / "a.csv.gz",
        ["N,X,At,Day,Ok,Fl.ag,Gap", "1,2,2024-03-10 02:30:00,,,NA,"],
    )
    write_text(
        downloads / "b.csv",
        ["n,x,at,day,ok,fl.ag,gap", "NA,2.5,N/A,2024-01-02,TRUE,7a,NA"],
    )
    df = csv.read_csv(spark, str(downloads), keep_text_markers=True)
    assert df.schema.simpleString() == (
        "struct<n:bigint,x:double,at:timestamp_ntz,day:date,ok:boolean,fl.ag:string,gap:double>"
    )
    assert set(rows(df)) == {
        (1, 2.0, parse_timestamp("2024-03-10 02:30"), None, None, "NA", None),
        (None, 2.5, None, parse_date("2024-01-02"), True, "7a", None),
    }


def test_read_with_schema_parses_null_markers_and_float_formatted_integers(
    spark, downloads
):
    overrides = {
        "passenger_count": "2.0",
        "ratecodeid": "NA",
        "store_and_fwd_flag": "N/A",
        "extra": "",
    }
    write_text(
        downloads / "a.csv.gz", [CSV_HEADER.lower(), make_csv_record(**overrides)]
    )
    write_text(downloads / "b.csv", [CSV_HEADER, "", make_csv_record()])
    trips_df = csv.read_csv(spark, str(downloads), TRIP)
    assert trips_df.schema == TRIP
    assert set(rows(trips_df, *overrides)) == {(2, None, None, None), (1, 1, "N", 0.0)}


def test_multi_line_option_reads_quoted_newlines(spark, downloads):
    path = write_text(downloads / "a.csv", ["n,note", '1,"two', 'lines, ""quoted"""'])
    assert rows(csv.read_csv(spark, path, multi_line=True)) == [
        (1, 'two\nlines, "quoted"')
    ]


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        (
            [CSV_HEADER.replace("extra,mta_tax", "mta_tax,extra"), make_csv_record()],
            "FAILED_READ_FILE",
        ),
        ([CSV_HEADER, "1,2"], "FAILED_READ_FILE"),
        (
            [CSV_HEADER, make_csv_record(tpep_pickup_datetime="soon")],
            "is no timestamp_ntz: soon",
        ),
        ([CSV_HEADER, make_csv_record(vendorid="2.5")], "vendorid is no int: 2.5"),
    ],
)
def test_read_with_schema_fails_on_malformed_input(spark, downloads, lines, message):
    with pytest.raises((Py4JJavaError, PySparkException), match=message):
        csv.read_csv(spark, write_text(downloads / "a.csv", lines), TRIP).collect()


def test_job_count_does_not_grow_with_corrupt_archive_count(spark, downloads):
    def count_jobs(num_corrupt):
        for i in range(8):
            path = downloads / f"{i}.csv.gz"
            (
                write_error_page(path)
                if i < num_corrupt
                else write_text(path, [CSV_HEADER])
            )
        spark.sparkContext.setJobGroup(job_group := f"{num_corrupt} bad archives", "")
        with csv.open_lines(spark, csv.list_files(spark, str(downloads))) as lines_df:
            spark.sparkContext.setJobGroup("other", "")
            assert lines_df.filter("raw_line IS NULL").count() == num_corrupt
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(num_corrupt=5) == count_jobs(num_corrupt=1)
