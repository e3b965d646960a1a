import pytest

from cabstand import cli
from tests.builders import (
    CSV_HEADER,
    make_csv_record,
    parse_date,
    monthly_file_name,
    rows,
    make_trip,
    write_error_page,
    write_parquet,
    write_text,
)


@pytest.fixture
def run(spark, tmp_path, lake, database):
    """Provide a CLI runner over sample source files that returns the ``--output`` rows, if any."""
    for subdir in ("monthly", "csv"):
        (tmp_path / subdir).mkdir()
    for month in ("2024-01", "2024-02"):
        write_parquet(
            tmp_path / "monthly" / monthly_file_name(month), [make_trip()] * 2
        )
    write_text(
        tmp_path / "csv" / "trips_2021-01.csv.gz", [CSV_HEADER, make_csv_record()]
    )
    write_text(
        tmp_path / "zones.csv", ["LocationID,Borough,Zone,service_zone", "1,North,a,b"]
    )
    placeholders = {
        "LAKE": ["--lake", lake.root, "--namespace", lake.namespace],
        "DATABASE": ["--url", database.url, "--user", database.user],
        "OUTPUT": ["--output", str(tmp_path / "output")],
    }

    def run_command(command, *extra_args, status=0):
        tokens = [token.replace("~", str(tmp_path)) for token in command.split()]
        args = [arg for token in tokens for arg in placeholders.get(token, [token])]
        assert cli.main([*args, *extra_args]) == status
        return (
            rows(spark.read.parquet(str(tmp_path / "output")))
            if "OUTPUT" in tokens
            else None
        )

    return run_command


def test_database_loads_can_be_queried(run):
    run(
        f"load-parquet ~/monthly/{monthly_file_name('2024-01')} DATABASE --table one_file"
    )
    run("load-months ~/monthly DATABASE --prefix m --first-month 2024-02")
    run("load-csv ~/csv DATABASE")
    run("load-zones ~/zones.csv DATABASE")
    tables = ("one_file", "m_2024_02", "yellow_taxi_data", "taxi_zone")
    count_query = " UNION ALL ".join(
        f"SELECT COUNT(*) AS n FROM {table}" for table in tables
    )
    assert run("query DATABASE OUTPUT", count_query) == [(2,), (2,), (1,), (1,)]


def test_scheduled_loads_can_be_synced_to_lake_and_compacted(run, tmp_path):
    write_error_page(tmp_path / "monthly" / monthly_file_name("2024-02"))
    run("run-schedule ~/monthly DATABASE", status=1)
    run("sync-to-lake DATABASE LAKE")
    report = run(
        "compact raw/yellow_tripdata --partition-by source_month --max-rows 1 LAKE OUTPUT"
    )
    assert [(row[0], *row[2:]) for row in report] == [("2024-01", 2, 2, 30.0)]


def test_failed_monthly_load_sets_exit_status(run, tmp_path, capsys):
    write_error_page(tmp_path / "monthly" / monthly_file_name("2024-03"))
    run("load-months ~/monthly DATABASE", status=1)
    assert "could not load 2024-03" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "table", "count"),
    [
        ("backfill ~/monthly --last-month 2024-01", "yellow_taxi_external_2024_01", 2),
        ("csv-to-lake ~/csv", "yellow_taxi_external_table", 1),
        ("convert-csv ~/zones.csv --table converted", "converted", 1),
        ("quarantine-csv ~/csv", "csv_records_valid", 1),
        ("resume ~/monthly", "trips_by_file", 4),
        ("history ~/monthly --csv ~/csv", "trip_history", 5),
    ],
)
def test_lake_loads_register_their_tables(run, lake, command, table, count):
    run(f"{command} LAKE")
    assert lake.read(table).count() == count


def test_streaming_commands_ingest_available_files(run, lake):
    run("load-new-months ~/monthly --run-no 1 LAKE")
    run("watch-csv ~/csv LAKE")
    assert [lake.read(name).count() for name in ("loaded_trips", "csv_trips")] == [4, 1]


def test_screen_csv_reports_file_status(run):
    assert run("screen-csv ~/csv OUTPUT") == [
        ("trips_2021-01.csv.gz", 1, 0, None, "ok")
    ]


def test_revenue_from_files_is_idempotent(run):
    run("revenue-from-files ~/monthly --zones ~/zones.csv LAKE")
    report = run("revenue-from-files ~/monthly --zones ~/zones.csv LAKE OUTPUT")
    assert report == [(parse_date("2024-01-15"), "North", 60.0)]


def test_invalid_arguments_print_error_messages(run, capsys):
    run("backfill ~/nowhere --last-month 2024-12 LAKE", status=1)
    assert "no such folder" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run("backfill ~/monthly --last-month 2024-13 LAKE")
    assert "not a month of the form YYYY-MM" in capsys.readouterr().err


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    assert (
        "pickup_boroughs: The boroughs in which trips start." in capsys.readouterr().out
    )
