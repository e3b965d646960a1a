"""Load, validate and analyse taxi trip records with Spark."""

import argparse
import inspect
import logging
import os
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand import catalogue
from cabstand.errors import CabstandError
from cabstand.functions import months
from cabstand.operators import csv_records
from cabstand.operators.csv_tables import summarise_columns
from cabstand.plans import (
    analysis,
    compaction,
    database_loads,
    datasets,
    lake_loads,
    reconciliation,
    recovery,
)
from cabstand.quality import quarantine
from cabstand.schemas import FILE_VALIDATION_RESULT, TRIP_TIMES
from cabstand.session import build_session
from cabstand.sources import csv
from cabstand.sources.dataset import Dataset
from cabstand.sources.parquet import TripFolder, read_parquet
from cabstand.storage.database import Database
from cabstand.storage.lake import DEFAULT_NAMESPACE, Lake
from cabstand.streaming import ingest

Handler = Callable[[SparkSession, Namespace], DataFrame | None]
Option = tuple[str, dict[str, object]]

_MAX_DISPLAY_ROWS = 50

_COMMANDS: dict[Handler, tuple[Option, ...]] = {}


def _option(name: str, help_text: str, **kwargs: object) -> Option:
    if kwargs.get("default") is not None:
        help_text += " (default: %(default)s)"
    return name, {"help": help_text, **kwargs}


def _month(text: str) -> str:
    try:
        return months.checked_month(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error


def _command(*options: Option) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand. Its result is displayed or written to ``--output``."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = options
        return handler

    return register


_DATABASE_OPTIONS = (
    _option(
        "--url", "JDBC address, such as jdbc:postgresql://host:5432/taxi", required=True
    ),
    _option("--user", "database user"),
    _option(
        "--password-env", "environment variable that holds the password", metavar="NAME"
    ),
    _option(
        "--connections", "connections per table", type=int, default=Database.connections
    ),
)
_LAKE_OPTIONS = (
    _option("--lake", "root folder of the lake", required=True),
    _option(
        "--namespace",
        "catalog namespace of the lake's tables",
        default=DEFAULT_NAMESPACE,
    ),
)
_CSV_SOURCE_OPTION = _option(
    "source", "a CSV trip file, plain or gzipped, or a folder of them"
)
_ANY_CSV_SOURCE_OPTION = _option(
    "source", "a CSV file with a header, plain or gzipped, or a folder"
)
_PREFIX_OPTION = _option(
    "--prefix", "start of the monthly tables' names", default=months.TABLE_PREFIX
)
_MONTHLY_SOURCE_OPTION = _option("source", "folder of monthly Parquet files")
_ZONE_FILE_OPTION = _option("--zones", "the zone lookup CSV", required=True)
_FIRST_MONTH_OPTION = _option(
    "--first-month", "first month, YYYY-MM", type=_month, default=months.FIRST_MONTH
)
_INTERVAL_OPTION = _option(
    "--every", "keep running and look for files at this interval, such as '1 hour'"
)
_OUTPUT_OPTION = _option(
    "--output", "write the whole result to this new Parquet folder"
)


@_command(
    _option("source", "a Parquet file or folder"),
    *_DATABASE_OPTIONS,
    _option("--table", "table to replace", default=database_loads.PARQUET_TRIP_TABLE),
)
def load_parquet(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a database table with the rows of a Parquet source."""
    database_loads.load_parquet(args.source, _get_database(spark, args), args.table)


@_command(
    _CSV_SOURCE_OPTION,
    *_DATABASE_OPTIONS,
    _option("--table", "table to replace", default=database_loads.CSV_TRIP_TABLE),
)
def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a database table with the records of all valid CSV trip files."""
    with _open_csv_lines(spark, args.source) as lines:
        database_loads.load_csv(lines, _get_database(spark, args), args.table)


@_command(
    _ANY_CSV_SOURCE_OPTION,
    *_DATABASE_OPTIONS,
    _option("--table", "table to replace", required=True),
    _option(
        "--times", "columns to parse as times", nargs="*", default=list(TRIP_TIMES)
    ),
    _OUTPUT_OPTION,
)
def load_any_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite a database table from arbitrary CSV files, inferring the schema."""
    with _open_csv_lines(spark, args.source) as lines:
        loaded_df = database_loads.load_any_csv(
            lines, _get_database(spark, args), args.table, args.times
        )
    return summarise_columns(loaded_df)


@_command(
    _option("source", "the zone lookup CSV"),
    *_DATABASE_OPTIONS,
    _option("--table", "table to replace", default=database_loads.ZONE_TABLE),
)
def load_zones(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the zone lookup table in the database."""
    with csv.open_lines(spark, [args.source]) as lines:
        database_loads.load_zone_lookup(lines, _get_database(spark, args), args.table)


@_command(
    _MONTHLY_SOURCE_OPTION,
    *_DATABASE_OPTIONS,
    _PREFIX_OPTION,
    _FIRST_MONTH_OPTION,
    _option("--last-month", "last month, YYYY-MM", type=_month),
)
def load_months(spark: SparkSession, args: Namespace) -> None:
    """Load each monthly file into a separate database table."""
    source = TripFolder(spark, args.source)
    database = _get_database(spark, args)
    database_loads.load_months(
        source, database, args.first_month, args.last_month, args.prefix
    )


@_command(_MONTHLY_SOURCE_OPTION, *_DATABASE_OPTIONS, _PREFIX_OPTION)
def run_schedule(spark: SparkSession, args: Namespace) -> None:
    """Load new monthly files, retry failed ones and record each attempt."""
    source = TripFolder(spark, args.source)
    database = _get_database(spark, args)
    attempts = database_loads.run_schedule(source, database, args.prefix).collect()
    failed_tables = [
        attempt.table_name for attempt in attempts if attempt.outcome == "failed"
    ]
    if failed_tables:
        raise CabstandError(
            f"could not load {', '.join(failed_tables)}; see {args.prefix}_attempts"
        )


@_command(*_DATABASE_OPTIONS, _PREFIX_OPTION, *_LAKE_OPTIONS, _OUTPUT_OPTION)
def sync_to_lake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the monthly database tables that are missing or out of sync in the lake."""
    return reconciliation.sync_to_lake(
        _get_database(spark, args), _get_lake(spark, args), args.prefix
    )


@_command(
    _option("sql", "the query, in the database's dialect"),
    *_DATABASE_OPTIONS,
    _option("--split-by", "integer or timestamp column by which to fetch in parallel"),
    _OUTPUT_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Push a SQL query down to the database and fetch its result."""
    return _get_database(spark, args).query(args.sql, args.split_by)


@_command(_CSV_SOURCE_OPTION, _OUTPUT_OPTION)
def screen_csv(spark: SparkSession, args: Namespace) -> None:
    """Validate each CSV trip file and report the reason for any rejection."""
    with _open_csv_lines(spark, args.source) as lines:
        _write_or_show(
            csv_records.validate_files(lines)
            .select(*FILE_VALIDATION_RESULT.names)
            .orderBy("file_name"),
            args,
        )


@_command(_CSV_SOURCE_OPTION, *_LAKE_OPTIONS)
def csv_to_lake(spark: SparkSession, args: Namespace) -> None:
    """Publish the valid CSV trip files as an external Parquet table."""
    with _open_csv_lines(spark, args.source) as lines:
        lake_loads.publish_csv_trips(lines, _get_lake(spark, args))


@_command(
    _ANY_CSV_SOURCE_OPTION,
    *_LAKE_OPTIONS,
    _option("--table", "table to replace", required=True),
    _option(
        "--schema", "column types such as 'id int, name string'; inferred if left out"
    ),
    _option("--multi-line", "allow line breaks inside quotes", action="store_true"),
)
def convert_csv(spark: SparkSession, args: Namespace) -> None:
    """Publish arbitrary CSV files as a single Parquet table."""
    schema = StructType.fromDDL(args.schema) if args.schema else None
    lake_loads.convert_csv(
        args.source, _get_lake(spark, args), args.table, schema, args.multi_line
    )


@_command(_CSV_SOURCE_OPTION, *_LAKE_OPTIONS, _OUTPUT_OPTION)
def quarantine_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the valid records from malformed CSV files and quarantine the rest."""
    with _open_csv_lines(spark, args.source) as lines:
        return quarantine.quarantine_csv_records(
            lines, _get_lake(spark, args)
        ).quarantined


@_command(
    _option("source", "folder into which CSV trip files are moved"),
    *_LAKE_OPTIONS,
    _INTERVAL_OPTION,
)
def watch_csv(spark: SparkSession, args: Namespace) -> None:
    """Incrementally convert CSV trip files that have not been processed yet."""
    ingest.CsvConversion(_get_lake(spark, args)).start_on_folder(
        args.source, args.every
    ).result()


@_command(
    _MONTHLY_SOURCE_OPTION,
    *_LAKE_OPTIONS,
    _FIRST_MONTH_OPTION,
    _option("--last-month", "last month, YYYY-MM", type=_month, required=True),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a range of months, publishing each file as a separate external table."""
    source = TripFolder(spark, args.source)
    lake = _get_lake(spark, args)
    lake_loads.backfill_months(source, lake, args.first_month, args.last_month)


@_command(
    _MONTHLY_SOURCE_OPTION,
    *_LAKE_OPTIONS,
    _option(
        "--run-no",
        "number with which to stamp this run's rows",
        type=int,
        required=True,
    ),
    _INTERVAL_OPTION,
)
def load_new_months(spark: SparkSession, args: Namespace) -> None:
    """Incrementally ingest monthly files that have not been loaded yet."""
    source = TripFolder(spark, args.source)
    lake = _get_lake(spark, args)
    ingest.load_new_months(source, lake, args.run_no, args.every).result()


@_command(_MONTHLY_SOURCE_OPTION, *_LAKE_OPTIONS, _OUTPUT_OPTION)
def resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the monthly files that are missing or incomplete in the lake."""
    return recovery.resume_load(TripFolder(spark, args.source), _get_lake(spark, args))


@_command(
    _MONTHLY_SOURCE_OPTION,
    _option("--runs", "Parquet table of load attempts", required=True),
    *_LAKE_OPTIONS,
    _FIRST_MONTH_OPTION,
    _OUTPUT_OPTION,
)
def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the months whose scheduled load never ran or did not finish."""
    source = TripFolder(spark, args.source)
    runs = read_parquet(spark, args.runs)
    return recovery.backfill_months(
        source, runs, _get_lake(spark, args), args.first_month
    )


@_command(
    _MONTHLY_SOURCE_OPTION,
    _option("--csv", "folder of CSV trip files", required=True),
    *_LAKE_OPTIONS,
)
def history(spark: SparkSession, args: Namespace) -> None:
    """Combine CSV files and Parquet files of any schema version into one table."""
    source = TripFolder(spark, args.source)
    with _open_csv_lines(spark, args.csv) as lines:
        lake_loads.store_history(
            lines, [source.read(source.names())], _get_lake(spark, args)
        )


@_command(
    _option(
        "table", "folder of a trip table inside the lake, such as raw/yellow_tripdata"
    ),
    _option("--partition-by", "the table's partition column", required=True),
    *_LAKE_OPTIONS,
    _option("--max-rows", "rows per file", type=int, default=compaction.MAX_FILE_ROWS),
    _OUTPUT_OPTION,
)
def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the small files of a lake table without changing its rows."""
    area, _, table_name = args.table.rpartition("/")
    table = _get_lake(spark, args).table(table_name, [args.partition_by], area)
    data_schema = read_parquet(spark, table.path).drop(args.partition_by).schema
    return compaction.compact(
        table, data_schema.add(args.partition_by, "string"), args.max_rows
    )


@_command(
    *_DATABASE_OPTIONS,
    _option("--trips", "trip table", default=database_loads.PARQUET_TRIP_TABLE),
    _option("--zones", "zone table", default=database_loads.ZONE_TABLE),
    *_LAKE_OPTIONS,
    _OUTPUT_OPTION,
)
def analyse_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the joined snapshot and the five standard reports from database tables."""
    database = _get_database(spark, args)
    lake = _get_lake(spark, args)
    return analysis.analyse_database(database, args.trips, args.zones, lake)


@_command(
    _option("--trips", "trip table: a catalog name or a Parquet path", required=True),
    _option("--zones", "zone table: a catalog name or a Parquet path", required=True),
    *_LAKE_OPTIONS,
    _OUTPUT_OPTION,
)
def analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the joined snapshot and the five standard reports."""
    lake = _get_lake(spark, args)
    trip_table = _resolve_catalog_table(args.trips, "trips", lake)
    zone_table = _resolve_catalog_table(args.zones, "zones", lake)
    return analysis.run_analysis(trip_table, zone_table, lake)


@_command(_MONTHLY_SOURCE_OPTION, _ZONE_FILE_OPTION, *_LAKE_OPTIONS, _OUTPUT_OPTION)
def revenue_from_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build and write the daily borough revenue report from downloaded files."""
    source = TripFolder(spark, args.source)
    lake = _get_lake(spark, args)
    with csv.open_lines(spark, [args.zones]) as zone_lines:
        return analysis.revenue_from_files(source, zone_lines, lake)


@_command(
    _MONTHLY_SOURCE_OPTION,
    _ZONE_FILE_OPTION,
    _option("--csv", "folder of CSV trip files"),
    _option("--data", "dataset folder to create", required=True),
)
def build_dataset(spark: SparkSession, args: Namespace) -> None:
    """Create a dataset folder for the built-in queries from downloaded files."""
    datasets.build_dataset(Dataset(spark, args.data), args.source, args.zones, args.csv)


@_command(
    _option(
        "name", "see the list command", choices=catalogue.all_queries(), metavar="name"
    ),
    _option("--data", "dataset folder", required=True),
    _option("--lake", "root folder of the lake, for a query that stores tables"),
    _option("--url", "JDBC address, for a query that uses a database"),
    _OUTPUT_OPTION,
)
def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a dataset folder."""
    query_fn = catalogue.all_queries()[args.name]
    kwargs = {
        name: value
        for name, value in [("lake_dir", args.lake), ("url", args.url)]
        if value
    }
    unsupported_args = kwargs.keys() - inspect.signature(query_fn).parameters.keys()
    if unsupported_args:
        raise CabstandError(
            f"{args.name} has no use for a {' or '.join(sorted(unsupported_args))}"
        )
    return query_fn(spark, args.data, **kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.handler is None:
        for name, query_fn in catalogue.all_queries().items():
            print(f"{name}: {catalogue.summary(query_fn)}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    # Disable Spark's progress bar so it does not interleave with job log messages.
    spark = build_session(args.master, {"spark.ui.showConsoleProgress": "false"})
    try:
        result_df = args.handler(spark, args)
        if result_df is not None:
            _write_or_show(result_df, args)
    except (CabstandError, AnalysisException) as error:
        print(f"cabstand: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabstand", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(metavar="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        handler=None
    )
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = catalogue.summary(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _get_database(spark: SparkSession, args: Namespace) -> Database:
    if args.password_env and args.password_env not in os.environ:
        raise CabstandError(f"the environment variable {args.password_env} is not set")
    password = os.environ[args.password_env] if args.password_env else None
    return Database(spark, args.url, args.user, password, args.connections)


def _get_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.namespace)


def _open_csv_lines(
    spark: SparkSession, path: str
) -> AbstractContextManager[DataFrame]:
    return csv.open_lines(spark, csv.list_files(spark, path))


def _resolve_catalog_table(table_or_path: str, name: str, lake: Lake) -> str:
    """Return a catalog table name. A Parquet path is first registered in the lake as ``name``."""
    if "/" not in table_or_path and not table_or_path.endswith(".parquet"):
        return table_or_path
    lake.register(name, table_or_path, read_parquet(lake.spark, table_or_path).schema)
    return lake.qualified(name)
