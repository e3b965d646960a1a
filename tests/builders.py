"""Builders for small synthetic test trips, files and datasets."""

import datetime
import gzip
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cabstand import schemas

_DRIFTED_TYPES = {
    "vendorid": LongType(),
    "pulocationid": LongType(),
    "dolocationid": LongType(),
    "passenger_count": DoubleType(),
    "ratecodeid": DoubleType(),
}
LEGACY_TRIP = StructType(
    [
        StructField(f.name, _DRIFTED_TYPES.get(f.name, f.dataType))
        for f in schemas.TRIP_WITH_SOURCE
    ]
)
_TABLE_SCHEMAS = {
    "trips": schemas.TRIP_WITH_POSITION,
    "trip_reissues": schemas.VERSIONED_TRIP,
    "legacy_trips": LEGACY_TRIP,
    "trip_csv_lines": schemas.FILE_LINE,
    "taxi_zone": schemas.ZONE,
    "zone_csv_lines": schemas.TEXT_LINE,
    "load_runs": schemas.LOAD_RUN,
}

CSV_HEADER = ",".join(schemas.TRIP_COLUMNS).replace("vendorid", "VendorID")


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def monthly_file_name(month: str) -> str:
    return f"yellow_tripdata_{month}.parquet"


def make_trip(
    pickup: str | datetime.datetime = "2024-01-15 12:00:00",
    minutes: float = 10,
    route: tuple[int | None, int | None] = (1, 2),
    **overrides: object,
) -> dict:
    """Build a default trip record (total 15.00, tip 2.00) and apply any overrides."""
    start = parse_timestamp(pickup) if isinstance(pickup, str) else pickup
    return {
        "source_file": monthly_file_name("2024-01"),
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + datetime.timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": route[0],
        "dolocationid": route[1],
        "payment_type": 1,
        **dict.fromkeys(schemas.CHARGES, 0.0),
        "fare_amount": 13.0,
        "tip_amount": 2.0,
        "total_amount": 15.0,
        **overrides,
    }


def make_zone(
    locationid: int | None, borough: str | None, name: str | None = "Somewhere"
) -> dict:
    return {
        "locationid": locationid,
        "borough": borough,
        "zone_name": name,
        "service_zone": "Core",
    }


def with_file_rows(trips: Iterable[dict]) -> list[dict]:
    """Default each trip's ``file_row`` to its position in the input."""
    return [{"file_row": position, **row} for position, row in enumerate(trips)]


def make_arrow_table(rows: Sequence[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_trips_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return make_df(spark, with_file_rows(trips), schemas.TRIP_WITH_POSITION)


def make_csv_record(**overrides: str) -> str:
    """Build a CSV line for the default trip, writing any overrides verbatim."""
    values = {**make_trip(), **overrides}
    return ",".join(str(values[name]) for name in schemas.TRIP_COLUMNS)


def make_file_lines(files: Mapping[str, Sequence[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "raw_line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def write_parquet(
    path: Path, rows: Sequence[Mapping], schema: StructType = schemas.TRIP
) -> str:
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_text(path: Path, lines: Sequence[str]) -> str:
    """Write lines to a file, gzip-compressed if the path ends in ``.gz``."""
    contents = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(contents) if path.suffix == ".gz" else contents)
    return str(path)


def write_error_page(path: Path) -> str:
    """Simulate a failed download by writing an HTML 404 page in place of a data file."""
    path.write_text("<html><body>404 Not Found</body></html>\n")
    return str(path)


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write a dataset directory; tables missing from ``tables`` are written empty."""
    for name, schema in _TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row; single-column rows are unwrapped to scalars."""
    return Counter(row[0] if len(row) == 1 else row for row in rows(df, *columns))


def list_data_files(data_dir: str) -> set[Path]:
    return {path for path in Path(data_dir).rglob("*.parquet") if path.is_file()}


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows scanned after partition pruning and file/page skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
