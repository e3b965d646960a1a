"""Schema definitions for trips, zones and related tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The source trip columns, in file order. Timestamps are local times without a time zone.
TRIP = _build_schema(
    vendorid=IntegerType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=LongType(),
    trip_distance=DoubleType(),
    ratecodeid=LongType(),
    store_and_fwd_flag=StringType(),
    pulocationid=IntegerType(),
    dolocationid=IntegerType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
)


def _build_trip_schema(**columns: DataType) -> StructType:
    return StructType([*_build_schema(**columns), *TRIP])


TRIP_WITH_SOURCE = _build_trip_schema(source_file=StringType())
TRIP_WITH_POSITION = _build_trip_schema(source_file=StringType(), file_row=LongType())
VERSIONED_TRIP = _build_trip_schema(
    source_file=StringType(), issued_at=TimestampNTZType()
)

ZONE = _build_schema(
    locationid=LongType(),
    borough=StringType(),
    zone_name=StringType(),
    service_zone=StringType(),
)
TEXT_LINE = _build_schema(line_no=LongType(), raw_line=StringType())
FILE_LINE = _build_schema(
    file_name=StringType(), line_no=LongType(), raw_line=StringType()
)
FILE_VALIDATION_RESULT = _build_schema(
    file_name=StringType(),
    record_count=LongType(),
    bad_records=LongType(),
    first_bad_line=LongType(),
    verdict=StringType(),
)
LOAD_RUN = _build_schema(
    attempt_id=LongType(),
    logical_time=TimestampNTZType(),
    started_at=TimestampNTZType(),
    ended_at=TimestampNTZType(),
    outcome=StringType(),
    error_text=StringType(),
)
LOAD_ATTEMPT = _build_schema(
    run_no=IntegerType(),
    table_name=StringType(),
    outcome=StringType(),
    rows_stored=LongType(),
    reason=StringType(),
)

# The ``ZONE`` columns as they are named in the source file.
PUBLISHED_ZONE_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone")

TRIP_COLUMNS = tuple(TRIP.names)
PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
TRIP_TIMES = (PICKUP_TIME, DROPOFF_TIME)

# The ordered pair of pickup and drop-off location.
ROUTE = ("pulocationid", "dolocationid")

# Trips have no id, so the source file and row number serve as a composite key.
POSITION = ("source_file", "file_row")

# The itemized charges that should sum to ``total_amount``.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
