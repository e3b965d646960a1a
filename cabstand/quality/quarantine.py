"""Split rows into valid and quarantined outputs, recording the reason for each rejection."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.errors import RowCountMismatch
from cabstand.functions.basics import all_not_null, is_finite
from cabstand.operators import csv_records
from cabstand.operators.zones import with_zone_labels
from cabstand.schemas import DROPOFF_TIME, PICKUP_TIME, TRIP_COLUMNS
from cabstand.session import using_settings
from cabstand.storage.lake import Lake

# Spark sorts each task's rows by output partition unless it can open more writers than partitions.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class QuarantineResult(NamedTuple):
    """The two stored outputs of a quarantine job. Every input row is in exactly one."""

    valid: DataFrame
    quarantined: DataFrame


def with_rule_violations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated names of failed rules, or an empty string if none."""
    enriched_trips = with_zone_labels(
        trips,
        zones.withColumn("is_known", F.lit(True)),
        "is_known",
        pickup_known="pulocationid",
        dropoff_known="dolocationid",
    )
    total = F.col("total_amount")
    rules = {
        "missing_time": ~all_not_null(PICKUP_TIME, DROPOFF_TIME),
        "negative_duration": F.col(DROPOFF_TIME) < F.col(PICKUP_TIME),
        "unknown_pickup": F.col("pickup_known").isNull(),
        "unknown_dropoff": F.col("dropoff_known").isNull(),
        "bad_total": total.isNull() | ~is_finite(total) | (total <= 0),
    }
    reasons = F.concat_ws(
        ",", *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return enriched_trips.select(*trips.columns, reasons.alias("reasons"))


def quarantine_invalid_trips(
    trips: DataFrame, zones: DataFrame, lake: Lake
) -> QuarantineResult:
    """Validate trips and overwrite the ``trips_valid`` and ``trips_quarantined`` tables."""
    checked_trips = with_rule_violations(trips, zones)
    outputs = _write_valid_and_quarantined(
        checked_trips,
        F.col("reasons") == "",
        trips.columns,
        checked_trips.columns,
        lake,
        "trips",
    )
    return _reconcile_row_counts(outputs, trips.count())


def quarantine_csv_records(lines: DataFrame, lake: Lake) -> QuarantineResult:
    """Overwrite ``csv_records_valid`` (typed trips) and ``csv_records_quarantined``.

    Unlike a load, this keeps the valid records of a malformed file. A quarantined record's reason
    is the first check it fails: its file's ``header``, then ``field_count``, then ``field_value``.
    """
    records = csv_records.extract_records(lines, csv_records.get_file_headers(lines))
    reason = F.col("reason")
    raw_line = F.col("raw_line")
    first_reason = (
        F.when(~F.col("header_ok"), "header")
        .when(csv_records.is_valid_record(), None)
        .when(F.size(csv_records.split_fields()) != len(TRIP_COLUMNS), "field_count")
        .otherwise("field_value")
    )
    checked_records = records.withColumn("reason", first_reason).select(
        "file_name",
        "line_no",
        reason,
        F.when(reason == "field_value", csv_records.first_invalid_column()).alias(
            "column_name"
        ),
        F.when(reason.isNotNull(), raw_line).alias("raw_line"),
        F.when(reason.isNull(), raw_line).alias("sound_line"),
    )
    parsed_records = csv_records.with_trip_columns(checked_records, "sound_line").drop(
        "sound_line"
    )
    valid_columns = ["file_name", "line_no", *TRIP_COLUMNS]
    quarantine_columns = ["file_name", "line_no", "reason", "column_name", "raw_line"]
    outputs = _write_valid_and_quarantined(
        parsed_records,
        reason.isNull(),
        valid_columns,
        quarantine_columns,
        lake,
        "csv_records",
    )
    return _reconcile_row_counts(outputs, records.count())


def _write_valid_and_quarantined(
    df: DataFrame,
    is_valid: Column,
    valid_columns: Sequence[str],
    quarantine_columns: Sequence[str],
    lake: Lake,
    table_name: str,
) -> QuarantineResult:
    """Write both outputs in one pass, as two partitions, and register a table over each."""
    table = lake.table(table_name, ["outcome"], area="checked")
    labelled_df = df.withColumn(
        "outcome", F.when(is_valid, "valid").otherwise("quarantined")
    )
    with using_settings(lake.spark, _CONCURRENT_WRITER_SETTINGS):
        table.replace(labelled_df)

    def register(outcome: str, columns: Sequence[str]) -> DataFrame:
        schema = df.select(*columns).schema
        return lake.register(
            f"{table_name}_{outcome}", table.partition_path(outcome), schema
        )

    return QuarantineResult(
        register("valid", valid_columns), register("quarantined", quarantine_columns)
    )


def _reconcile_row_counts(
    outputs: QuarantineResult, rows_read: int
) -> QuarantineResult:
    rows_written = outputs.valid.select().union(outputs.quarantined.select()).count()
    if rows_written != rows_read:
        raise RowCountMismatch(
            f"read {rows_read} rows, but both outputs hold {rows_written}"
        )
    return outputs
