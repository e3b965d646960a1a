"""Preview the first rows of each file before loading it.

Spark optimizes a filter on ``row_number`` into a per-task top-N, so at most N rows per file and
task are shuffled, regardless of file size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.csv_text import nullify_markers
from cabstand.operators import csv_records
from cabstand.operators.joins import materialize_lookup
from cabstand.schemas import POSITION, TRIP_COLUMNS

PREVIEW_ROWS = 100


def get_first_row_positions(
    trips: DataFrame, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the positions of each file's first ``num_rows`` rows, with a 1-based ``rank``."""
    rank = F.row_number().over(Window.partitionBy("source_file").orderBy("file_row"))
    return trips.select(*POSITION, rank.alias("rank")).filter(F.col("rank") <= num_rows)


def preview_parquet_files(trips: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return each file's first ``num_rows`` rows, with a 0-based ``row_no`` in file order.

    Rows are selected using only their position columns. The remaining columns are then read with
    an upper bound on ``file_row``, which lets the scan skip most of each file.
    """
    positions = materialize_lookup(get_first_row_positions(trips, num_rows))
    max_file_row = positions.agg(F.max("file_row")).scalar()
    return (
        trips.filter(F.col("file_row") <= max_file_row)
        .join(positions, list(POSITION))
        .select(
            "source_file",
            (F.col("rank") - 1).cast("long").alias("row_no"),
            *TRIP_COLUMNS,
        )
    )


def preview_csv_files(lines: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return each file's first records as unvalidated strings, so malformed data stays visible."""
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    rank, fields = F.col("rank"), F.col("fields")
    string_columns = [
        nullify_markers(F.get(fields, i)).alias(name)
        for i, name in enumerate(TRIP_COLUMNS)
    ]
    return (
        lines.filter(csv_records.is_non_empty_line())
        .withColumn("rank", F.row_number().over(file_window))
        .filter((rank > 1) & (rank <= num_rows + 1))
        .withColumn("fields", csv_records.split_fields())
        .select(
            "file_name",
            (rank - 2).cast("long").alias("record_no"),
            F.size(fields).alias("field_count"),
            *string_columns,
        )
    )
