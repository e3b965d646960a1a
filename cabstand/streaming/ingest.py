"""Streaming ingestion of trips into the lake."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cabstand.functions.months import source_month
from cabstand.operators import csv_records
from cabstand.operators.frames import create_local_df, create_empty_df
from cabstand.operators.joins import join_null_safe
from cabstand.schemas import (
    FILE_VALIDATION_RESULT,
    TRIP_WITH_SOURCE,
    TRIP,
    TRIP_COLUMNS,
)
from cabstand.sources import csv
from cabstand.sources.parquet import READ_ERRORS, TripFolder
from cabstand.storage import filesystem
from cabstand.storage.lake import Lake, Table
from cabstand.storage.scratch import checkpoint
from cabstand.streaming import runner
from cabstand.streaming.runner import BATCH_ID, RunningStream

log = logging.getLogger(__name__)

_FILES_PER_BATCH = 10_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def load_new_months(
    source: TripFolder, lake: Lake, run_no: int, trigger_interval: str | None = None
) -> RunningStream:
    """Incrementally load new monthly files into ``loaded_trips``.

    Each file is conformed to the declared schema and tagged with ``run_no``. Unreadable files are
    skipped and recorded in ``refused_trip_files`` without blocking other files. Files must arrive
    atomically and are tracked by path, so deliver a corrected file under a new name.
    """
    table = lake.table("loaded_trips", ["source_month", BATCH_ID])
    rejected_table = lake.table("refused_trip_files", [BATCH_ID])

    def with_load_metadata(trips_df: DataFrame) -> DataFrame:
        month_col = source_month("source_file").alias("source_month")
        run_col = F.lit(run_no)
        return trips_df.select(
            "source_file", month_col, run_col.alias("run_no"), *TRIP_COLUMNS
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = source.by_file(row.path for row in batch_df.collect())
        try:
            runner.append_batch(
                table, with_load_metadata(source.read_parts(files)), batch_id
            )
        except READ_ERRORS:
            errors = source.faults(files)
            if not errors:
                raise
            valid_files = {
                name: parts for name, parts in files.items() if name not in errors
            }
            runner.append_batch(
                table, with_load_metadata(source.read_parts(valid_files)), batch_id
            )
            rejected_df = create_local_df(
                lake.spark, [*errors.items()], "source_file string, reason string"
            )
            _record_rejected_files(rejected_table, rejected_df, batch_id)

    schema = with_load_metadata(create_empty_df(lake.spark, TRIP_WITH_SOURCE)).schema
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
    paths_df = _stream_file_paths(lake.spark, source.folder, **options)
    return runner.start_foreach_batch(
        paths_df, write_batch, table, schema, trigger_interval
    )


def _stream_file_paths(
    spark: SparkSession, input_dir: str, **options: object
) -> DataFrame:
    """Stream file paths only, because reading a corrupt file would permanently fail the query."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.load(filesystem.literal(input_dir), **options).select("path")


def _record_rejected_files(table: Table, rejected_df: DataFrame, batch_id: int) -> None:
    runner.append_batch(table, rejected_df, batch_id)
    table.register(rejected_df.schema[:].add(BATCH_ID, "long"))
    log.warning(
        "refused files in batch %d; see %s", batch_id, table.lake.qualified(table.name)
    )


class CsvConversion:
    """Loads each incoming CSV trip file into the ``csv_trips`` table exactly once.

    Rejected files are recorded in ``csv_refusals`` and do not stop the stream.
    """

    _SCHEMA = StructType([StructField("file_name", StringType()), *TRIP])

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._trips = lake.table("csv_trips", [BATCH_ID])
        self._refusals = lake.table("csv_refusals", [BATCH_ID])

    def start_on_folder(
        self, input_dir: str, trigger_interval: str | None = None
    ) -> RunningStream:
        """Watch a directory for plain or gzipped files, which must be moved in fully written."""
        paths_df = _stream_file_paths(
            self._spark, input_dir, maxFilesPerTrigger=_FILES_PER_BATCH
        )
        return runner.start_foreach_batch(
            paths_df, self._store_files, self._trips, self._SCHEMA, trigger_interval
        )

    def start_on_lines(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> RunningStream:
        """Consume a stream of numbered lines. A file must not span multiple micro-batches."""
        return runner.start_foreach_batch(
            lines_df, self._store_lines, self._trips, self._SCHEMA, trigger_interval
        )

    def refusals(self) -> DataFrame:
        """Return the files rejected so far and their rejection reasons."""
        return self._refusals.read(FILE_VALIDATION_RESULT)

    def _store_files(self, paths_df: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in paths_df.collect()]
        if paths:
            with csv.open_lines(self._spark, paths) as lines_df:
                self._store_lines(lines_df, batch_id)

    def _store_lines(self, lines_df: DataFrame, batch_id: int) -> None:
        validation_df = checkpoint(csv_records.validate_files(lines_df))
        trips_df = csv_records.parse_accepted_trips(
            lines_df, validation_df, keep_text_markers=True
        )
        runner.append_batch(self._trips, trips_df.select(*self._SCHEMA.names), batch_id)
        rejected_df = csv_records.get_rejected_files(validation_df)
        if not rejected_df.isEmpty():
            _record_rejected_files(self._refusals, rejected_df, batch_id)


def store_distinct_trips(
    trips_df: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> RunningStream:
    """Append trips to ``unique_trips``, deduplicating against its full history.

    The table doubles as the deduplication state; a state store would hold a second copy of every
    trip. Duplicates share a pickup date, so each batch is compared only with rows for its dates.
    """
    table = runner.get_state_table(lake, "unique_trips")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df.distinct())
        existing_df = runner.read_prior_state(table, batch_df, batch_id)
        new_trips_df = join_null_safe(batch_df, existing_df, TRIP_COLUMNS, "left_anti")
        runner.append_state(table, new_trips_df, batch_id)

    stream_df = runner.with_pickup_dates(trips_df.select(*TRIP_COLUMNS))
    return runner.start_foreach_batch(
        stream_df, write_batch, table, stream_df.schema, trigger_interval
    )
