"""Recover from failed or interrupted loads, reading only the affected files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.errors import RowCountMismatch
from cabstand.functions import money, months
from cabstand.operators.frames import create_local_df, union_with_label
from cabstand.plans.lake_loads import publish_months
from cabstand.schemas import TRIP_WITH_SOURCE, TRIP
from cabstand.sources.parquet import TripFiles
from cabstand.storage.lake import Lake, Table


def trips_by_file(lake: Lake) -> Table:
    """Return the target table of :func:`resume_load`, partitioned by source file."""
    return lake.table("trips_by_file", ["source_file"])


def resume_load(source: TripFiles, lake: Lake) -> DataFrame:
    """Resume an interrupted load, or run a full load if nothing is stored yet.

    Files whose stored row count differs from the source are reloaded in full; complete files
    are skipped. Returns each file's ``rows_before``, ``rows_after`` and ``total_revenue``.
    """
    table = trips_by_file(lake)
    file_names = source.names()
    expected_counts = _count_rows_per_file(source.read(file_names), file_names)
    counts_before = _count_rows_per_file(table.read(TRIP_WITH_SOURCE), file_names)
    incomplete_files = [
        name for name in file_names if counts_before[name] != expected_counts[name]
    ]
    table.replace_partitions(source.read(incomplete_files), covering=incomplete_files)

    stored_by_file = table.register(TRIP_WITH_SOURCE).groupBy("source_file")
    totals = stored_by_file.agg(F.count("*"), money.total_revenue()).collect()
    totals_after = dict.fromkeys(file_names, (0, None)) | {
        name: measures for name, *measures in totals
    }
    mismatched_files = [
        name for name in file_names if totals_after[name][0] != expected_counts[name]
    ]
    if mismatched_files:
        raise RowCountMismatch(
            f"stored rows differ from the source for {', '.join(mismatched_files)}"
        )
    return create_local_df(
        lake.spark,
        [(name, counts_before[name], *totals_after[name]) for name in file_names],
        "source_file string, rows_before long, rows_after long, total_revenue double",
    )


def summarize_load_history(runs: DataFrame) -> DataFrame:
    """Return the number of load ``attempts`` and the ``last_outcome`` per ``source_month``.

    Attempts are grouped by logical time (the month being loaded), not by when they ran.
    """
    last_attempt = F.max(F.struct("started_at", "attempt_id", "outcome"))
    return runs.groupBy(months.month_label("logical_time").alias("source_month")).agg(
        F.count("*").alias("attempts"), last_attempt["outcome"].alias("last_outcome")
    )


def backfill_months(
    source: TripFiles,
    runs: DataFrame,
    lake: Lake,
    first_month: str = months.FIRST_MONTH,
) -> DataFrame:
    """Load every month that has a source file, unless its latest load attempt succeeded.

    Returns one row per backfilled month, with its load history and ``rows_loaded``.
    """
    history = summarize_load_history(runs)
    succeeded = history.filter(F.col("last_outcome") == "success").select(
        "source_month"
    )
    completed_months = {row.source_month for row in succeeded.collect()}
    files = months.files_by_month(source.names(), first_month)
    pending_files = {
        month: names for month, names in files.items() if month not in completed_months
    }

    tables = publish_months(source, pending_files, lake, months.TABLE_PREFIX)
    row_counts = (
        union_with_label(lake.spark, tables, "source_month", TRIP)
        .groupBy("source_month")
        .count()
    )
    return (
        create_local_df(
            lake.spark, [(month,) for month in pending_files], "source_month string"
        )
        .join(history, "source_month", "left")
        .join(row_counts, "source_month", "left")
        .select(
            "source_month",
            months.table_name_column("source_month").alias("table_name"),
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            "last_outcome",
            F.coalesce("count", F.lit(0)).alias("rows_loaded"),
        )
    )


def _count_rows_per_file(trips: DataFrame, file_names: list[str]) -> dict[str, int]:
    counts = dict(trips.groupBy("source_file").count().collect())
    return {name: counts.get(name, 0) for name in file_names}
