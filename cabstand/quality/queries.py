"""Entry points for running data quality checks on a dataset directory.

Checks that write tables use the lake at ``lake_dir``, or scratch space if it is not given.
"""

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators import csv_records
from cabstand.quality import (
    audits,
    changes,
    curation,
    duplicates,
    previews,
    quarantine,
    refunds,
)
from cabstand.schemas import FILE_VALIDATION_RESULT, POSITION
from cabstand.sources.dataset import Dataset
from cabstand.storage.lake import Lake


def preview_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of each monthly Parquet file."""
    return previews.preview_parquet_files(Dataset(spark, data_dir).trips())


def preview_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 records of each CSV trip file as strings."""
    return previews.preview_csv_files(Dataset(spark, data_dir).csv_lines())


def preview_joined_trips(
    spark: SparkSession, data_dir: str, rows: int = previews.PREVIEW_ROWS
) -> DataFrame:
    """Return up to ``rows`` arbitrary trips with zone names, without computing the whole join."""
    return Dataset(spark, data_dir).joined_trips().drop(*POSITION).limit(rows)


def screen_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV file would load, with the reason for any failure."""
    validation_results = csv_records.validate_files(
        Dataset(spark, data_dir).csv_lines()
    )
    return validation_results.select(*FILE_VALIDATION_RESULT.names)


def quarantine_csv_records(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write valid CSV records as trips and return the quarantined records with their reasons."""
    lines = Dataset(spark, data_dir).csv_lines()
    return quarantine.quarantine_csv_records(
        lines, Lake.at(spark, lake_dir)
    ).quarantined


def quarantine_invalid_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write valid trips and return the position and failed rules of each quarantined trip."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    outputs = quarantine.quarantine_invalid_trips(
        dataset.trips(), dataset.zones(), lake
    )
    return outputs.quarantined.select(*POSITION, "reasons")


def dedupe_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the first occurrence of each trip to ``distinct_trips`` and return that table."""
    deduped_trips = duplicates.dedupe_trips(Dataset(spark, data_dir).trips())
    return Lake.at(spark, lake_dir).store("distinct_trips", deduped_trips)


def curate_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write curated and excluded trips, and return row counts and revenue by file and status."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    return curation.curate_trips(
        dataset.trips(), dataset.reissues(), dataset.zones(), lake
    )


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added or removed by the latest reissue of each monthly file."""
    dataset = Dataset(spark, data_dir)
    return duplicates.reissue_diff(dataset.trips(), dataset.reissues())


def reissue_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips corrected by the publisher, per reissued file and column."""
    dataset = Dataset(spark, data_dir)
    return changes.reissue_corrections(dataset.trips(), dataset.reissues())


def monthly_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each monthly file and the previous one."""
    return changes.monthly_file_drift(Dataset(spark, data_dir).trips())


def zone_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the zone lookup for missing or duplicate location ids, with affected trip counts."""
    dataset = Dataset(spark, data_dir)
    return audits.zone_key_audit(dataset.trips(), dataset.zones())


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count totals that differ from the sum of their charges, per file and vendor."""
    return audits.fare_total_mismatches(Dataset(spark, data_dir).trips())


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is a high outlier for their route."""
    return audits.route_fare_outliers(Dataset(spark, data_dir).trips())


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it cancels, if any."""
    return refunds.match_refunds(Dataset(spark, data_dir).trips())
