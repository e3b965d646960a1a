"""Build a curated reporting table from all source files and track every excluded row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.errors import RowCountMismatch
from cabstand.functions import money
from cabstand.functions.months import source_month
from cabstand.operators.issues import newest_issues
from cabstand.operators.joins import materialize_lookup
from cabstand.quality.duplicates import dedupe_trips
from cabstand.quality.quarantine import with_rule_violations
from cabstand.quality.refunds import match_refunds
from cabstand.schemas import TRIP_WITH_SOURCE
from cabstand.storage.lake import Lake
from cabstand.storage.scratch import checkpoint_to_parquet


def with_curation_status(
    trips: DataFrame, reissues: DataFrame, zones: DataFrame
) -> DataFrame:
    """Union trips and reissues, adding the first matching curation status as ``fate``.

    In order: ``superseded`` (its file has a later version), ``duplicate`` (of a row in the same or
    an earlier file), ``cancelled`` (a matched charge or refund), ``invalid`` (fails a quarantine
    rule), otherwise ``kept``. Each step applies only to rows not excluded by an earlier step.
    """
    all_trips = trips.drop("file_row").unionByName(reissues, allowMissingColumns=True)
    latest_versions = materialize_lookup(
        newest_issues(reissues).toDF("source_file", "newest")
    )
    # Reissued rows have no position, so assign every row an id and checkpoint to keep it stable.
    indexed_trips = checkpoint_to_parquet(
        all_trips.join(latest_versions, "source_file", "left").select(
            *all_trips.columns,
            F.monotonically_increasing_id().alias("file_row"),
            F.col("issued_at").eqNullSafe(F.col("newest")).alias("is_current"),
        )
    )
    deduped_trips = checkpoint_to_parquet(
        dedupe_trips(indexed_trips.filter("is_current"))
    )
    matched_refunds = match_refunds(deduped_trips).filter(
        F.col("charge_row").isNotNull()
    )
    cancelled_ids = matched_refunds.select(
        F.explode(F.array("file_row", "charge_row")).alias("file_row")
    )

    status = (
        F.when(~F.col("is_current"), "superseded")
        .when(F.isnull("copies"), "duplicate")
        .when(F.col("is_cancelled"), "cancelled")
        .when(F.col("reasons") != "", "invalid")
        .otherwise("kept")
    )
    return (
        with_rule_violations(indexed_trips, zones)
        .join(deduped_trips.select("file_row", "copies"), "file_row", "left")
        .join(cancelled_ids.withColumn("is_cancelled", F.lit(True)), "file_row", "left")
        .select(*all_trips.columns, status.alias("fate"))
    )


def curate_trips(
    trips: DataFrame, reissues: DataFrame, zones: DataFrame, lake: Lake
) -> DataFrame:
    """Overwrite ``trips_set_aside`` and ``curated_trips``, and return totals by file and status.

    ``curated_trips`` is written last, after row counts reconcile, so a failure leaves it intact.
    """
    classified = checkpoint_to_parquet(with_curation_status(trips, reissues, zones))
    is_kept = F.col("fate") == "kept"
    excluded_trips = lake.store("trips_set_aside", classified.filter(~is_kept))
    valid_trips = classified.filter(is_kept).select(*TRIP_WITH_SOURCE.names)
    input_count = trips.count() + reissues.count()
    output_count = excluded_trips.count() + valid_trips.count()
    if output_count != input_count:
        raise RowCountMismatch(
            f"read {input_count} rows, but both outputs hold {output_count}"
        )

    trips_with_month = valid_trips.withColumn(
        "source_month", source_month("source_file")
    )
    curated = lake.store(
        "curated_trips",
        trips_with_month.hint("rebalance", "source_month"),
        ["source_month"],
    )
    return (
        excluded_trips.unionByName(
            curated.withColumn("fate", F.lit("kept")), allowMissingColumns=True
        )
        .groupBy("source_file", "fate")
        .agg(F.count("*").alias("trips_count"), money.total_revenue())
    )
