"""Change and drift detection for reviewing new data before it is applied."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.basics import all_not_null, is_finite
from cabstand.functions.wallclock import trip_duration_minutes
from cabstand.quality.audits import zone_key_audit
from cabstand.quality.duplicates import reissue_diff
from cabstand.schemas import PICKUP_TIME, TRIP_COLUMNS
from cabstand.storage.scratch import checkpoint

# Columns assumed not to change when a trip is corrected.
_TRIP_MATCH_KEY = ("source_file", PICKUP_TIME, "vendorid", "pulocationid")

# Lower bound on a bin's share, which avoids log(0) when a file has no rows in that bin.
_MIN_SHARE = 1e-4


def zone_lookup_changes(
    trips: DataFrame, old_zones: DataFrame, new_zones: DataFrame
) -> DataFrame:
    """Return the location ids that differ between two lookup versions, with their trip counts.

    ``change`` is the first match among ``added``, ``dropped``, ``moved`` (different boroughs),
    ``repeated`` (different row count, which alters joined trip counts) and ``relabelled``.
    """

    def group_zone_entries(zones: DataFrame, output_col: str) -> DataFrame:
        entries = F.collect_list(F.struct("borough", "zone_name", "service_zone"))
        return zones.groupBy("locationid").agg(F.sort_array(entries).alias(output_col))

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(
            F.array_distinct(old["borough"]) != F.array_distinct(new["borough"]),
            "moved",
        )
        .when(F.size(old) != F.size(new), "repeated")
        .otherwise("relabelled")
    )
    return (
        group_zone_entries(old_zones, "old")
        .join(group_zone_entries(new_zones, "new"), "locationid", "full")
        .filter(~old.eqNullSafe(new))
        .join(zone_key_audit(trips, old_zones.unionByName(new_zones)), "locationid")
        .select("locationid", change_type.alias("change"), "pickups", "dropoffs")
    )


def reissue_corrections(trips: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count the trips corrected by the publisher, per reissued file and column.

    A trip counts as corrected if the latest reissue removes exactly one row and adds exactly one
    for the same vendor, pickup time and pickup location.
    """
    value_columns = [name for name in TRIP_COLUMNS if name not in _TRIP_MATCH_KEY]
    count_delta = F.col("new_copies") - F.col("old_copies")
    values = F.struct(*value_columns)
    corrections = (
        reissue_diff(trips, reissues)
        .groupBy(*_TRIP_MATCH_KEY)
        .agg(
            F.sum(F.abs(count_delta)).alias("rows_changed"),
            F.max(F.when(count_delta < 0, values)).alias("old"),
            F.max(F.when(count_delta > 0, values)).alias("new"),
        )
        .filter(all_not_null("old", "new") & (F.col("rows_changed") == 2))
    )
    changed_columns = [
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c)
        for c in value_columns
    ]
    return (
        corrections.withColumn(
            "column_name", F.explode(F.array_compact(F.array(*changed_columns)))
        )
        .groupBy("source_file", "column_name")
        .agg(F.count("*").alias("corrected_trips"))
    )


def monthly_file_drift(trips: DataFrame) -> DataFrame:
    """Measure distribution drift between each file and the previous one.

    ``stability_index`` is the population stability index (PSI) over category codes or bins that
    double in width. Missing values get their own bin. By convention, PSI > 0.25 is a major shift.
    """

    def to_log_bin(value: Column) -> Column:
        bin_index = F.signum(value) * F.floor(F.log2(F.floor(F.abs(value)) + 2.5))
        return F.when(is_finite(value), bin_index)

    measures = {
        "minutes": to_log_bin(trip_duration_minutes()),
        **{
            name: to_log_bin(F.col(name))
            for name in ("trip_distance", "tip_amount", "total_amount")
        },
        **{name: F.col(name) for name in ("vendorid", "ratecodeid", "payment_type")},
    }
    bin_columns = [value.cast("long").alias(name) for name, value in measures.items()]
    file_total = F.sum("count").over(Window.partitionBy("source_file", "measure"))
    shares = checkpoint(
        trips.unpivot(["source_file"], bin_columns, "measure", "band")
        .groupBy("source_file", "measure", "band")
        .count()
        .withColumn("share", F.col("count") / file_total)
    )

    # An unpartitioned window is safe here: there is only one row per monthly file.
    files = shares.select("source_file").distinct()
    previous_file = F.lag("source_file").over(Window.orderBy("source_file"))
    file_pairs = files.withColumn("previous_file", previous_file).filter(
        all_not_null("previous_file")
    )
    current_share, previous_share = (
        F.greatest(
            F.max(F.when(F.col("file") == F.col(file_col), F.col("share"))),
            F.lit(_MIN_SHARE),
        )
        for file_col in file_pairs.columns
    )
    return (
        file_pairs.withColumn("file", F.explode(F.array(*file_pairs.columns)))
        .join(shares.withColumnRenamed("source_file", "file"), "file")
        .groupBy(*file_pairs.columns, "measure", "band")
        .agg(
            (
                (current_share - previous_share) * F.log(current_share / previous_share)
            ).alias("term")
        )
        .groupBy(*file_pairs.columns, "measure")
        .agg(F.round(F.sum("term"), 6).alias("stability_index"))
    )
