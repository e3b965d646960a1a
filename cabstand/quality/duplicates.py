"""Deduplicate and diff trips by value, since they have no primary key.

Two rows are duplicates when all trip columns are equal; null equals null and NaN equals NaN.
Both jobs are aggregations, so heavily duplicated trips are combined map-side before the shuffle.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.basics import array_literal, integer_divide
from cabstand.operators.frames import create_local_df, partition_values
from cabstand.operators.issues import (
    newest_issues,
    rows_of_issues,
    rows_of_reissued_files,
)
from cabstand.operators.joins import broadcast_if_few_rows
from cabstand.schemas import TRIP_COLUMNS


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """Keep the first occurrence of each trip, with its occurrence count in ``copies``.

    The file index and row number are packed into one decimal. Aggregating the file name with
    ``min`` instead would make Spark sort the trips by all their columns, twice.
    """
    file_names = sorted(partition_values(trips, "source_file"))
    file_lookup = create_local_df(
        trips.sparkSession, [*enumerate(file_names)], "file_no int, source_file string"
    )
    stride = F.lit(Decimal(2**64))
    min_row = F.lit(Decimal(-(2**63)))
    first_position = F.col("first_copy")
    packed_position = F.col("file_no") * stride + F.col("file_row") - min_row
    return (
        trips.join(broadcast_if_few_rows(file_lookup, len(file_names)), "source_file")
        .groupBy(*TRIP_COLUMNS)
        .agg(F.min(packed_position).alias("first_copy"), F.count("*").alias("copies"))
        .select(
            array_literal(file_names, "string")[
                integer_divide(first_position, stride).cast("int")
            ].alias("source_file"),
            (first_position % stride + min_row).cast("long").alias("file_row"),
            *TRIP_COLUMNS,
            "copies",
        )
    )


def reissue_diff(trips: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return trips whose occurrence count differs between a file and its latest reissue.

    A corrected trip appears as two rows: the old version removed and the new version added.
    """
    key_columns = ["source_file", *TRIP_COLUMNS]
    old_trips = rows_of_reissued_files(trips, reissues).select(*key_columns)
    new_trips = rows_of_issues(reissues, newest_issues(reissues)).select(*key_columns)
    return (
        old_trips.withColumn("is_new", F.lit(False))
        .unionByName(new_trips.withColumn("is_new", F.lit(True)))
        .groupBy(*key_columns)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_copies"),
            F.count_if("is_new").alias("new_copies"),
        )
        .filter(F.col("old_copies") != F.col("new_copies"))
    )
