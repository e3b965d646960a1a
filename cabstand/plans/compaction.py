"""Compact the small files that repeated appends leave in a lake table."""

import dataclasses

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.errors import CabstandError, RowCountMismatch
from cabstand.functions import money
from cabstand.functions.basics import integer_divide
from cabstand.operators.joins import join_null_safe, materialize_lookup
from cabstand.storage import filesystem, scratch
from cabstand.storage.lake import Table

MAX_FILE_ROWS = 200_000

# Empty marker files that record compaction progress for a staging copy.
_CHECKED, _INSTALLED = "_checked", "_installed"


def compact(
    table: Table, schema: StructType, max_rows: int = MAX_FILE_ROWS
) -> DataFrame:
    """Compact each partition of a trip table into the fewest files of at most ``max_rows`` rows.

    Only partitions with too many or oversized files are rewritten. They are staged first, and row
    counts are verified before any old file is deleted. If a run fails during the swap, the next
    one restores the partition from staging. Returns each partition's file counts before and after.
    """
    if len(table.partition_by) != 1 or max_rows < 1:
        raise CabstandError(
            "compaction needs one partition column and room for a row per file"
        )
    spark, (partition_col,) = table.lake.spark, table.partition_by
    staging_root = table.lake.path(f"_compaction/{table.name}")
    _restore_missing_partitions(table, schema, staging_root)

    file_stats = scratch.checkpoint(
        _count_rows_per_file(table.read(schema), partition_col)
    )
    stats_before = file_stats.groupBy(partition_col).agg(
        F.count("*").alias("files_before"),
        F.sum("rows").alias("rows"),
        F.max("rows").alias("most"),
    )
    target_file_count = integer_divide(F.col("rows") + max_rows - 1, max_rows)
    needs_compaction = (F.col("files_before") > target_file_count) | (
        F.col("most") > max_rows
    )
    rewrite_counts = dict(
        stats_before.filter(needs_compaction).select(partition_col, "rows").collect()
    )

    if rewrite_counts:
        target = dataclasses.replace(table, max_file_rows=max_rows)
        name = scratch.unique_name(table.name)
        staging = dataclasses.replace(target, name=name, path=f"{staging_root}/{name}")
        staging.append(
            _repartition_by_output_file(
                table.read_partitions(schema, rewrite_counts), partition_col, max_rows
            )
        )
        if (
            dict(staging.read(schema).groupBy(partition_col).count().collect())
            != rewrite_counts
        ):
            raise RowCountMismatch(
                f"the compacted copy of {table.name} has other row counts"
            )
        filesystem.touch(spark, f"{staging.path}/{_CHECKED}")
        target.replace_partitions(
            _repartition_by_output_file(staging.read(schema), partition_col, max_rows)
        )
        file_system, staging_path = filesystem.resolve(spark, staging.path)
        file_system.delete(staging_path, True)

    by_partition = table.read(schema).groupBy(partition_col)
    stats_after = by_partition.agg(
        F.count_distinct(_file_path()).alias("files_after"),
        F.count("*").alias("rows_after"),
        money.total_revenue(),
    )
    return join_null_safe(
        stats_before.select(partition_col, "files_before"),
        stats_after,
        [partition_col],
        "inner",
    )


def _restore_missing_partitions(
    table: Table, schema: StructType, staging_root: str
) -> None:
    """Restore partitions missing from the table using verified staging copies."""
    spark = table.lake.spark
    for entry in (
        filesystem.list_folder(spark, staging_root)
        if filesystem.exists(spark, staging_root)
        else []
    ):
        checked_marker, installed_marker = (
            f"{entry.path}/{name}" for name in (_CHECKED, _INSTALLED)
        )
        if filesystem.exists(spark, checked_marker) and not filesystem.exists(
            spark, installed_marker
        ):
            staging = dataclasses.replace(table, name=entry.name, path=entry.path)
            missing_partitions = set(staging.partition_values()) - set(
                table.partition_values()
            )
            table.replace_partitions(
                staging.read_partitions(schema, missing_partitions)
            )
            filesystem.touch(spark, installed_marker)


def _file_path() -> Column:
    return F.col("_metadata.file_path")


def _count_rows_per_file(df: DataFrame, partition_col: str) -> DataFrame:
    return df.groupBy(partition_col, _file_path().alias("_file")).agg(
        F.count("*").alias("rows")
    )


def _repartition_by_output_file(
    df: DataFrame, partition_col: str, max_rows: int
) -> DataFrame:
    """Number each partition's rows using per-file row counts, then repartition by output file."""
    running_window = Window.partitionBy(partition_col).orderBy("_file")
    row_offset = F.sum("rows").over(running_window) - F.col("rows")
    offsets = _count_rows_per_file(df, partition_col).select(
        "_file", row_offset.alias("_start")
    )
    indexed = df.select(
        "*", _file_path().alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    output_file_index = integer_divide(F.col("_start") + F.col("_row"), max_rows)
    numbered = indexed.join(materialize_lookup(offsets), "_file")
    return numbered.repartition(partition_col, output_file_index).select(*df.columns)
