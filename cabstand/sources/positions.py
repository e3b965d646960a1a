"""Recover each row's position in text files, which Spark reads in separate splits.

A row's position is its offset within its split plus the row counts of the preceding splits. Only
those counts are shuffled, never the rows themselves.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cabstand.operators.joins import materialize_lookup
from cabstand.storage.scratch import checkpoint


def _decode_file_name(encoded_name: Column) -> Column:
    """Decode a percent-encoded file name from Spark's file metadata."""
    decoded_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return F.when(encoded_name.contains("%"), decoded_name).otherwise(encoded_name)


def with_row_ordinal(scan_df: DataFrame, output_column: str = "index") -> DataFrame:
    """Add a zero-based row index to a file scan, continuing across its files in name order."""
    indexed_df = _with_position(
        checkpoint(with_split_metadata(scan_df)), Window.orderBy("_file", "_split")
    )
    return indexed_df.select(F.col("_position").alias(output_column), *scan_df.columns)


def with_split_metadata(scan_df: DataFrame) -> DataFrame:
    """Tag each row of a file scan with its file name, split offset and read order.

    These values can change between scans, so materialize the result before numbering its rows.
    """
    return scan_df.withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            "_split": F.col("_metadata.file_block_start"),
            "_read_order": F.monotonically_increasing_id(),
        }
    )


def assign_line_numbers(tagged_df: DataFrame) -> DataFrame:
    """Convert a tagged text scan to ``file_name``, 1-based per-file ``line_no`` and ``raw_line``."""
    indexed_df = _with_position(
        tagged_df, Window.partitionBy("_file").orderBy("_split")
    )
    lines = indexed_df.select("_file_name", F.col("_position") + 1, "value")
    return lines.toDF("file_name", "line_no", "raw_line")


def _with_position(tagged_df: DataFrame, split_window: WindowSpec) -> DataFrame:
    preceding_row_count = F.sum("rows").over(split_window) - F.col("rows")
    split_offsets = (
        tagged_df.groupBy("_file", "_split")
        .agg(F.count("*").alias("rows"), F.min("_read_order").alias("first_read"))
        .select(
            "_file",
            "_split",
            _decode_file_name(F.col("_file")).alias("_file_name"),
            (preceding_row_count - F.col("first_read")).alias("_shift"),
        )
    )
    joined_df = tagged_df.join(materialize_lookup(split_offsets), ["_file", "_split"])
    return joined_df.withColumn("_position", F.col("_read_order") + F.col("_shift"))
