"""Upsert and delete rows of a lake table by key, rewriting only the affected partitions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.operators.frames import partition_values
from cabstand.operators.joins import join_null_safe
from cabstand.storage import filesystem
from cabstand.storage.lake import Table
from cabstand.storage.scratch import checkpoint

# The boolean column that marks a change as a deletion.
DELETED = "deleted"


@dataclass(frozen=True)
class Journal:
    """A write-ahead log that persists a batch's merge result before the table is modified.

    An interrupted merge leaves only some partitions updated. When the batch is retried, the
    logged result is replayed unchanged, so no change is lost or applied twice.
    """

    folder: str
    batch_id: int

    def record(self, merged_df: DataFrame) -> DataFrame:
        """Log the merge result unless this batch already has one, and return the logged result."""
        spark = merged_df.sparkSession
        if not self._is_complete(spark):
            batch_df = merged_df.withColumn("batch_id", F.lit(self.batch_id))
            writer = batch_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("batch_id").parquet(self.folder)
        return spark.read.schema(merged_df.schema).parquet(
            filesystem.literal(self._entry)
        )

    @property
    def _entry(self) -> str:
        return f"{self.folder}/batch_id={self.batch_id}"

    def _is_complete(self, spark: SparkSession) -> bool:
        paths = (self._entry, f"{self.folder}/_SUCCESS")
        return all(filesystem.exists(spark, path) for path in paths)


def merge(
    table: Table,
    changes_df: DataFrame,
    key_columns: Sequence[str],
    journal: Journal | None = None,
) -> None:
    """Merge changes into a partitioned table. The merge key must determine a row's partition.

    Each change is upserted by key, unless its optional ``deleted`` column is true, in which case
    the matching row is deleted. Key comparison is null-safe.
    """
    if DELETED not in changes_df.columns:
        changes_df = changes_df.withColumn(DELETED, F.lit(False))
    changes_df = checkpoint(changes_df)
    partition_column = table.partition_by[0]
    affected_partitions = partition_values(changes_df, partition_column)
    if not affected_partitions:
        return

    existing_df = table.read_partitions(
        changes_df.drop(DELETED).schema, affected_partitions
    )
    unchanged_df = join_null_safe(existing_df, changes_df, key_columns, "left_anti")
    merged_df = unchanged_df.withColumn(DELETED, F.lit(False)).unionByName(changes_df)
    if journal is not None:
        merged_df = journal.record(merged_df)
        affected_partitions = partition_values(merged_df, partition_column)
    df = merged_df.filter(~F.col(DELETED)).drop(DELETED)
    table.replace_partitions(
        df.hint("rebalance", *table.partition_by), covering=affected_partitions
    )
