"""Start streaming queries that write to a lake table and checkpoint to the same lake."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cabstand.functions.wallclock import date_of, month_of
from cabstand.operators.frames import partition_values
from cabstand.schemas import PICKUP_TIME
from cabstand.session import using_settings
from cabstand.storage.lake import Lake, Table
from cabstand.storage.merge import Journal, merge

# Partition column that makes appends idempotent: a retried batch overwrites its own rows.
BATCH_ID = "batch_id"

_STATE_ROW_GROUP_ROWS = 2**15

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and its target table."""

    query: StreamingQuery
    table: Table
    schema: StructType

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then register and return its target table."""
        self.query.awaitTermination()
        return self.table.register(self.schema).drop(BATCH_ID)


def start_append_stream(
    stream_df: DataFrame, table: Table, trigger_interval: str | None
) -> RunningStream:
    """Start a stream that appends each row to ``table`` exactly once.

    As in all streaming jobs, ``trigger_interval`` is a duration such as ``"5 minutes"``. If it is
    ``None``, the query processes the available data and stops.
    """
    writer = stream_df.writeStream.format("parquet").option("path", table.location)
    if table.partition_by:
        writer = writer.partitionBy(*table.partition_by)
    return _start_stream(writer, table, stream_df.schema, trigger_interval)


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: Table,
    schema: StructType,
    trigger_interval: str | None,
) -> RunningStream:
    """Pass each micro-batch of new or updated rows to ``write_batch``, which must be idempotent.

    ``schema`` contains all of the table's columns except ``batch_id``.
    """
    if BATCH_ID in table.partition_by:
        schema = schema[:].add(BATCH_ID, "long")
    return _start_stream(
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
        table,
        schema,
        trigger_interval,
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    table: Table,
    trigger_interval: str | None,
) -> RunningStream:
    """Keep a table in sync with a streaming aggregation by upserting the updated groups."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge(table, batch_df, key_columns, get_batch_journal(table, batch_id))

    return start_foreach_batch(
        aggregated_df, upsert_batch, table, aggregated_df.schema, trigger_interval
    )


def get_batch_journal(table: Table, batch_id: int) -> Journal:
    """Return the journal that makes a batch's merge into ``table`` safe to retry."""
    return Journal(f"{_checkpoint_location(table)}/journal", batch_id)


def append_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Idempotently append a batch to a table whose last partition column is ``batch_id``."""
    table.replace_partitions(df.withColumn(BATCH_ID, F.lit(batch_id)))


def get_state_table(lake: Lake, name: str, *extra_partition_columns: str) -> Table:
    """Return a table for per-trip streaming state, optimized for lookups by pickup date."""
    partition_by = ["pickup_month", *extra_partition_columns, BATCH_ID]
    return lake.table(name, partition_by, row_group_rows=_STATE_ROW_GROUP_ROWS)


def with_pickup_dates(df: DataFrame) -> DataFrame:
    """Add the pickup date and month columns used by state tables (see :func:`get_state_table`)."""
    date_columns = {
        "pickup_date": date_of(PICKUP_TIME),
        "pickup_month": month_of(PICKUP_TIME),
    }
    return df.withColumns(date_columns)


def append_state(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a batch to a state table, clustered by pickup date."""
    batch_df = df.withColumn(BATCH_ID, F.lit(batch_id)).hint(
        "rebalance", "pickup_month"
    )
    table.replace_partitions(
        batch_df.sortWithinPartitions(*table.partition_by, "pickup_date")
    )


def read_prior_state(table: Table, batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Read the state table rows written by earlier batches for this batch's pickup dates."""
    dates = partition_values(batch_df, "pickup_date") if table.exists() else []
    months = {date and date.replace(day=1) for date in dates}
    state_df = table.read_partitions(batch_df.schema[:].add(BATCH_ID, "long"), months)
    date_filter = F.col("pickup_date").isin(
        [date for date in dates if date]
    ) | F.isnull("pickup_date")
    return state_df.filter(date_filter & (F.col(BATCH_ID) < batch_id)).drop(BATCH_ID)


def _checkpoint_location(table: Table) -> str:
    return table.lake.path(f"_streams/{table.name}")


def _start_stream(
    writer: DataStreamWriter,
    table: Table,
    schema: StructType,
    trigger_interval: str | None,
) -> RunningStream:
    spark = table.lake.spark
    if trigger_interval:
        # The query runs indefinitely, so register its table now rather than on termination.
        table.register(schema)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", f"{_checkpoint_location(table)}/checkpoint"
    )
    # State is never evicted, so use disk-backed RocksDB unless the session sets another provider.
    state_store_provider = spark.conf.get(_STATE_STORE_SETTING, None) or _ROCKSDB
    # A streaming query copies the session configuration when it starts.
    with using_settings(spark, {_STATE_STORE_SETTING: state_store_provider}):
        return RunningStream(writer.trigger(**trigger).start(), table, schema)
