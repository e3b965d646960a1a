"""JDBC database access. Executors read and write rows directly, bypassing the driver."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cabstand.errors import CabstandError, RowCountMismatch, SourceError
from cabstand.functions.basics import all_of, is_finite, quoted_column
from cabstand.operators.frames import create_empty_df
from cabstand.session import is_local_mode, is_jvm_utc
from cabstand.storage import filesystem, scratch

log = logging.getLogger(__name__)

URL_SETTING = "spark.cabstand.jdbc.url"
CONNECTIONS_SETTING = "spark.cabstand.jdbc.connections"

# Per-process database name. It is random because local applications started together share an id.
_EMBEDDED_DB_NAME = scratch.unique_name("derby")
# Temporary column that records which chunk (transaction) inserted each row during a load.
_CHUNK_COLUMN = "cabstand_load_chunk"
_MAX_LOAD_ATTEMPTS = 3
_FLOAT_TYPES = (DoubleType, FloatType)
_TIME_TYPES = (TimestampNTZType, TimestampType)


@dataclass(frozen=True)
class Database:
    """A JDBC database client with configurable concurrency and batch sizes."""

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    batch_size: int = 2000
    chunk_rows: int = 200_000

    def __post_init__(self) -> None:
        if not is_jvm_utc(self.spark):
            log.warning(
                "JDBC may shift times unless the JVMs run with -Duser.timezone=UTC"
            )

    @classmethod
    def at(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Create a client for ``url``, falling back to ``spark.cabstand.jdbc.url``.

        If neither is set, a local session gets an empty schema in an embedded Derby database. That
        database is only visible to the process that opens it, so a cluster needs an external one.
        ``spark.cabstand.jdbc.connections`` sets the number of connections.
        """
        connections = int(spark.conf.get(CONNECTIONS_SETTING, None) or cls.connections)
        url = url or spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url, connections=connections)
        scheme, _, folder = filesystem.qualify_path(
            spark, scratch.get_checkpoint_dir(spark)
        ).partition(":")
        if not is_local_mode(spark) or scheme != "file":
            raise CabstandError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        url = f"jdbc:derby:{folder}/{_EMBEDDED_DB_NAME};create=true"
        user = scratch.unique_name("run")
        return cls(spark, url, user, connections=connections)

    def read_table(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a full table, partitioned by ``split_by``.

        The default is the first timestamp column, or the first integer column if there is none.
        """
        unpartitioned_df = self._read(table)
        partition_column = (
            unpartitioned_df.schema[split_by]
            if split_by
            else _default_partition_column(unpartitioned_df.schema)
        )
        if partition_column is None or self.connections == 1:
            return unpartitioned_df
        return self._read(
            table, _build_partition_predicates(partition_column, self.connections)
        )

    def query(self, sql: str, split_by: str | None = None) -> DataFrame:
        """Push a query down to the database and return its result.

        If ``split_by`` names an integer or timestamp column of the result, each connection runs
        the query for its own partition. The query must then be deterministic.
        """
        subquery = f"({sql.strip().rstrip(';')}\n) query_result"
        return self.read_table(subquery, split_by) if split_by else self._read(subquery)

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return self.query(f"SELECT COUNT(*) AS row_count FROM {table}").first()[0]

    def table_names(self) -> list[str]:
        """List the lower-cased table names in the connection's current schema."""
        with self._connection() as connection:
            catalog = connection.getCatalog()
            schema = connection.getSchema()
            names = []
            result_set = connection.getMetaData().getTables(catalog, schema, "%", None)
            while result_set.next():
                if result_set.getString("TABLE_TYPE").endswith("TABLE"):
                    names.append(result_set.getString("TABLE_NAME").lower())
        return sorted(names)

    def create_empty(self, table: str, schema: StructType) -> None:
        """Drop the table if it exists and create it with the schema's names and types."""
        self._write(
            create_empty_df(self.spark, schema.toNullable()), table, "overwrite"
        )

    def replace(self, table: str, df: DataFrame) -> int:
        """Replace a table's schema and contents, and return the number of rows written.

        The source is fully staged and validated first, so invalid input leaves the table
        unchanged. NaN is stored as null.
        """
        with self._chunks(df) as chunks:
            self.create_empty(table, df.schema[:].add(_CHUNK_COLUMN, "integer"))
            return self._fill(table, df.schema, chunks)

    def append(self, table: str, df: DataFrame) -> int:
        """Append rows to a table, rolling all of them back on failure; return the number added."""
        with self._chunks(df) as chunks:
            if _CHUNK_COLUMN in self._read(table).columns:
                self._remove_chunks(table, "IS NOT NULL")
            else:
                self._execute(
                    f"ALTER TABLE {table} ADD COLUMN {_quote_identifier(_CHUNK_COLUMN)} INTEGER"
                )
            return self._fill(table, df.schema, chunks)

    @contextmanager
    def _chunks(self, df: DataFrame) -> Iterator[list[tuple[str, int]]]:
        """Stage the rows as small Parquet files in parallel; yield their paths and row counts."""
        cleaned_df = _nullify_floats_unless(df, lambda column: ~F.isnan(column))
        with scratch.temporary_folder(self.spark, "chunks") as staging_dir:
            cleaned_df.write.option("maxRecordsPerFile", self.chunk_rows).parquet(
                staging_dir, mode="append"
            )
            staged_df = self.spark.read.schema(cleaned_df.schema).parquet(
                filesystem.literal(staging_dir)
            )
            finite_checks = [
                is_finite(f.name)
                for f in cleaned_df.schema
                if isinstance(f.dataType, _FLOAT_TYPES)
            ]
            file_stats = (
                staged_df.groupBy(F.col("_metadata.file_name").alias("name"))
                .agg(
                    F.count("*").alias("size"),
                    F.count_if(~all_of([F.lit(True), *finite_checks])),
                )
                .collect()
            )
            if self._is_derby() and any(
                infinite_count for _, _, infinite_count in file_stats
            ):
                raise SourceError(
                    "the source has infinite numbers, which Derby cannot store"
                )
            yield [
                (f"{staging_dir}/{file.name}", file.size) for file in sorted(file_stats)
            ]

    def _fill(
        self, table: str, schema: StructType, chunks: list[tuple[str, int]]
    ) -> int:
        """Load each chunk in its own transaction, retrying only those with a row count mismatch.

        A mismatch occurs when an executor is lost right after a commit and Spark retries its task.
        """
        count_query = f"SELECT {_quote_identifier(_CHUNK_COLUMN)}, COUNT(*) AS n FROM {table} GROUP BY {_quote_identifier(_CHUNK_COLUMN)}"

        def write_chunk(chunk_id: int) -> None:
            path, _ = chunks[chunk_id]
            chunk_df = self.spark.read.schema(schema).parquet(filesystem.literal(path))
            self._write(
                chunk_df.withColumn(_CHUNK_COLUMN, F.lit(chunk_id)).coalesce(1),
                table,
                "append",
            )

        pending_ids = list(range(len(chunks)))
        try:
            for _ in range(_MAX_LOAD_ATTEMPTS):
                with ThreadPoolExecutor(self.connections) as pool:
                    list(pool.map(write_chunk, pending_ids))
                loaded_counts = dict(self.query(count_query).collect())
                pending_ids = [
                    chunk_id
                    for chunk_id in pending_ids
                    if loaded_counts.get(chunk_id) != chunks[chunk_id][1]
                ]
                if not pending_ids:
                    break
                log.warning("loading %d chunks of %s again", len(pending_ids), table)
                self._remove_chunks(table, f"IN ({', '.join(map(str, pending_ids))})")
            else:
                raise RowCountMismatch(
                    f"{table} does not hold as many rows as were sent to it"
                )
        except Exception:
            self._remove_chunks(table, "IS NOT NULL")
            self._drop_chunk_numbers(table)
            raise
        self._drop_chunk_numbers(table)
        total_rows = sum(row_count for _, row_count in chunks)
        log.info("stored %d rows in %s", total_rows, table)
        return total_rows

    def _remove_chunks(self, table: str, condition: str) -> None:
        self._execute(
            f"DELETE FROM {table} WHERE {_quote_identifier(_CHUNK_COLUMN)} {condition}"
        )

    def _drop_chunk_numbers(self, table: str) -> None:
        self._execute(
            f"ALTER TABLE {table} DROP COLUMN {_quote_identifier(_CHUNK_COLUMN)}"
        )

    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _options(self) -> dict[str, str]:
        options = {
            "user": self.user,
            "password": self.password,
            "numPartitions": self.connections,
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
            "preferTimestampNTZ": True,
            # Derby stores strings as CLOBs, which it cannot compare.
            "pushDownPredicate": not self._is_derby(),
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def _read(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=self._options()
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.jdbc(self.url, table, mode=mode, properties=self._options())

    def _execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().executeUpdate(statement)

    def _connection(self) -> closing[JavaObject]:
        driver_manager = self.spark._jvm.java.sql.DriverManager
        return closing(driver_manager.getConnection(self.url, self.user, self.password))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since some databases cannot store them."""
    return _nullify_floats_unless(df, is_finite)


def _nullify_floats_unless(
    df: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    float_columns = [
        column.name for column in df.schema if isinstance(column.dataType, _FLOAT_TYPES)
    ]
    return df.withColumns(
        {
            name: F.when(predicate(quoted_column(name)), quoted_column(name))
            for name in float_columns
        }
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _default_partition_column(schema: StructType) -> StructField | None:
    preferred_types = (_TIME_TYPES, IntegralType)
    return next(
        (
            f
            for data_type in preferred_types
            for f in schema
            if isinstance(f.dataType, data_type)
        ),
        None,
    )


def _build_partition_predicates(
    partition_column: StructField, num_partitions: int
) -> list[str]:
    """Build predicates that assign each row to exactly one JDBC partition.

    Modulo partitioning avoids the skew of range partitioning, where a few outlier timestamps or
    ids would leave nearly all rows in a single partition.
    """
    key_expr = quoted_name = _quote_identifier(partition_column.name)
    if isinstance(partition_column.dataType, _TIME_TYPES):
        key_expr = f"CAST({{fn MINUTE({quoted_name})}} * 60 + {{fn SECOND({quoted_name})}} AS INTEGER)"
    elif not isinstance(partition_column.dataType, IntegralType):
        raise ValueError(
            f"{partition_column.name} is neither an integer nor a timestamp column"
        )
    other_predicates = [
        f"ABS(MOD({key_expr}, {num_partitions})) = {partition_id}"
        for partition_id in range(1, num_partitions)
    ]
    return [
        f"MOD({key_expr}, {num_partitions}) = 0 OR {quoted_name} IS NULL",
        *other_predicates,
    ]
