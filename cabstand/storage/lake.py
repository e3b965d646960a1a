"""A Parquet data lake with one directory per table, each registered as an external table.

All overwrites use Spark's dynamic partition overwrite. New files are staged and committed only
after every task has succeeded, so a failed write leaves the existing rows in place.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.errors import CabstandError
from cabstand.operators.frames import create_empty_df
from cabstand.storage import filesystem, scratch

DEFAULT_NAMESPACE = "taxi"

# Unpartitioned tables use this constant partition so that their writes are also staged.
_SINGLE_PARTITION = ("contents", "all")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Lake:
    """A root directory and the catalog namespace in which its tables are registered."""

    spark: SparkSession
    root: str
    namespace: str = DEFAULT_NAMESPACE

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """Return the lake at ``root``, defaulting to a new scratch lake with a unique namespace."""
        if root is not None:
            return cls(spark, root)
        return cls(
            spark, scratch.new_scratch_path(spark, "lake"), scratch.unique_name("lake")
        )

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the lake root."""
        return f"{self.root.rstrip('/')}/{relative_path}"

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified name of a table or view."""
        return f"{self.namespace}.{name}"

    def read(self, name: str) -> DataFrame:
        """Read a registered table or view."""
        return self.spark.table(self.qualified(name))

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        area: str = "",
        row_group_rows: int | None = None,
    ) -> Table:
        """Return a handle to a new or existing table. ``area`` is a subdirectory, e.g. ``raw``."""
        path = self.path(f"{area}/{name}".lstrip("/"))
        return Table(self, name, path, tuple(partition_by), row_group_rows)

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df``, register it and read it back."""
        table = self.table(name, partition_by)
        table.replace(df)
        return table.register(df.schema)

    def create_namespace(self) -> None:
        """Create the namespace if it does not exist.

        Its directory is a sibling of the table directories, so dropping it cannot delete their data.
        """
        location = filesystem.qualify_path(self.spark, self.path("_namespace"))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {{location}}",
            location=location,
        )

    def register(
        self,
        name: str,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Register Parquet files as an external table. Dropping the table keeps the files.

        A catalog entry with the same location and columns is reused, so it stays visible to readers.
        """
        spark = self.spark
        qualified_name = self.qualified(name)
        location = filesystem.qualify_path(spark, location)
        if spark.catalog.tableExists(qualified_name):
            metadata = json.loads(
                spark.sql(f"DESCRIBE EXTENDED {qualified_name} AS JSON").first()[0]
            )
            if metadata["type"] != "EXTERNAL":
                raise CabstandError(
                    f"{qualified_name} exists and is not an external table"
                )
            if (
                filesystem.qualify_path(spark, unquote(metadata["location"]))
                == location
                and metadata.get("partition_columns", []) == list(partition_by)
                and set(spark.table(qualified_name).dtypes)
                == set(create_empty_df(spark, schema).dtypes)
            ):
                # Resetting the location invalidates the cached file listing and any statistics.
                spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {{location}}",
                    location=location,
                )
                return spark.table(qualified_name).select(*schema.names)
            spark.sql(f"DROP TABLE {qualified_name}")

        self.create_namespace()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE {qualified_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"{partition_clause} LOCATION {{location}}",
            location=location,
        )
        if partition_by and filesystem.exists(spark, location):
            spark.catalog.recoverPartitions(qualified_name)
        return spark.table(qualified_name).select(*schema.names)

    def register_matching(
        self, name: str, area: str, glob: str, schema: StructType
    ) -> DataFrame:
        """Register one table over all current and future directories in ``area`` matching ``glob``.

        Spark rejects a glob with no matches, so an empty placeholder directory is included.
        """
        fs, placeholder = filesystem.resolve(
            self.spark, self.path(f"{area}/{name}.empty")
        )
        fs.mkdirs(placeholder)
        location = f"{filesystem.literal(self.path(area))}/{{{name}.empty,{glob}}}"
        return self.register(name, location, schema)


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files in a lake.

    A lookup reads at least one row group. Set ``row_group_rows`` to write smaller row groups.
    """

    lake: Lake
    name: str
    path: str
    partition_by: tuple[str, ...] = ()
    row_group_rows: int | None = None
    max_file_rows: int | None = None

    @property
    def location(self) -> str:
        """The directory from which the table is read."""
        return (
            self.path
            if self.partition_by
            else f"{self.path}/{'='.join(_SINGLE_PARTITION)}"
        )

    def partition_path(self, value: str) -> str:
        """Return the top-level partition path for a value that needs no escaping, e.g. a month."""
        return f"{self.path}/{self.partition_by[0]}={value}"

    def partition_values(self) -> list[str | None]:
        """List the values of the existing top-level partition directories as strings."""
        values = (unquote(path.rpartition("=")[2]) for path in self._top_folders(None))
        return [None if value == _NULL_PARTITION else value for value in values]

    def exists(self) -> bool:
        """Return whether the table's location exists."""
        return filesystem.exists(self.lake.spark, self.location)

    def read(self, schema: StructType) -> DataFrame:
        """Read the table with ``schema``, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_empty_df(self.lake.spark, schema)
        reader = self.lake.spark.read.schema(schema)
        return reader.parquet(filesystem.literal(self.location)).select(*schema.names)

    def read_partitions(
        self, schema: StructType, values: Collection[object]
    ) -> DataFrame:
        """Read the top-level partitions for ``values`` without listing files in any others."""
        partition_dirs = self._top_folders(values)
        if not partition_dirs:
            return create_empty_df(self.lake.spark, schema)
        reader = self.lake.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(filesystem.literal, partition_dirs)).select(
            *schema.names
        )

    def register(self, schema: StructType) -> DataFrame:
        """Register the table in the catalog and return it. Later writes refresh the entry."""
        return self.lake.register(self.name, self.location, schema, self.partition_by)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, leaving existing files unchanged."""
        self._write(df, "append")
        self._refresh_catalog()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._overwrite(df, self._partition_folders())

    def replace_partitions(
        self, df: DataFrame, covering: Collection[object] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        ``covering`` lists values of the first partition column to overwrite unconditionally.
        Those partitions are truncated if ``df`` has no rows for them.
        """
        self._overwrite(df, self._partition_folders(covering) if covering else [])

    def _overwrite(self, df: DataFrame, partition_dirs: list[str]) -> None:
        spark = self.lake.spark
        old_files = {
            path: filesystem.find_data_file(spark, path) for path in partition_dirs
        }
        self._write(df, "overwrite")
        # Dynamic overwrite skips partitions with no new rows; truncate any whose old file remains.
        for path, old_file in old_files.items():
            if old_file and filesystem.exists(spark, old_file):
                self._write_no_rows(df, path)
        if not self.partition_by and not self.exists():
            self._write_no_rows(df, self.location)
        self._refresh_catalog()

    def _refresh_catalog(self) -> None:
        catalog = self.lake.spark.catalog
        qualified_name = self.lake.qualified(self.name)
        if catalog.tableExists(qualified_name):
            if self.partition_by:
                catalog.recoverPartitions(qualified_name)
            catalog.refreshTable(qualified_name)

    def _write_no_rows(self, template_df: DataFrame, path: str) -> None:
        schema = template_df.drop(*self.partition_by).schema
        create_empty_df(self.lake.spark, schema).write.parquet(path, mode="overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        partition_by = self.partition_by
        if not partition_by:
            column, value = _SINGLE_PARTITION
            df = df.select("*", F.lit(value).alias(column))
            partition_by = (column,)
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        if self.row_group_rows:
            writer = writer.option("parquet.block.row.count.limit", self.row_group_rows)
        if self.max_file_rows:
            writer = writer.option("maxRecordsPerFile", self.max_file_rows)
        writer.partitionBy(*partition_by).parquet(self.path)

    def _top_folders(self, values: Collection[object] | None) -> list[str]:
        """List the existing top-level partition directories, optionally filtered by ``values``."""
        if not self.exists():
            return []
        if not self.partition_by:
            return [self.location]
        paths = self._subfolders(self.path, self.partition_by[0])
        if values is None:
            return paths
        requested_values = {
            _NULL_PARTITION if value is None else str(value) for value in values
        }
        return [
            path
            for path in paths
            if unquote(path.rpartition("=")[2]) in requested_values
        ]

    def _partition_folders(self, values: Collection[object] | None = None) -> list[str]:
        """List the leaf partition directories under :meth:`_top_folders`."""
        paths = self._top_folders(values)
        for column in self.partition_by[1:]:
            paths = [
                path for parent in paths for path in self._subfolders(parent, column)
            ]
        return paths

    def _subfolders(self, parent: str, partition_column: str) -> list[str]:
        return [
            entry.path
            for entry in filesystem.list_folder(self.lake.spark, parent)
            if entry.is_folder and entry.name.startswith(f"{partition_column}=")
        ]
