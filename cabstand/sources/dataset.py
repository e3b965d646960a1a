"""Access to a dataset folder, which holds the Parquet tables read by the built-in queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand import schemas
from cabstand.operators.zones import with_zones
from cabstand.storage import filesystem
from cabstand.storage.lake import Lake

# Streams process a backlog in micro-batches of this size, so a restart reprocesses only one.
STREAM_BATCH_BYTES = 2**40

_DECLARED_SCHEMAS = {
    "trips": schemas.TRIP_WITH_POSITION,
    "trip_reissues": schemas.VERSIONED_TRIP,
    "trip_csv_lines": schemas.FILE_LINE,
    "taxi_zone": schemas.ZONE,
    "zone_csv_lines": schemas.TEXT_LINE,
    "load_runs": schemas.LOAD_RUN,
}

TABLE_NAMES = (*_DECLARED_SCHEMAS, "legacy_trips")


@dataclass(frozen=True)
class Dataset:
    """Tables stored as ``<name>.parquet`` files or folders; only those being read must exist."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        reader = self.spark.read
        if name in _DECLARED_SCHEMAS:
            reader = reader.schema(_DECLARED_SCHEMAS[name])
        return reader.parquet(filesystem.literal(self.path(name)))

    def stream(
        self, name: str, batch_bytes: int | None = STREAM_BATCH_BYTES
    ) -> DataFrame:
        """Read a table as a stream that also picks up files added later.

        If ``batch_bytes`` is None, all available data is processed in one micro-batch.
        """
        reader = self.spark.readStream.schema(_DECLARED_SCHEMAS[name])
        if batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # The streaming file source rejects a single file, but accepts a glob that matches one.
        return reader.parquet(f"{filesystem.literal(self.folder)}/{{{name}}}.parquet")

    def register(self, name: str, lake: Lake, schema: StructType | None = None) -> str:
        """Register a table, or a subset of its columns, in a lake's namespace without copying it.

        Returns the qualified table name.
        """
        lake.register(name, self.path(name), schema or self.read(name).schema)
        return lake.qualified(name)

    def trips(self) -> DataFrame:
        """Read the trips from the monthly files, each with its ``source_file`` and ``file_row``."""
        return self.read("trips")

    def joined_trips(self) -> DataFrame:
        """Read the trips joined to their pickup and drop-off zone names."""
        return with_zones(self.trips(), self.zones())

    def reissues(self) -> DataFrame:
        """Read the full snapshots of republished monthly files, versioned by ``issued_at``."""
        return self.read("trip_reissues")

    def legacy_trips(self) -> DataFrame:
        """Read trips from older monthly files, whose column types differ from the current ones."""
        return self.read("legacy_trips")

    def csv_lines(self) -> DataFrame:
        """Read the numbered lines of the CSV trip files."""
        return self.read("trip_csv_lines")

    def zones(self) -> DataFrame:
        """Read the current zone lookup table. Its ids may be duplicated or missing."""
        return self.read("taxi_zone")

    def zone_lines(self) -> DataFrame:
        """Read the numbered lines of the latest zone lookup CSV."""
        return self.read("zone_csv_lines")

    def load_runs(self) -> DataFrame:
        """Read the run history of the scheduled monthly load, one row per attempt."""
        return self.read("load_runs")
