"""Load downloaded files into a dataset folder for use by the predefined queries."""

from pyspark.sql import DataFrame

from cabstand.operators.zone_records import parse_zone_lookup
from cabstand.schemas import TEXT_LINE
from cabstand.sources import csv
from cabstand.sources.dataset import Dataset
from cabstand.sources.parquet import TripFolder


def build_dataset(
    dataset: Dataset, parquet_folder: str, zone_file: str, csv_folder: str | None = None
) -> None:
    """Write the trip, zone and CSV line tables. Fails if any of them already exists."""
    spark = dataset.spark

    def write_table(name: str, df: DataFrame) -> None:
        df.write.parquet(dataset.path(name))

    write_table("trips", TripFolder(spark, parquet_folder).read_positioned())
    with csv.open_lines(spark, [zone_file]) as lines:
        write_table("zone_csv_lines", lines.select(*TEXT_LINE.names))
        write_table("taxi_zone", parse_zone_lookup(lines).zones)
    if csv_folder is not None:
        with csv.open_lines(spark, csv.list_files(spark, csv_folder)) as lines:
            write_table("trip_csv_lines", lines)
