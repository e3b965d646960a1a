"""Publish named Parquet objects, each a directory of part files, with one distributed write."""

import re
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.frames import create_empty_df, partition_values
from cabstand.storage import filesystem, scratch

_MAX_CONCURRENT_OBJECTS = 16


def publish_objects(
    df: DataFrame, name_column: str, names: Collection[str], root: str, area: str
) -> None:
    """Write each named object's rows to its own path under ``root``. Names start with ``area``.

    One job stages all objects, so a staging failure publishes nothing. New objects are then moved
    into place. Existing objects are overwritten only if their rows differ, so reruns are cheap.
    """
    spark = df.sparkSession
    output_dir = f"{root.rstrip('/')}/{area}"

    def read_objects(paths: list[str]) -> DataFrame:
        reader = spark.read.schema(df.schema).option("recursiveFileLookup", True)
        escaped_paths = map(filesystem.literal, paths)
        return (
            reader.parquet(*escaped_paths)
            if paths
            else create_empty_df(spark, df.schema)
        )

    target_paths = {
        name: f"{output_dir}/{_escape_path_segment(name.removeprefix(f'{area}/'))}"
        for name in names
    }
    with scratch.temporary_folder(spark, "_staging", output_dir) as staging_dir:
        staging_df = df.withColumn("object", F.col(name_column))
        staging_df.write.partitionBy("object").parquet(staging_dir, mode="append")
        staged_paths = {
            unquote(entry.name.removeprefix("object=")): entry.path
            for entry in filesystem.list_folder(spark, staging_dir)
        }
        existing_paths = {
            entry.path for entry in filesystem.list_folder(spark, output_dir)
        }
        existing_names = {
            name for name, path in target_paths.items() if path in existing_paths
        }
        changed_names = existing_names and _find_changed_objects(
            read_objects([target_paths[name] for name in existing_names]),
            read_objects(
                [staged_paths[name] for name in existing_names & staged_paths.keys()]
            ),
            name_column,
        )

        def publish_object(name: str) -> None:
            if name in staged_paths and name not in existing_names:
                filesystem.move(spark, staged_paths[name], target_paths[name])
            elif name in changed_names or name not in existing_names:
                object_df = read_objects(
                    [staged_paths[name]] if name in staged_paths else []
                )
                object_df.write.parquet(target_paths[name], mode="overwrite")

        with ThreadPoolExecutor(_MAX_CONCURRENT_OBJECTS) as pool:
            list(pool.map(publish_object, target_paths))


def _find_changed_objects(
    old_df: DataFrame, new_df: DataFrame, name_column: str
) -> set[str]:
    """Return the names of objects whose order-independent checksums (sums of row hashes) differ.

    Null indicators are included in each row hash because ``xxhash64`` skips nulls.
    """
    row_hash = F.xxhash64(*old_df.columns, *map(F.isnull, old_df.columns)).cast(
        "decimal(28,0)"
    )
    hashes_df = new_df.select(name_column, row_hash).union(
        old_df.select(name_column, -row_hash)
    )
    diff_df = (
        hashes_df.toDF("name", "hash")
        .groupBy("name")
        .agg(F.sum("hash").alias("balance"))
    )
    return set(partition_values(diff_df.filter(F.col("balance") != 0), "name"))


def _escape_path_segment(name: str) -> str:
    """Percent-encode characters that cause path traversal, hidden files or invalid Hadoop paths."""
    return re.sub(
        r"^[_.]|[/:\\]|%(?=[0-9A-F]{2})", lambda match: f"%{ord(match[0]):02X}", name
    )
