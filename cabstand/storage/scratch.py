"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

The directory is accessible to every executor, so its contents survive executor loss.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cabstand.storage import filesystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, configuring one in the warehouse if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        checkpoint_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/cabstand-scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(label: str) -> str:
    """Generate a unique directory, namespace or table name prefixed with ``label``."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(label)}"


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Create a directory under ``parent`` or the checkpoint directory, and delete it on exit."""
    temp_dir = f"{parent or get_checkpoint_dir(spark)}/{unique_name(label)}"
    fs, hadoop_path = filesystem.resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet for compression and column pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.literal(path))


def checkpoint_iteration(state_df: DataFrame) -> DataFrame:
    """Checkpoint an iterative algorithm's state and discard the optimizer's size estimate.

    A plain checkpoint keeps the estimate, and every join multiplies it: after a dozen iterations
    the estimate has millions of digits and query planning takes longer than execution.
    """
    spark = state_df.sparkSession
    jdf = checkpoint(state_df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
