"""Small helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return create_local_df(spark, [], schema.toNullable())


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a short list (e.g. file names), using Arrow to avoid Python tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    label_col: str,
    schema: StructType,
) -> DataFrame:
    """Union zero or more tables with the same schema, adding each table's key as ``label_col``."""
    tables = tables or {"": create_empty_df(spark, schema)}
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in tables.items()
    )


def partition_values(df: DataFrame, partition_col: str) -> list[object]:
    """Collect the distinct values of a low-cardinality partition column, such as a month."""
    return [row[0] for row in df.select(partition_col).distinct().collect()]


def split_codegen_stage(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing downstream operators into a separate generated method.

    Whole-stage codegen fuses operators into one Java method. The JVM does not JIT-compile methods
    over 8,000 bytes, so they run several times slower. A generator starts a new method.
    """
    return df.withColumn("_once", F.explode(F.array(F.lit(0)))).drop("_once")
