"""Join helpers: size-checked broadcasts, many-to-many skew joins and null-safe join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cabstand.functions.basics import all_of, quoted_column, sum_of
from cabstand.storage.scratch import checkpoint

# Maximum in-memory size of a broadcast table.
MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_FIELD = 16


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Broadcast the smaller side of a join only if its estimated size is within ``max_bytes``.

    Otherwise fall back to a sort-merge join, where adaptive query execution (AQE) handles skew.
    """
    return (
        F.broadcast(lookup)
        if fits_broadcast(lookup, max_bytes)
        else lookup.hint("merge")
    )


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Checkpoint an expensive lookup to compute it once, then apply :func:`broadcast_if_small`."""
    return broadcast_if_small(checkpoint(lookup))


def broadcast_if_few_rows(lookup: DataFrame, row_count: int) -> DataFrame:
    """Like :func:`broadcast_if_small`, for a numeric table with a known row count."""
    is_small = row_count * len(lookup.columns) * _BYTES_PER_FIELD <= MAX_BROADCAST_BYTES
    return F.broadcast(lookup) if is_small else lookup


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether the estimated decoded size of ``df`` is within ``max_bytes``.

    File sizes are unreliable, since Parquet can compress repeated values a thousandfold.
    """
    sizes = [
        _estimate_decoded_bytes(quoted_column(field.name), field.dataType)
        for field in df.schema
    ]
    return (df.select(F.sum(sum_of(sizes))).first()[0] or 0) <= max_bytes


def _estimate_decoded_bytes(value: Column, dtype: DataType) -> Column:
    base_size = F.lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        size = base_size + F.octet_length(value)
    elif isinstance(dtype, StructType):
        size = sum_of(
            _estimate_decoded_bytes(value[field.name], field.dataType)
            for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        size = F.aggregate(
            value,
            base_size,
            lambda acc, x: acc + _estimate_decoded_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, MapType):
        size = _estimate_decoded_bytes(F.map_keys(value), ArrayType(dtype.keyType))
        size += _estimate_decoded_bytes(F.map_values(value), ArrayType(dtype.valueType))
    else:
        return base_size
    return F.coalesce(size, base_size)


def block_skew_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], tile_rows: int = 1024
) -> DataFrame:
    """Inner-join two DataFrames, spreading keys that are skewed on both sides over many tasks.

    Each key's rows are salted into blocks of about ``tile_rows``, and each pair of blocks is joined
    separately. AQE would not split such a key, since its input is small. Both sides are read
    twice.
    """
    join_keys = list(join_keys)

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(
            F.ceil(F.count("*") / tile_rows).alias(count_col)
        )

    block_counts = materialize_lookup(
        count_blocks(left, "_left").join(count_blocks(right, "_right"), join_keys)
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(block_counts, join_keys)
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), salt_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .repartition(num_partitions, *join_keys, "_left", "_right")
        )

    salted = salt_and_replicate(left, "_left", "_right"), salt_and_replicate(
        right, "_right", "_left"
    )
    return (
        salted[0]
        .join(salted[1].hint("merge"), [*join_keys, "_left", "_right"])
        .drop("_left", "_right")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, keeping one copy of each key column."""
    right_keys = {name: f"_right_{name}" for name in join_keys}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {name: F.coalesce(name, right_keys[name]) for name in join_keys}
        )
    return joined.drop(*right_keys.values())
