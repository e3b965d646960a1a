"""Process Spark's Arrow batches with NumPy in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.llm.arrays import lengths_to_offsets, chunk_by_weight
from cabstand.llm.columns import unique_column_name, text_or_empty

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2**20

_BYTES_PER_ROW = 64
_MATRIX_ROWS_PER_BATCH = 4096


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``CHUNK_BYTES`` without splitting any text (a string or ID list)."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    return chunk_by_weight(
        length_fn(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, CHUNK_BYTES
    )


def list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.Array:
    """Split flat values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists to a matrix; the inverse of :func:`matrix_to_lists`."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def with_arrow_columns(
    df: DataFrame,
    compute_fn: Callable[..., Sequence],
    schema_ddl: str,
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` using an Arrow UDF, replacing any with the same names.

    ``compute_fn`` receives a chunk of ``text`` and of each extra column as Arrow arrays, and
    returns one sequence per output column. All other columns stay in the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for chunk_slice in iter_chunk_slices(inputs[0]):
                results = compute_fn(*(values[chunk_slice] for values in inputs))
                yield pa.record_batch(
                    list(results), schema=arrow_schema
                ).to_struct_array()

    result_col = unique_column_name(df, "result")
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a downstream filter.
    result_df = df.withColumn(
        result_col, evaluate.asNondeterministic()(F.struct(text, *extra_cols))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def summarise_partitions(
    df: DataFrame,
    summarise_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
    *extra_cols: str,
) -> DataFrame:
    """Compute partial results per partition for Spark to aggregate.

    ``summarise_fn`` receives the chunks of one partition, containing ``text`` and ``extra_cols``,
    and yields batches as one sequence per output column.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        )
        for results in summarise_fn(chunks):
            yield pa.record_batch(list(results), schema=arrow_schema)

    return df.select(text_or_empty().alias("text"), *extra_cols).mapInArrow(
        evaluate, schema
    )


def sum_matrices(
    df: DataFrame,
    matrix_fn: Callable[[Iterator[pa.Array]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Build a fixed-shape matrix from each partition's texts and return the element-wise sum.

    Spark aggregates by row index, so the driver collects only the total, regardless of the number
    of partitions.
    """
    width = shape[1]

    def iter_nonzero_rows(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        matrix = matrix_fn(chunk["text"] for chunk in chunks).astype(
            np.float32, copy=False
        )
        nonzero_indices = np.flatnonzero(matrix.any(axis=1))
        for start in range(0, len(nonzero_indices), _MATRIX_ROWS_PER_BATCH):
            row_indices = nonzero_indices[start : start + _MATRIX_ROWS_PER_BATCH]
            yield row_indices, matrix_to_lists(matrix[row_indices])

    sums = F.array(*[F.sum(F.col("values")[index]) for index in range(width)])
    summed_rows = (
        summarise_partitions(df, iter_nonzero_rows, "number long, values array<float>")
        .groupBy("number")
        .agg(sums.cast("array<float>").alias("values"))
        .toArrow()
    )
    total = np.zeros(shape, np.float32)
    total[summed_rows["number"].to_numpy()] = lists_to_matrix(
        summed_rows["values"], width
    )
    return total


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` into small tables without splitting any group.

    Each table is yielded with its rows' group IDs. The caller must ensure group sizes are bounded.
    """
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        rows_per_slice = max(1, len(batch) * 4 * CHUNK_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_slice):
            table = pa.Table.from_batches(
                [*pending_batches, batch.slice(start, rows_per_slice)]
            )
            group_ids = _group_ids(table, keys)
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            if last_group_start:
                yield table[:last_group_start], group_ids[:last_group_start]
            pending_batches = table[last_group_start:].to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, _group_ids(table, keys)


def _group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any([np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0)
    return lengths_to_offsets(key_changed)
