"""Compare a query's result with that of its SQL definition."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cabstand.sources.dataset import TABLE_NAMES

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(
    data_dir: str, tables: Sequence[str] = TABLE_NAMES
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with the tables in ``data_dir``.

    The tables are materialized because DuckDB relies on Parquet min/max statistics, which omit NaN.
    """
    connection = duckdb.connect()
    for name in tables:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, tables: Sequence[str] = TABLE_NAMES
) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    connection = connect(data_dir, tables)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    column_info = connection.execute("DESCRIBE expected").fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in column_info
    ]
    assert result_df.dtypes == expected_dtypes

    actual = _sort_table(result_df.toArrow())
    expected = _sort_table(pa.table(connection.sql("FROM expected")))
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if not actual[name].equals(expected[name].cast(actual[name].type)):
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            for i, pair in enumerate(pairs):
                assert _values_match(*pair), [
                    table.slice(i, 1).to_pylist() for table in (actual, expected)
                ]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error does not reorder rows."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.take(
        pc.sort_indices(table, [(name, "ascending") for name in sort_columns])
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11)
    return actual == expected
