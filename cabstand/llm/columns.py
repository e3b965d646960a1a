"""Column expressions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(F.col(name)), F.lit(""))


def digest(value: Column) -> Column:
    """Return the SHA-256 hash of a string, truncated to 128 bits."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def row_key() -> Column:
    """Build a document key from both id and text, since ids may be null or duplicated.

    Unlike a hash of the text alone, this avoids skew when many documents have the same text.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return digest(F.concat_ws(":", doc_id, "text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_preserving_columns(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame], *required_cols: str
) -> DataFrame:
    """Apply a filter that adds its own columns, and return the input columns unchanged.

    ``filter_fn`` receives ``required_cols`` plus a struct column holding the original row.
    """
    return filter_fn(
        docs.select(F.struct("*").alias("original"), *required_cols)
    ).select("original.*")
