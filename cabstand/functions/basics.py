"""Basic column expressions shared by the other modules."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def sum_of(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return all_of(F.col(name).isNotNull() for name in names)


def array_literal(values: Sequence[object], element_type: str = "double") -> Column:
    """Build an array literal, sent to the JVM in one call; ``lit`` makes several per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(to_column(number)) < float("inf")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, truncating towards zero; ``/`` would cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def percentage(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimal places.

    Integer arithmetic keeps this exact: with doubles, 23 out of 160 gives 14.37 instead of 14.38.
    """
    count = to_column(count).cast("long")
    total = to_column(total).cast("long")
    return integer_divide(count * 20_000 + total, total * 2) / 100
