"""Infer the types of CSV columns that were read as strings, and cast them.

The expressions are written as SQL, which reaches the JVM in one call however wide the table is.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cabstand.functions.csv_text import NULL_MARKERS
from cabstand.operators.frames import split_codegen_stage

_INTEGER, _NUMBER, _TIME, _DATE, _TRUTH, _TEXT = (2**bit for bit in range(6))

# Candidate types in order of preference, each with a bitmask of the value types it accepts.
_CANDIDATE_TYPES = (
    (DoubleType(), 0),
    (LongType(), _INTEGER),
    (DoubleType(), _INTEGER | _NUMBER),
    (DateType(), _DATE),
    (TimestampNTZType(), _DATE | _TIME),
    (BooleanType(), _TRUTH),
)

_TYPE_PATTERNS = {
    _INTEGER: r"[-+]?[0-9]{1,19}",
    _NUMBER: r"(?i)[-+]?((\d++\.?\d*+|\.\d++)(e[-+]?\d++)?|inf|infinity)|nan",
    _TIME: r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?",
    _DATE: r"\d{4}-\d\d-\d\d",
    _TRUTH: r"(?i)true|false",
}
# A value that matches its pattern may still be out of range.
_CAST_TYPES = {_INTEGER: "bigint", _TIME: "timestamp_ntz", _DATE: "date"}

# In these SQL templates, $ is a placeholder for the column.
_IS_MISSING = f"$ IS NULL OR $ IN {NULL_MARKERS}"
_ENDS_IN_DIGIT = "ascii(substr($, -1)) BETWEEN 48 AND 57"
# Checks that a value fits a given type without widening. These are far cheaper than the regexes.
_FAST_PATH_CHECKS = {
    _TEXT: "true",
    _NUMBER: f"{_ENDS_IN_DIGIT} AND try_cast($ AS double) IS NOT NULL",
    _INTEGER: f"{_ENDS_IN_DIGIT} AND NOT contains($, '.') AND try_cast($ AS bigint) IS NOT NULL",
    _TIME: "octet_length($) = 19 AND try_cast($ AS timestamp_ntz) IS NOT NULL",
}

_SAMPLE_ROWS = 500
_COLUMNS_PER_METHOD = 3


def infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest type that holds all of each column's values, or double if it has none.

    The first rows give an initial guess, so nearly all other values need only a fast-path check.
    """
    sample_rows = df.head(_SAMPLE_ROWS)
    sample_masks = [
        _infer_type_mask({row[i] for row in sample_rows})
        for i in range(len(df.columns))
    ]
    type_flags = _apply_templates(
        df, [_build_type_check_template(mask) for mask in sample_masks]
    )
    scan_masks = type_flags.selectExpr(
        *[f"bit_or({name})" for name in type_flags.columns]
    ).first()

    schema = StructType()
    for name, sample_mask, scan_mask in zip(
        df.columns, sample_masks, scan_masks, strict=True
    ):
        compatible_types = (
            dtype
            for dtype, mask in _CANDIDATE_TYPES
            if not (sample_mask | (scan_mask or 0)) & ~mask
        )
        schema.add(name, next(compatible_types, StringType()))
    return schema


def cast_fields(
    df: DataFrame, schema: StructType, keep_text_markers: bool
) -> DataFrame:
    """Cast string columns to the schema's types. A value that cannot be cast fails the job."""

    def build_cast_template(field: StructField) -> str:
        if isinstance(field.dataType, StringType):
            return "$" if keep_text_markers else f"if({_IS_MISSING}, NULL, $)"
        value_expr = "$"
        sql_type = field.dataType.simpleString()
        if isinstance(field.dataType, IntegralType):
            value_expr = r"if(contains($, '.'), regexp_replace($, r'\.0*\z', ''), $)"
        label = re.sub(r"\W", " ", field.name)
        error_expr = f"raise_error('{label} is no {sql_type}: ' || $)"
        return f"if({_IS_MISSING}, NULL, coalesce(try_cast({value_expr} AS {sql_type}), {error_expr}))"

    return _apply_templates(df, [build_cast_template(field) for field in schema]).toDF(
        *schema.names
    )


def _infer_type_mask(values: set[str | None]) -> int:
    def infer_type_flag(value: str) -> int:
        matches = (
            flag
            for flag, pattern in _TYPE_PATTERNS.items()
            if re.fullmatch(pattern, value, re.ASCII)
        )
        return next(matches, _TEXT)

    return sum({infer_type_flag(value) for value in values - {None, *NULL_MARKERS}})


def _build_type_check_template(known_mask: int) -> str:
    """Build a SQL template for a value's type flag, or 0 if it adds nothing to ``known_mask``."""
    fast_path = next(
        (check for flag, check in _FAST_PATH_CHECKS.items() if flag & known_mask),
        "false",
    )
    cases = [
        rf"WHEN $ RLIKE r'\A({pattern})\z' "
        f"AND try_cast($ AS {_CAST_TYPES.get(flag, 'string')}) IS NOT NULL THEN {flag}"
        for flag, pattern in _TYPE_PATTERNS.items()
    ]
    return f"CASE WHEN {_IS_MISSING} OR ({fast_path}) THEN 0 {' '.join(cases)} ELSE {_TEXT} END"


def _apply_templates(df: DataFrame, templates: Sequence[str]) -> DataFrame:
    """Evaluate one template per column, in batches small enough for the JVM to JIT-compile."""
    names = [f"field_{i}" for i in range(len(templates))]
    result = df.toDF(*names)
    for start in range(0, len(names), _COLUMNS_PER_METHOD):
        exprs = list(names)
        for i in range(start, min(start + _COLUMNS_PER_METHOD, len(names))):
            exprs[i] = f"{templates[i]} AS $".replace("$", names[i])
        result = split_codegen_stage(result.selectExpr(*exprs))
    return result
