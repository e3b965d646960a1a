"""Parse the numbered lines of CSV trip files into validated, typed trips.

Input columns are ``file_name``, ``line_no`` and ``raw_line``. Empty lines are ignored; a file's
first non-empty line is its header, and the rest are records, split at every comma and not trimmed.
Files are validated by aggregating over their lines, so even a large file is spread over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from cabstand.functions import csv_text
from cabstand.functions.basics import array_literal
from cabstand.operators.frames import split_codegen_stage
from cabstand.operators.joins import materialize_lookup
from cabstand.schemas import FILE_VALIDATION_RESULT, TRIP, TRIP_COLUMNS

CSV_SUFFIX_PATTERN = r"\.csv(?:\.gz)?\z"

_HEADER = ",".join(TRIP_COLUMNS)
_RECORD_PATTERN = ",".join(csv_text.field_pattern(field.dataType) for field in TRIP)


def is_non_empty_line() -> Column:
    """Check whether a line is non-empty. Whitespace-only lines count as non-empty."""
    return F.col("raw_line") != ""


def split_fields() -> Column:
    """Split a line at every comma."""
    return F.split("raw_line", ",", -1)


def is_valid_record() -> Column:
    """Check whether a line has exactly one valid field for each trip column."""
    return csv_text.matches(F.col("raw_line"), _RECORD_PATTERN)


def first_invalid_column() -> Column:
    """Return the name of the first trip column with an invalid value, in a line of 19 fields."""
    patterns = [csv_text.field_pattern(field.dataType) for field in TRIP[:-1]]
    prefix_pattern = "".join(f"(?:{pattern}," for pattern in patterns) + ")?" * len(
        patterns
    )
    num_valid_fields = F.regexp_count(
        F.regexp_extract("raw_line", prefix_pattern, 0), F.lit(",")
    )
    return F.get(array_literal(TRIP_COLUMNS, "string"), num_valid_fields)


def with_trip_columns(
    df: DataFrame, record_col: str, keep_text_markers: bool = False
) -> DataFrame:
    """Add the trip columns parsed from ``record_col``, which must hold a valid record or null.

    Null markers become null. With ``keep_text_markers``, "NA" and "N/A" are kept in string columns.
    """

    def parse_column(field: StructField) -> Column:
        if keep_text_markers and isinstance(field.dataType, StringType):
            return csv_text.nullify_markers(F.col(field.name), ("",))
        return csv_text.parse_field(F.col(field.name), field.dataType)

    return (
        split_codegen_stage(df.withColumn("_fields", F.split(record_col, ",", -1)))
        .withColumns({name: F.get("_fields", i) for i, name in enumerate(TRIP_COLUMNS)})
        .select(*df.columns, *[parse_column(field).alias(field.name) for field in TRIP])
    )


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line`` and whether it lists the trip columns (``header_ok``)."""
    raw_line = F.col("raw_line")
    line_no = F.col("line_no")
    matches_header = (F.octet_length(raw_line) == len(_HEADER)) & (
        F.lower(raw_line) == _HEADER
    )
    header_line = F.min(F.when(is_non_empty_line(), line_no))
    header_ok = F.coalesce(
        F.min(F.when(matches_header, line_no)) == header_line, F.lit(False)
    )
    return lines.groupBy("file_name").agg(
        header_line.alias("header_line"), header_ok.alias("header_ok")
    )


def extract_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the records of the given files, joined with the columns of ``files``.

    ``files`` has one row per file, with at least ``file_name`` and ``header_line``.
    """
    return lines.join(materialize_lookup(files), "file_name").filter(_is_record())


def validate_files(lines: DataFrame) -> DataFrame:
    """Validate each file as a whole; only files with the verdict ``ok`` may be loaded.

    The other verdicts, in order of precedence: ``bad_name``, ``bad_archive`` (the reader emitted a
    null line in place of the contents), ``bad_header`` and ``bad_record``.
    """
    bad_line = F.when(_is_record() & ~is_valid_record(), F.col("line_no"))
    verdict = (
        F.when(~F.col("file_name").rlike(CSV_SUFFIX_PATTERN), "bad_name")
        .when(F.bool_or(F.col("raw_line").isNull()), "bad_archive")
        .when(~F.col("header_ok"), "bad_header")
        .when(F.count("bad_line") > 0, "bad_record")
        .otherwise("ok")
    )
    return (
        lines.join(materialize_lookup(get_file_headers(lines)), "file_name")
        .withColumn("bad_line", bad_line)
        .groupBy("file_name", "header_line", "header_ok")
        .agg(
            F.count_if(_is_record()).alias("record_count"),
            F.count("bad_line").alias("bad_records"),
            F.min("bad_line").alias("first_bad_line"),
            verdict.alias("verdict"),
        )
        .select(*FILE_VALIDATION_RESULT.names, "header_line")
    )


def get_rejected_files(validation_results: DataFrame) -> DataFrame:
    """Return the files that failed :func:`validate_files`, with the rejection reason."""
    return validation_results.filter(F.col("verdict") != "ok").select(
        *FILE_VALIDATION_RESULT.names
    )


def get_accepted_files(validation_results: DataFrame) -> DataFrame:
    """Return the files that passed :func:`validate_files`."""
    return validation_results.filter(F.col("verdict") == "ok")


def parse_accepted_trips(
    lines: DataFrame, validation_results: DataFrame, keep_text_markers: bool = False
) -> DataFrame:
    """Parse the records of accepted files into trip columns, keeping the validation columns."""
    accepted_records = extract_records(lines, get_accepted_files(validation_results))
    return with_trip_columns(accepted_records, "raw_line", keep_text_markers)


def _is_record() -> Column:
    return is_non_empty_line() & (F.col("line_no") > F.col("header_line"))
