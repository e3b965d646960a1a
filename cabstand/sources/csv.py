"""Read plain or gzipped CSV files as typed rows, or as numbered lines for validation."""

import gzip
import io
import logging
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cabstand.errors import SourceError
from cabstand.operators.csv_types import cast_fields, infer_schema
from cabstand.operators.frames import create_local_df
from cabstand.schemas import FILE_LINE
from cabstand.sources.positions import assign_line_numbers, with_split_metadata
from cabstand.storage import filesystem, scratch

log = logging.getLogger(__name__)

# Number of rows per batch when loading a CSV file.
BATCH_ROWS = 100_000

# Archives up to this size are validated in task memory; each larger one needs a separate job.
_ARCHIVE_BYTES_IN_MEMORY = 128 * 2**20


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
    keep_text_markers: bool = False,
) -> DataFrame:
    """Read CSV files with a header, failing on the first malformed record or corrupt archive.

    All headers must list the same columns (case-insensitive); by default, Spark would mislabel
    mismatched ones. Without a schema, names are lower-cased and types are inferred from all
    records. "NA" and "N/A" are read as null, except in string columns when ``keep_text_markers``
    is set. ``multi_line`` allows line breaks in quoted fields, but makes files non-splittable.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
        multiLine=multi_line,
    )
    path = filesystem.literal(path)
    columns = (
        schema.names if schema else [name.lower() for name in reader.csv(path).columns]
    )
    raw_df = reader.csv(
        path, StructType([StructField(name, StringType()) for name in columns])
    )
    return cast_fields(raw_df, schema or infer_schema(raw_df), keep_text_markers)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List a folder's files regardless of extension, or the path itself if it is a file."""
    if filesystem.is_file(spark, path):
        return [path]
    return [
        entry.path
        for entry in filesystem.list_folder(spark, path)
        if not entry.is_folder
    ]


@contextmanager
def open_lines(spark: SparkSession, paths: Sequence[str]) -> Iterator[DataFrame]:
    """Yield text files as a DataFrame of ``file_name``, ``line_no`` and ``raw_line``.

    The DataFrame is only valid inside the ``with`` block. Gzip is not splittable, so each archive
    is decompressed once and staged as temporary Parquet that later steps can read in parallel.
    Every file appears in the result: an empty file as a single empty line, and a corrupt archive
    as a single null line.
    """
    file_names = [_file_name(path) for path in paths]
    if not file_names or len(set(file_names)) < len(file_names):
        raise SourceError("expected one or more files with different names")

    with scratch.temporary_folder(spark, "lines") as staging_dir:
        staged_df, corrupt_paths = _stage_lines(spark, paths, staging_dir)
        lines = assign_line_numbers(staged_df)
        placeholder_rows = [
            (_file_name(path), 1, None if path in corrupt_paths else "")
            for path in paths
        ]
        placeholders = create_local_df(spark, placeholder_rows, FILE_LINE)
        files_with_lines = lines.select("file_name").distinct()
        unmatched_placeholders = scratch.checkpoint(
            placeholders.join(files_with_lines, "file_name", "left_anti")
        )
        yield lines.unionByName(unmatched_placeholders)


def _stage_lines(
    spark: SparkSession, paths: Sequence[str], staging_dir: str
) -> tuple[DataFrame, set[str]]:
    """Stage the lines of all readable files; return them and the paths of corrupt archives."""

    def stage_files(source_paths: Sequence[str], target_path: str) -> DataFrame:
        tagged_df = with_split_metadata(_read_text(spark, source_paths))
        tagged_df.write.parquet(target_path)
        return spark.read.schema(tagged_df.schema).parquet(target_path)

    try:
        return stage_files(paths, f"{staging_dir}/all"), set()
    except Py4JJavaError:
        corrupt_paths = _find_corrupt_archives(
            spark, [path for path in paths if path.endswith(".gz")]
        )
        if not corrupt_paths:
            raise
    log.warning("cannot unpack %s", ", ".join(sorted(corrupt_paths)))
    return (
        stage_files(
            [path for path in paths if path not in corrupt_paths],
            f"{staging_dir}/sound",
        ),
        corrupt_paths,
    )


def _find_corrupt_archives(
    spark: SparkSession, archive_paths: Sequence[str]
) -> set[str]:
    """Find corrupt archives in parallel. Spark's reader can only fail on them or ignore them."""

    def can_decompress(content: bytes) -> bool:
        try:
            gzip.open(io.BytesIO(content)).seek(0, io.SEEK_END)
        except (OSError, EOFError, zlib.error):
            return False
        return True

    @F.arrow_udf("boolean")
    def is_valid_gzip(contents: pa.Array) -> pa.Array:
        return pa.array(
            [can_decompress(content.as_py()) for content in contents], pa.bool_()
        )

    files = spark.read.format("binaryFile").load(
        [filesystem.literal(path) for path in archive_paths]
    )
    fits_in_memory = F.col("length") <= _ARCHIVE_BYTES_IN_MEMORY
    corrupt_files = (
        files.filter(fits_in_memory & ~is_valid_gzip("content"))
        .select("path")
        .collect()
    )
    large_files = files.filter(~fits_in_memory).select("path").collect()
    corrupt_files += [
        row for row in large_files if not _is_readable_archive(spark, row.path)
    ]
    corrupt_names = {_file_name(row.path) for row in corrupt_files}
    return {path for path in archive_paths if _file_name(path) in corrupt_names}


def _is_readable_archive(spark: SparkSession, archive_path: str) -> bool:
    try:
        _read_text(spark, [archive_path]).count()
    except Py4JJavaError as error:
        if "FAILED_READ_FILE.NO_HINT" not in error.java_exception.toString():
            raise
        return False
    return True


def _read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    reader = spark.read.option("ignoreCorruptFiles", False)
    return reader.text([filesystem.literal(path) for path in paths])


def _file_name(path: str) -> str:
    return path.rpartition("/")[2]
