"""Running totals, row numbers and exact percentiles within groups of any size.

A plain window sorts each group in a single task, which fails once one route or file holds a
third of the table. Here each group is split into consecutive buckets that are summed in parallel,
and a second, small window over the bucket totals computes each bucket's starting offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.basics import ColumnOrName, to_column, integer_divide

ROWS_PER_BUCKET = 2**16

_BUCKETS_PER_DOUBLING = 64


def position_bucket(position: ColumnOrName) -> Column:
    """Return the bucket index for rows ordered by a unique position, such as a line number."""
    return integer_divide(to_column(position), ROWS_PER_BUCKET)


def with_running_total(
    df: DataFrame,
    value: ColumnOrName,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    """Add ``running_total``, the sum of ``value`` up to and including each row, and
    ``group_total``.

    ``slice_by`` assigns rows to buckets and must be non-decreasing in ``order_cols``. Neither it
    nor ``group_cols`` may be null.
    """
    bucketed = df.withColumn("_slice", slice_by)
    bucket_keys = [*group_cols, "_slice"]

    group_window = Window.partitionBy(*group_cols)
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *bucket_keys,
            (F.sum("_sum").over(group_window.orderBy("_slice")) - F.col("_sum")).alias(
                "_start"
            ),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )

    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = (F.col("_start") + F.sum(value).over(running_window)).alias(
        "running_total"
    )
    return bucketed.join(offsets, bucket_keys).select(
        *df.columns, running_total, "group_total"
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    """Add a zero-based row number per group. See :func:`with_running_total` for the arguments."""
    numbered = with_running_total(df, F.lit(1), group_cols, order_cols, slice_by)
    return numbered.select(*df.columns, (F.col("running_total") - 1).alias(output_col))


def exact_percentiles(
    df: DataFrame,
    value: ColumnOrName,
    group_cols: Sequence[str],
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles of a positive value, with each group's ``value_count``.

    ``percentiles`` maps output columns to percentages. Of n ascending values, the pth percentile is
    the one at position ceil(p * n / 100), with no interpolation or approximation.
    """
    histogram = df.groupBy(*group_cols, to_column(value).alias("_value")).count()
    log_bucket = F.coalesce(F.floor(F.log2("_value") * _BUCKETS_PER_DOUBLING), F.lit(0))
    cumulative_counts = with_running_total(
        histogram, "count", group_cols, ["_value"], log_bucket
    )

    def get_percentile(percent: int) -> Column:
        reaches_rank = F.col("running_total") * 100 >= F.col("group_total") * percent
        return F.min(F.when(reaches_rank, F.col("_value")))

    return cumulative_counts.groupBy(*group_cols).agg(
        F.max("group_total").alias("value_count"),
        *[get_percentile(percent).alias(name) for name, percent in percentiles.items()],
    )
