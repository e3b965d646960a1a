"""As-of joins, neighbour counts and peak concurrency, computed without pairwise event joins.

Events are pre-aggregated per timestamp and then processed in time buckets, so neither a hot key
nor a large number of duplicate rows ends up in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.basics import all_not_null, integer_divide
from cabstand.functions.wallclock import (
    DAY,
    HOUR,
    MINUTE,
    date_of,
    floor_to,
    from_micros,
    to_micros,
)
from cabstand.operators.joins import broadcast_if_small, materialize_lookup
from cabstand.operators.running import with_running_total
from cabstand.storage.scratch import checkpoint, checkpoint_to_parquet

# Each key and hour is salted into enough buckets to stay below this row count.
_ROWS_PER_BUCKET = 2**20


def with_next_event(
    df: DataFrame,
    id_cols: Sequence[str],
    after: tuple[str, str],
    event: tuple[str, str],
    rows_per_bucket: int = _ROWS_PER_BUCKET,
) -> DataFrame:
    """Return ``id_cols``, ``after`` and the ``next_event`` time, using a forward as-of self-join.

    ``after`` and ``event`` are the (key, time) columns of each side; a row is excluded from a side
    if either is null. The next event is the first with the same key at a strictly later time, or
    null. Each hour is processed independently, using only the earliest event from later hours.
    """

    def build_endpoint(key_col: str, time_col: str, is_event: bool) -> Column:
        hour = integer_divide(to_micros(time_col), HOUR)
        event_time = F.when(F.lit(is_event), F.col(time_col))
        return F.struct(
            F.col(key_col).alias("_key"),
            hour.alias("_hour"),
            event_time.alias("_event"),
        )

    endpoints = F.array(
        build_endpoint(*after, is_event=False), build_endpoint(*event, is_event=True)
    )
    bucket_keys = ["_key", "_hour"]
    is_event = F.col("_event").isNotNull()
    endpoint_counts = checkpoint_to_parquet(
        df.select(F.inline(endpoints))
        .dropna(subset=bucket_keys)
        .groupBy(*bucket_keys, "_event")
        .count()
    )

    key_window = Window.partitionBy("_key").orderBy(F.desc("_hour"))
    first_later_event = F.min("_event").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    required_salts = F.ceil(F.sum(F.when(~is_event, F.col("count"))) / rows_per_bucket)
    hourly_stats = checkpoint(
        endpoint_counts.groupBy(*bucket_keys)
        .agg(F.min("_event").alias("_event"), required_salts.alias("_lanes"))
        .withColumn("_event", first_later_event)
    )
    skewed_hours = broadcast_if_small(
        hourly_stats.filter(F.col("_lanes") > 1).drop("_event")
    )

    events = (
        endpoint_counts.drop("count")
        .unionByName(hourly_stats.drop("_lanes"))
        .filter(is_event)
    )
    probe_rows = df.filter(all_not_null(*after)).select(
        *id_cols, *after, F.inline(F.array(endpoints[0]))
    )
    num_salts = F.coalesce("_lanes", F.lit(1))
    probe_salt = F.array(F.pmod(F.xxhash64(*id_cols), num_salts))
    salts = F.when(is_event, F.sequence(F.lit(0), num_salts - 1)).otherwise(probe_salt)
    # Probe rows sort before events with the same timestamp, so only strictly later events match.
    asof_window = Window.partitionBy(*bucket_keys, "_lane").orderBy(
        F.desc("time"), is_event
    )
    return (
        probe_rows.unionByName(events, allowMissingColumns=True)
        .join(skewed_hours, bucket_keys, "left")
        .withColumn("_lane", F.explode(salts))
        .withColumn("time", F.coalesce("_event", after[1]))
        .withColumn("next_event", F.min("_event").over(asof_window))
        .filter(~is_event)
        .select(*id_cols, *after, "next_event")
    )


def count_neighbours(
    df: DataFrame, key_cols: Sequence[str], time_col: str, radius: int
) -> DataFrame:
    """Count the ``events`` per key and timestamp, and the ``neighbours`` of each such event.

    A neighbour is another row with the same key at most ``radius`` microseconds away. Timestamps
    near a bucket boundary are replicated to the adjacent bucket, to count only as neighbours.
    """
    bucket_width = max(HOUR, 20 * radius)
    ts = F.col("_micros")
    buckets = F.sequence(
        integer_divide(ts - radius, bucket_width),
        integer_divide(ts + radius, bucket_width),
    )
    event_counts = (
        df.groupBy(*key_cols, to_micros(time_col).alias("_micros"))
        .agg(F.count("*").alias("events"))
        .withColumn("_slice", F.explode(buckets))
    )

    # Spark recomputes a sliding frame for every row, but evaluates an expanding one in one pass.
    window = Window.partitionBy(*key_cols, "_slice").orderBy(ts)
    count_to_end = F.sum("events").over(
        window.rangeBetween(Window.unboundedPreceding, radius)
    )
    count_before = F.sum("events").over(
        window.rangeBetween(Window.unboundedPreceding, -radius - 1)
    )
    return (
        event_counts.withColumn(
            "neighbours", count_to_end - F.coalesce(count_before, F.lit(0)) - 1
        )
        .filter(F.col("_slice") == integer_divide(ts, bucket_width))
        .select(*key_cols, "events", "neighbours")
    )


def daily_peak_concurrency(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return the ``peak`` concurrency and its earliest ``time`` for each ``date`` on which an
    interval starts. Intervals are half-open, [start, end), and must not be empty.

    Starts and ends are first aggregated per minute to find the few minutes that could contain
    a day's peak. Only those are then scanned at full timestamp resolution.
    """
    ts, change = F.col("at"), F.col("change")
    endpoints = [
        F.struct(to_micros(time_col).alias("at"), F.lit(delta).alias("change"))
        for time_col, delta in [(start_col, 1), (end_col, -1)]
    ]
    deltas = intervals.select(F.inline(F.array(*endpoints))).withColumn(
        "minute", floor_to(ts, MINUTE)
    )
    candidate_minutes = materialize_lookup(_find_candidate_peak_minutes(deltas))

    # Add a zero delta at midnight, in case concurrency peaks at the very start of the day.
    midnights = candidate_minutes.filter(F.col("minute") == F.col("day"))
    zero_deltas = midnights.withColumns({"at": F.col("day"), "change": F.lit(0)})
    concurrency = F.col("level_before") + F.sum(change).over(
        Window.partitionBy("minute").orderBy(ts)
    )
    peak = F.min(F.struct((-F.col("level")).alias("negated"), ts))
    return (
        deltas.join(candidate_minutes, "minute")
        .unionByName(zero_deltas)
        .groupBy("day", "minute", "level_before", ts)
        .agg(F.sum(change).alias("change"))
        .withColumn("level", concurrency)
        .groupBy(date_of(from_micros("day")).alias("date"))
        .agg((-peak["negated"]).alias("peak"), from_micros(peak["at"]).alias("time"))
    )


def _find_candidate_peak_minutes(deltas: DataFrame) -> DataFrame:
    """Return each day's first minute and the minutes with enough starts to reach its peak."""
    minute = F.col("minute")
    day = F.col("day")
    starts = F.col("starts")
    minute_counts = deltas.groupBy(minute, floor_to(minute, DAY).alias("day")).agg(
        F.count_if(F.col("change") > 0).alias("starts"), F.sum("change").alias("change")
    )
    minute_and_midnight = F.array(
        F.struct(minute, starts, "change"),
        F.struct(
            day.alias("minute"), F.lit(0).alias("starts"), F.lit(0).alias("change")
        ),
    )
    minutes = checkpoint(
        minute_counts.select(day, F.inline(minute_and_midnight))
        .groupBy(day, minute)
        .agg(F.sum(starts).alias("starts"), F.sum("change").alias("change"))
    )
    day_window = Window.partitionBy(day)
    concurrency_before = F.col("level_before")
    can_reach_peak = concurrency_before + starts >= F.max("running_total").over(
        day_window
    )
    is_candidate = (F.sum(starts).over(day_window) > 0) & (
        can_reach_peak | (minute == day)
    )
    return (
        with_running_total(minutes, "change", [], ["minute"], slice_by=day)
        .withColumn("level_before", F.col("running_total") - F.col("change"))
        .withColumn("contends", is_candidate)
        .filter("contends")
        .select(day, minute, concurrency_before)
    )
