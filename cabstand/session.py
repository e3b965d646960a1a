"""Spark session creation and configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Results do not depend on these settings: every job also runs in an externally created session.
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Trip files compress well, so even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Iterative and streaming jobs run the same plans repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Sorting or grouping this many full trip rows takes about 200 MB, so a task does not spill.
DEFAULT_ROWS_PER_TASK = 2**19
ROWS_PER_TASK_SETTING = "spark.cabstand.task.rows"

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``.

    The JVMs are set to UTC because JDBC converts timestamps using the JVM's default time zone.
    """
    builder = SparkSession.builder.appName("cabstand").config(
        "spark.executorEnv.TZ", "UTC"
    )
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    time_zone = spark._jvm.java.util.TimeZone
    time_zone.setDefault(time_zone.getTimeZone("UTC"))
    return spark


def is_jvm_utc(spark: SparkSession) -> bool:
    """Return whether the driver JVM's default time zone is UTC."""
    time_zone = spark._jvm.java.util.TimeZone.getDefault()
    return time_zone.getRawOffset() == 0 and not time_zone.useDaylightTime()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate number of full trip rows one task may hold in memory."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, None) or DEFAULT_ROWS_PER_TASK)


def get_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that respects :func:`get_rows_per_task` and uses every core."""
    return max(
        row_count // get_rows_per_task(spark) + 1, spark.sparkContext.defaultParallelism
    )


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block, one thread at a time."""
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
