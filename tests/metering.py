"""Collect a job's physical plans and task metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    """Executed physical plans and per-task shuffle read and write metrics."""

    plans: list[str]
    rows_sent: list[int]
    rows_received: list[int]
    bytes_sent: list[int]


def collect_job_metrics(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> JobMetrics:
    """Run ``job``, writing its event log to ``log_dir``, and return the parsed metrics."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()

    events = [
        json.loads(line) for line in (log_dir / "events").read_text().splitlines()
    ]
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return JobMetrics(
        [plan for event in events if (plan := event.get("physicalPlanDescription"))],
        [
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ],
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics],
        [
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        ],
    )
