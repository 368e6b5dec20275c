"""Collects Spark workload metrics for a block of code from a dedicated event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    jobs: int = 0
    cache_scans: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    most_rows_dealt_to_a_task: int = 0


@contextmanager
def capture_workload_metrics(
    spark: SparkSession, log_dir: Path
) -> Iterator[WorkloadMetrics]:
    """Yield a metrics object that is populated when the ``with`` block exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = WorkloadMetrics()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf = log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        metrics.jobs += event["Event"] == "SparkListenerJobStart"
        if event["Event"] == "SparkListenerStageCompleted":
            scopes = [rdd.get("Scope", "") for rdd in event["Stage Info"]["RDD Info"]]
            metrics.cache_scans += any("InMemoryTableScan" in scope for scope in scopes)
        if task_metrics := event.get("Task Metrics"):
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.rows_written += task_metrics["Output Metrics"]["Records Written"]
            shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.most_rows_dealt_to_a_task = max(
                metrics.most_rows_dealt_to_a_task, shuffle_rows_read
            )
