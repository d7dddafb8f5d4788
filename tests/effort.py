"""Collect Spark task input, shuffle and output metrics for a code block from the event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

METRICS = {
    "read": ("Input Metrics", "Records Read"),
    "shuffled": ("Shuffle Write Metrics", "Shuffle Records Written"),
    "shuffled_bytes": ("Shuffle Write Metrics", "Shuffle Bytes Written"),
    "written": ("Output Metrics", "Records Written"),
}


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of task metrics, populated on exit. Only the enclosed block is logged."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    totals = Counter()
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(
        json.loads, (folder / "events").read_text(encoding="utf-8").splitlines()
    ):
        if task := event.get("Task Metrics"):
            totals.update(
                {name: task[group][metric] for name, (group, metric) in METRICS.items()}
            )
