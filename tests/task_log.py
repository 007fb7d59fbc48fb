"""Collect per-task read and write metrics from a Spark event log scoped to a block of test code."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Task row counts: file input (``scanned``), shuffle read (``received``), output (``written``)."""

    scanned: int
    received: int
    written: int


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for the tasks run in the block."""
    tasks = []
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_bytes().splitlines())
    for metrics in filter(None, (event.get("Task Metrics") for event in events)):
        tasks.append(
            Task(
                metrics["Input Metrics"]["Records Read"],
                metrics["Shuffle Read Metrics"]["Total Records Read"],
                metrics["Output Metrics"]["Records Written"],
            )
        )
