"""Collect task-level scan and shuffle metrics from Spark's event log."""

import json
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path


class JobMetrics:
    """Metrics derived from the events of the jobs that ran inside a ``recording`` block."""

    def __init__(self):
        self.events = []

    def tasks(self):
        return [event for event in self.events if event.get("Task Metrics")]

    def rows_shuffled(self) -> int:
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"] for task in self.tasks()
        )
        return sum(metrics["Shuffle Records Written"] for metrics in write_metrics)

    def bytes_shuffled(self) -> int:
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"] for task in self.tasks()
        )
        return sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)

    def busiest_task(self) -> int:
        """Return the maximum number of shuffle records read by a single task."""
        read_metrics = (
            task["Task Metrics"]["Shuffle Read Metrics"] for task in self.tasks()
        )
        return max(metrics["Total Records Read"] for metrics in read_metrics)

    def rows_scanned(self, folder: str) -> int:
        """Return the number of rows scanned from files whose location contains ``folder``."""
        totals = defaultdict(int)
        scan_accumulator_ids = set()
        nodes = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        while nodes:
            node = nodes.pop()
            nodes += node["children"]
            if folder in node["metadata"].get("Location", ""):
                accumulator_ids = {
                    metric["name"]: metric["accumulatorId"]
                    for metric in node["metrics"]
                }
                scan_accumulator_ids.add(accumulator_ids["number of output rows"])
        for task in self.tasks():
            for accumulator in task["Task Info"]["Accumulables"]:
                if accumulator["ID"] in scan_accumulator_ids:
                    totals[accumulator["ID"]] += int(accumulator["Update"])
        return sum(totals.values())


@contextmanager
def recording(spark, folder: Path):
    """Write an event log to a new ``folder`` and yield a ``JobMetrics`` populated on exit."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = JobMetrics()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    metrics.events = [
        json.loads(line) for line in (folder / "events").read_text().splitlines()
    ]
