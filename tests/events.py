"""Capture query plans and task metrics for a block of code from the Spark event log."""

import json
from collections import Counter
from contextlib import contextmanager


class QueryEventLog:
    """Plan nodes and aggregated metrics for every executed query."""

    def __init__(self):
        self.nodes = []
        self.tasks = []
        self._totals = Counter()

    def add(self, event):
        stack = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        while stack:
            self.nodes.append(stack.pop())
            stack += self.nodes[-1]["children"]
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            self.tasks.append(event["Task Metrics"])
            for metric in event["Task Info"]["Accumulables"]:
                if metric.get("Metadata") == "sql":
                    self._totals[metric["ID"]] += int(metric["Update"])

    def scanned_rows(self, path):
        """Return the number of rows read by scans whose location contains ``path``."""
        scans = [
            node for node in self.nodes if path in node["metadata"].get("Location", "")
        ]
        metrics = [metric for node in scans for metric in node["metrics"]]
        accumulator_ids = {
            m["accumulatorId"] for m in metrics if m["name"] == "number of output rows"
        }
        return sum(self._totals[id_] for id_ in accumulator_ids)

    def shuffled_rows(self):
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self.tasks
        )

    def shuffled_bytes(self):
        """Return the uncompressed size of the shuffled data in bytes."""
        shuffles = [node for node in self.nodes if node["nodeName"] == "Exchange"]
        metrics = [metric for node in shuffles for metric in node["metrics"]]
        accumulator_ids = {
            m["accumulatorId"] for m in metrics if m["name"] == "data size"
        }
        return sum(self._totals[id_] for id_ in accumulator_ids)

    def operators(self):
        return " ".join({node["nodeName"] for node in self.nodes})


@contextmanager
def recorded(spark, folder):
    """Yield a :class:`QueryEventLog` that is populated on exit. ``folder`` must not exist yet."""
    folder.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    event_log = QueryEventLog()
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener_args = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *listener_args, conf, context.hadoopConfiguration()
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(60_000)
    context.addSparkListener(listener)
    try:
        yield event_log
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as log_file:
        for line in log_file:
            event_log.add(json.loads(line))
