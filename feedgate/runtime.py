"""Helpers for Spark sessions, shared scratch storage and concurrent jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from feedgate.sources.storage import Storage

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The JVM does not JIT-compile larger methods, which codegen can produce when parsing wide feeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load compiles more stages than the default cache holds, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("feedgate")
    return builder.config(map={**SESSION_DEFAULTS, **(overrides or {})}).getOrCreate()


def session_with_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Return a new session with the same SQL config plus ``overrides``. ``spark`` is unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(name) != value:
            new_session.conf.set(name, value)
    return new_session


def session_with_task_size_limit(
    spark: SparkSession, total_bytes: int, max_task_bytes: int
) -> SparkSession:
    """Return a new session that caps file and shuffle partitions at about ``max_task_bytes``.

    A larger input (``total_bytes``) then produces more tasks instead of larger ones.
    """
    conf = spark._jsparkSession.sessionState().conf()
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        "spark.sql.files.maxPartitionBytes": min(
            conf.filesMaxPartitionBytes(), max_task_bytes
        ),
        "spark.sql.shuffle.partitions": max(
            conf.numShufflePartitions(), total_bytes // max_task_bytes + 1
        ),
        advisory_size_key: min(
            parse_bytes(spark.conf.get(advisory_size_key)), max_task_bytes
        ),
    }
    return session_with_conf(
        spark, {name: str(value) for name, value in overrides.items()}
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    Every executor can reach it and it outlives any of them. Only a local session without the
    setting falls back to a temporary folder of the machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedgate-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Storage(spark, checkpoint_dir).make_temporary_folder(
        checkpoint_dir, f"feedgate-{purpose}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    accurate size statistics.
    """
    spark = rows.sparkSession
    folder = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_split(rows: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    """Materialize ``rows`` in one pass and return the true and false partitions of ``flag_col``."""
    spark = rows.sparkSession
    folder = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.partitionBy(flag_col).parquet(folder)
    names = Storage(spark, folder).names(folder)
    schema = rows.drop(flag_col).schema
    return tuple(
        spark.read.schema(schema).parquet(
            *(f"{folder}/{name}" for name in names if name == partition)
        )
        for partition in (f"{flag_col}=true", f"{flag_col}=false")
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a Spark job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small tables do not wait for large ones."""
    items = list(items)
    if len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
