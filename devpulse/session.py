"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import threading
import uuid
import warnings
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# None of these settings affect results, including the session time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reduce planning and codegen overhead, which recurs for every iteration or micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Let adaptive query execution size the partitions of cached plans, as it does for uncached ones.
_ADAPTIVE_CACHE = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("devpulse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, for operations that copy the session config during setup."""
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    Clusters must configure it with ``spark.checkpoint.dir``. Local sessions run on one machine,
    so they can fall back to Spark's temporary directory, which is deleted when the session stops.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    is_local = sc.master.startswith("local")
    if checkpoint_dir:
        if checkpoint_dir.startswith("file:") and not is_local:
            warnings.warn(
                f"{checkpoint_dir} must be mounted on every executor", stacklevel=1
            )
        return checkpoint_dir.rstrip("/")
    if not is_local:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return SparkFiles.getRootDirectory()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, safe to delete once the application ends."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/devpulse/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to the shared directory and reading them back.

    The result survives executor loss. Unlike a checkpoint, it also has size statistics,
    so Spark broadcasts it when it is small and applies skew join optimization when it is not.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes. Blocks lost with an executor are recomputed."""
    with temporary_settings(rows.sparkSession, _ADAPTIVE_CACHE):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
