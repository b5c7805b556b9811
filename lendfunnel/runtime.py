"""Helpers for Spark sessions, scratch storage, caching, checkpointing and concurrent jobs."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lendfunnel.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Allows adaptive query execution (AQE) to resize the partitions of cached DataFrames too.
_ADAPTIVE_CACHE_CONF_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SETTINGS_LOCK = threading.RLock()


def build_session(app_name: str = "lendfunnel") -> SparkSession:
    """Get or create the session for CLI jobs. Cluster size and memory come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Enlarge the codegen cache: a refresh generates several hundred classes, many repeatedly.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .getOrCreate()
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Folder(spark, _get_checkpoint_root(spark)).temporary(prefix)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> Folder:
    """Return the folder at ``output_dir``, or a new scratch folder if none is given."""
    return (
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, prefix)
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_root(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config for a call that captures it, such as starting a stream."""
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


@contextmanager
def persisted(rows: DataFrame) -> Iterator[None]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage.

    A background thread starts warming the cache while the block is still planning its queries.
    If that fails, the same error surfaces in the block's own action.
    """
    spark = rows.sparkSession
    with configured(
        spark,
        {_ADAPTIVE_CACHE_CONF_KEY: spark.conf.get(_ADAPTIVE_CACHE_CONF_KEY, "true")},
    ):
        rows.persist()
    try:
        with ThreadPoolExecutor(1) as pool:
            pool.submit(inheritable_thread_target(spark)(rows.isEmpty))
            yield
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so new jobs overlap with straggler tasks."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendfunnel-"))
    return sc.getCheckpointDir()
