"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.sources import filesystem

# A materialized table is never recomputed, so its shuffle files can be cleaned up immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Spark's minimum split size is 4 MB, so below this threshold at least half of the cores would be idle.
_SMALL_SCAN_BYTES_PER_CORE = 2 << 20

_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedlens-"))
    return sc.getCheckpointDir()


@cache
def _get_app_scratch_dir(spark: SparkSession, parent: str) -> str:
    scratch_dir = f"{parent.rstrip('/')}/feedlens-{uuid4().hex}"
    filesystem.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is deleted when the application or :func:`scratch_scope` exits."""
    path = f"{_get_app_scratch_dir(spark, get_checkpoint_dir(spark))}/{uuid4().hex}"
    _scope.get([]).append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and gives Spark accurate size statistics for planning later joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _scratch_paths[materialized] = path
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if path := _scratch_paths.pop(df, None):
            filesystem.remove_folder(df.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch directories created inside a ``with`` block when it exits.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    outer_paths, scope_paths = _scope.get([]), []

    def materialize_in_outer_scope(rows: DataFrame) -> DataFrame:
        materialized = materialize(rows)
        outer_paths.append(scope_paths.pop())
        return materialized

    token = _scope.set(scope_paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _scope.reset(token)
        for path in scope_paths:
            filesystem.remove_folder(spark, path)


def materialize_measuring(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows in the same pass."""
    materialized, metrics = materialize_measuring(rows, row_count=F.count("*"))
    return materialized, metrics["row_count"]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark SQL settings for the duration of a ``with`` block."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to be split across the cluster, to parallelize expensive per-row work.

    Large inputs are returned unchanged, so any shuffle is small.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_in_bytes(df) <= num_cores * _SMALL_SCAN_BYTES_PER_CORE
        else df
    )
