"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from starload import files
from starload.operators.figures import observe_metrics

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_session_folders: dict[tuple[str, str], str] = {}
_SESSION_FOLDERS_LOCK = Lock()


def scratch_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the checkpoint directory, deleted on exit."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _SESSION_FOLDERS_LOCK:
        if cache_key not in _session_folders:
            _session_folders[cache_key] = files.create_temp_dir(spark, checkpoint_dir)
    return _session_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``scratch_folder``."""
    return f"{scratch_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate lineage and get accurate size stats."""
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and also return its row count (``rows``) and the named ``metrics``."""
    df, observation = observe_metrics(df, metrics)
    return materialize(df), observation.get


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes instead of waiting for garbage collection.

    A chain of materialized steps then only needs enough local disk for its largest step.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
