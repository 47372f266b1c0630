"""File utilities for table storage, on any file system that Spark is configured to use."""

import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Moves are I/O-bound, so large commits run them concurrently.
MOVES_PER_THREAD, MOST_THREADS = 16, 32


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path with its scheme, independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any path."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_parquet(spark: SparkSession, folder: str) -> list[str]:
    """Return the relative paths of the Parquet files in a directory and its partitions."""
    paths = []
    for name in list_names(spark, folder):
        if "=" in name:
            paths += [
                f"{name}/{subpath}"
                for subpath in list_parquet(spark, f"{folder}/{name}")
            ]
        elif name.endswith(".parquet"):
            paths.append(name)
    return paths


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if the path already exists."""
    temp_path = f"{path}.{uuid4().hex}.tmp"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a fully written file or directory, failing if the destination already exists."""
    fs, source_path = _get_fs_and_path(spark, path)
    _, target_path = _get_fs_and_path(spark, destination)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(destination)


def move_all(
    spark: SparkSession, moves: Mapping[str, str], agenda: str, spare: str
) -> None:
    """Move files, first recording the moves in a write-ahead log at ``agenda`` for crash recovery.

    ``spare`` must be an unused path prefix; the log is archived to ``<spare>.moves`` at the end.
    """
    create_text(spark, agenda, json.dumps({**moves, agenda: f"{spare}.moves"}))
    finish_moves(spark, agenda)


def finish_moves(spark: SparkSession, agenda: str) -> None:
    """Apply the pending moves in the write-ahead log at ``agenda``, if it exists.

    Parquet files are moved concurrently. Once they are all in place, the rest are moved in order.
    """
    if not exists(spark, agenda):
        return
    fs, _ = _get_fs_and_path(spark, agenda)
    path_class = _get_path_class(spark)
    moves = json.loads(read_text(spark, agenda))

    def move_if_pending(path: str) -> None:
        target_path = path_class(moves[path])
        if not fs.exists(target_path) and not fs.rename(path_class(path), target_path):
            raise OSError(f"cannot move {path} to {moves[path]}")

    for folder in {destination.rpartition("/")[0] for destination in moves.values()}:
        fs.mkdirs(path_class(folder))
    data_files = [path for path in moves if path.endswith(".parquet")]
    with ThreadPoolExecutor(
        min(len(data_files) // MOVES_PER_THREAD + 1, MOST_THREADS)
    ) as pool:
        list(pool.map(move_if_pending, data_files))
    for path in moves:
        if not path.endswith(".parquet"):
            move_if_pending(path)


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{parent}/starload-{uuid4().hex}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def _get_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
