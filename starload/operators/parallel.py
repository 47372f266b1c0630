"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run ``funcs`` concurrently and return their results. Errors are raised after all finish."""
    with ThreadPoolExecutor(max(len(funcs), 1)) as pool:
        # Each thread needs its own copy of the caller's job group and scheduler pool properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order."""
    return run_in_parallel(spark, *(partial(func, item) for item in items))
