"""Collect row counts and other metrics during a write, avoiding a second pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation

from starload.functions.sales import row_count

Aggregates = Mapping[str, Column]


def observe_metrics(
    df: DataFrame, metrics: Aggregates | None = None
) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an Observation of its row count (``rows``) and ``metrics``, set on write.

    No shuffle may follow: Spark counts a retried task exactly once only in a job's final stage.
    """
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in (metrics or {}).items()]
    return df.observe(observation, row_count("rows"), *metric_cols), observation
