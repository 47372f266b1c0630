"""Inspect a DataFrame's size estimates and query plan without executing it."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Measured as compressed Parquet; the in-memory hash table is about ten times larger.
MAX_HASH_JOIN_BYTES_PER_TASK = 16 * 2**20


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the auto broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition of ``df`` fits in task memory, assuming no skew."""
    return _estimate_size_bytes(
        df
    ) <= MAX_HASH_JOIN_BYTES_PER_TASK * get_shuffle_partitions(df.sparkSession)


def get_input_bytes(df: DataFrame) -> int:
    """Return the total input file size. Unlike the plan estimate, it is not inflated by joins."""
    return sum(
        map(
            _get_plan_size_bytes,
            _scala_seq_to_list(df._jdf.queryExecution().analyzed().collectLeaves()),
        )
    )


def is_simple_file_scan(df: DataFrame) -> bool:
    """Return whether the plan contains only file scans, filters, projections and unions."""

    def is_simple_plan(plan: JavaObject) -> bool:
        is_simple_node = plan.nodeName() in (
            "LogicalRelation",
            "Filter",
            "Project",
            "Union",
        )
        return is_simple_node and all(
            map(is_simple_plan, _scala_seq_to_list(plan.children()))
        )

    return is_simple_plan(df._jdf.queryExecution().optimizedPlan())


def _estimate_size_bytes(df: DataFrame) -> int:
    return _get_plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def _get_plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _scala_seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]
