"""Helpers for building, combining and repartitioning DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    from_json,
    inline,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from starload.operators.sizes import (
    get_parallelism,
    get_input_bytes,
    get_shuffle_partitions,
)

COPIES_PER_RUN = 10_000
MIN_SPLIT_BYTES = 4 * 2**20
SKETCHES_PER_CORE = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], columns: StructType
) -> DataFrame:
    """Build a small DataFrame from a plan literal, which unlike a list needs no Python worker."""
    rows_json = json.dumps([dict(zip(columns.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(columns)))
    )


def empty_frame(spark: SparkSession, columns: StructType) -> DataFrame:
    """Create an empty, typed DataFrame whose joins and unions the optimizer can eliminate."""
    return literal_frame(spark, [], columns).limit(0)


def with_columns_computed_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace expensive columns, evaluating each once however often it is referenced.

    The optimizer inlines a regular column's expression into every filter that references it.
    Wrapping the columns in a generator prevents this.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, inline(array(values)))


def aggregate_by_sorting(
    rows: DataFrame, names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``names`` and compute sort-based aggregates, such as min/max of strings or structs.

    A hash is prepended to the grouping keys so the sort compares one number instead of whole rows.
    """
    return (
        rows.groupBy(xxhash64(*names).alias("_hash"), *names)
        .agg(*aggregates)
        .drop("_hash")
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input too small to split across all cores, before expensive per-row work."""
    num_tasks = get_parallelism(rows.sparkSession)
    return (
        rows.repartition(num_tasks)
        if get_input_bytes(rows) < num_tasks * MIN_SPLIT_BYTES
        else rows
    )


def coalesce_for_sketches(rows: DataFrame) -> DataFrame:
    """Coalesce partitions before an aggregation that produces one sketch per task.

    One task merges all of a group's sketches, so their count should scale with cluster size
    rather than input size.
    """
    spark = rows.sparkSession
    return rows.coalesce(
        SKETCHES_PER_CORE * max(get_parallelism(spark), get_shuffle_partitions(spark))
    )


def diff_row_counts(rows: DataFrame, other_rows: DataFrame, name: str) -> DataFrame:
    """Return rows whose counts differ, with the count in ``rows`` minus ``other_rows`` as ``name``.

    Summing +1 for one side and -1 for the other requires only a single shuffle.
    """
    signed = rows.withColumn(name, lit(1)).unionByName(
        other_rows.withColumn(name, lit(-1))
    )
    return (
        signed.groupBy(*rows.columns)
        .agg(F.sum(name).alias(name))
        .filter(col(name) != 0)
    )


def find_new_rows(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in ``seen``.

    Spark's ``subtract`` joins first, which takes two shuffles and sends all duplicates to one task.
    """
    combined = rows.withColumn("_seen", lit(False)).unionByName(
        seen.withColumn("_seen", lit(True))
    )
    deduped = combined.groupBy(*rows.columns).agg(bool_or("_seen").alias("_seen"))
    return deduped.filter(~col("_seen")).drop("_seen")


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the positive count in its ``copies`` column, then drop that column.

    Large counts are split into chunks exploded by different tasks; other rows are not shuffled.
    """
    is_large = col(copies) > COPIES_PER_RUN
    remaining_copies = explode(sequence(copies, lit(1), lit(-COPIES_PER_RUN)))
    chunks = rows.filter(is_large).withColumn(copies, remaining_copies)
    repartitioned = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *rows.columns
    )
    copy_indices = sequence(lit(1), least(copies, lit(COPIES_PER_RUN)))
    repeated = (
        rows.filter(~is_large)
        .unionByName(repartitioned)
        .withColumn("_copy", explode(copy_indices))
    )
    return repeated.drop(copies, "_copy")
