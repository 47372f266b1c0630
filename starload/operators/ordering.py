"""Global row numbers, ranks and running totals without a single-partition sort.

Rows are range-partitioned by the sort order. Each partition is counted or summed independently,
then offset by the total of the preceding partitions. Only the per-partition totals are collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from starload.operators.lookup import lookup_join
from starload.operators.scratch import materialize_with_metrics

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
ROW_POSITION_BITS = 33
ONE_RANGE_ROWS = 100_000


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, num_rows: int | None = None
) -> DataFrame:
    """Add a global 1-based row number, regardless of partitioning. ``order_by`` must have no ties.

    If ``num_rows`` is given and small enough for one partition, range partitioning and
    materialization are skipped.
    """
    position = monotonically_increasing_id().bitwiseAND(2**ROW_POSITION_BITS - 1) + 1
    if num_rows is not None and num_rows <= ONE_RANGE_ROWS:
        return (
            df.coalesce(1)
            .sortWithinPartitions(*order_by)
            .withColumn(output_col, position)
        )
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    offset_df = _with_range_offsets(sorted_df.withColumn("_place", position), lit(1))
    return offset_df.select(
        *df.columns, (zeroifnull("_before") + col("_place")).alias(output_col)
    )


def with_descending_rank(
    df: DataFrame, value_col: str, key_col: str, output_col: str
) -> DataFrame:
    """Add a global rank by descending ``value_col``, with gaps after ties and null for null values.

    The unique ``key_col`` distributes tied rows across partitions, so any number of rows may tie.
    """
    numbered = with_row_number(df, [desc_nulls_last(value_col), key_col], "_number")
    ranks = numbered.groupBy(value_col).agg(F.min("_number").alias(output_col))
    return lookup_join(numbered.drop("_number"), ranks, [value_col]).select(
        *df.columns, output_col
    )


def with_running_total(
    df: DataFrame, order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row, and the ``grand_total``.

    ``order_by`` must have no ties. Sums ignore nulls, and are null if all their inputs are null.
    """
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = coalesce(col("_before") + col("_within"), "_before", "_within")
    return (
        _with_range_offsets(df.repartitionByRange(*order_by), value)
        .withColumn("_within", F.sum(value).over(running_window))
        .select(*df.columns, running_total.alias(output_col), "grand_total")
    )


def _with_range_offsets(partitioned: DataFrame, value: Column) -> DataFrame:
    """Add the partition ID (``_range``), its offset (``_before``) and the ``grand_total``.

    The offset is the sum of ``value`` over preceding partitions. Range boundaries are sampled, so
    the rows are materialized before being read twice.
    """
    tagged = partitioned.withColumn("_range", spark_partition_id())
    materialized, metrics = materialize_with_metrics(
        tagged, last=F.max("_range"), total=F.sum(value)
    )
    totals = materialized.groupBy("_range").agg(F.sum(value).alias("total"))

    offsets = [None]
    if metrics["last"]:
        total_by_range = dict(totals.dropna().collect())
        for range_id in range(metrics["last"]):
            offset = offsets[-1]
            offsets.append(
                (offset or 0) + total_by_range[range_id]
                if range_id in total_by_range
                else offset
            )
    sum_cols = {
        "_before": get(lit(offsets), "_range"),
        "grand_total": lit(metrics["total"]),
    }
    sum_type = totals.schema["total"].dataType
    return materialized.withColumns(
        {name: column.cast(sum_type) for name, column in sum_cols.items()}
    )
