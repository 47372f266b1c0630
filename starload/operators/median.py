"""Exact medians of groups that are too large to sort in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log,
    shiftright,
    try_divide,
    when,
)

from starload.functions.sales import row_count
from starload.operators.lookup import lookup_join
from starload.operators.scratch import materialize_with_metrics

BINS_PER_LOG_UNIT = 64
BINS_PER_BRACKET = 50_000


def lower_median(
    rows: DataFrame, group_col: str, value_col: str, name: str
) -> DataFrame:
    """Return each non-null group's lower median: rank ceil(n/2) among its n positive values.

    Each pass builds a histogram and narrows to the bin containing the median, until that bin holds
    one distinct value. Only the counts are shuffled. The initial bins are logarithmic, so outliers
    do not widen them, and two passes are enough unless a group has millions of rows.
    """
    values = rows.select(group_col, col(value_col).cast("double").alias("_value"))
    value = col("_value")
    low = col("_low")
    high = col("_high")

    unranked = values.withColumn("_place", lit(None).cast("long"))
    median_bins, num_unresolved = _find_median_bins(
        unranked, group_col, floor(log(value) * BINS_PER_LOG_UNIT)
    )
    while num_unresolved:
        candidates = lookup_join(values, median_bins, [group_col], "inner").filter(
            value.between(low, high)
        )
        linear_bin = floor(try_divide(value - low, high - low) * BINS_PER_BRACKET)
        refined_bin = when(col("_rows") <= BINS_PER_BRACKET, value).otherwise(
            linear_bin
        )
        median_bins, num_unresolved = _find_median_bins(
            candidates, group_col, refined_bin
        )
    return median_bins.select(group_col, low.alias(name))


def _find_median_bins(
    values: DataFrame, group_col: str, bin_expr: Column
) -> tuple[DataFrame, int]:
    """Return each group's bin containing rank ``_place`` (median if null) and the rank within it.

    Also returns how many of these bins still contain multiple distinct values.
    """
    bins = values.groupBy(group_col, "_place", bin_expr.alias("_bin")).agg(
        row_count("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    group_window = Window.partitionBy(group_col)
    median_rank = shiftright(F.sum("_rows").over(group_window) + 1, 1)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_bin")) - col("_rows")
    ranked_bins = bins.withColumn(
        "_place", coalesce("_place", median_rank) - preceding_count
    )
    selected_bins = ranked_bins.filter(col("_place").between(1, col("_rows"))).drop(
        "_bin"
    )
    is_unresolved = col("_low") < col("_high")
    median_bins, metrics = materialize_with_metrics(
        selected_bins, wide=count_if(is_unresolved)
    )
    return median_bins, metrics["wide"]
