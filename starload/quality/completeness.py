"""Completeness checks across layers: row count reconciliation, date gaps and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, to_date, trunc, when

from starload.functions.dates import (
    as_date_id,
    day_number,
    has_valid_date_id,
    is_above_watermark,
)
from starload.functions.sales import row_count, sum_or_zero
from starload.operators.frames import union_all
from starload.operators.scratch import materialize


def reconcile_record_counts(
    source: DataFrame,
    bronze: DataFrame,
    fact: DataFrame,
    dim_date: DataFrame,
    watermark: str,
) -> DataFrame:
    """Count each layer's rows per date_id and classify bronze as ok, surplus, pending or short."""
    fact_counts = fact.groupBy("dim_date_key").agg(row_count("fact_rows"))
    layer_counts = {
        "source_rows": source.groupBy("date_id").agg(row_count("source_rows")),
        "bronze_rows": bronze.groupBy("date_id").agg(row_count("bronze_rows")),
        "fact_rows": fact_counts.join(dim_date, "dim_date_key", "left"),
    }
    count_diff = col("source_rows") - col("bronze_rows")
    status = (
        when(count_diff == 0, "ok")
        .when(count_diff < 0, "surplus")
        .when(is_above_watermark(watermark), "pending")
        .otherwise("short")
    )
    return (
        union_all(layer_counts.values())
        .groupBy("date_id")
        .agg(*(sum_or_zero(name).alias(name) for name in layer_counts))
        .withColumn("status", status)
    )


def find_date_gaps(bronze: DataFrame, source: DataFrame) -> DataFrame:
    """Return the gaps between bronze's first and last valid dates, with their source row counts."""
    bronze_dates = bronze.select("date_id").distinct().withColumn("copied", lit(True))
    source_counts = source.groupBy("date_id").agg(row_count("rows"))
    daily_counts = (
        union_all([bronze_dates, source_counts])
        .groupBy(when(has_valid_date_id(), day_number()).alias("day"))
        .agg(F.max("copied").alias("copied"), sum_or_zero("rows").alias("rows"))
    )
    # An unpartitioned window is safe: one row per day number, of which there are only 100,000.
    day_window = Window.orderBy("day")
    day = col("day")
    running_total = col("rows_through")
    return (
        daily_counts.withColumn("rows_through", F.sum("rows").over(day_window))
        .filter(col("copied") & day.isNotNull())
        .select(
            as_date_id(day + 1).alias("first_date_id"),
            as_date_id(lead(day).over(day_window) - 1).alias("last_date_id"),
            (lead(day).over(day_window) - day - 1).alias("missing_dates"),
            (lead(running_total - col("rows")).over(day_window) - running_total).alias(
                "source_rows"
            ),
        )
        .filter(col("missing_dates") > 0)
    )


def count_late_arrivals(source: DataFrame) -> DataFrame:
    """Count the rows a nightly extract would have missed, per source system and arrival month.

    A row is late if its valid date_id is at or below the maximum received on earlier days.
    ``max_lookback`` is the lookback window, in days, needed to capture all late rows.
    """
    arrival_date = to_date("inserted_at").alias("arrival")
    arrivals = materialize(
        source.filter(has_valid_date_id())
        .groupBy("source_system", arrival_date, day_number().alias("day"))
        .agg(row_count("rows"), F.sum("revenue").alias("revenue"))
    )
    # An unpartitioned window is safe: one row per calendar day.
    prior_days_window = Window.orderBy("arrival").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_max = arrivals.groupBy("arrival").agg(F.max("day").alias("newest"))
    watermarks = daily_max.select(
        "arrival", F.max("newest").over(prior_days_window).alias("mark")
    )

    lookback = col("mark") - col("day") + 1
    is_late = lookback > 0
    return (
        arrivals.join(watermarks, "arrival")
        .groupBy("source_system", trunc("arrival", "month").alias("arrival_month"))
        .agg(
            F.sum("rows").alias("row_count"),
            sum_or_zero("rows", is_late).alias("late_rows"),
            sum_or_zero("revenue", is_late).alias("late_revenue"),
            F.max(when(is_late, lookback)).alias("max_lookback"),
        )
    )
