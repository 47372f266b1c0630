"""Daily arrival metrics and anomaly detection per source system."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofweek,
    explode,
    isnotnull,
    isnull,
    percentile,
    sequence,
    to_date,
    when,
)

from starload.functions.dates import as_date_id, day_number, has_valid_date_id
from starload.functions.sales import any_null, row_count, sum_or_zero
from starload.operators.frames import union_all
from starload.operators.scratch import materialize

BASELINE_WEEKS = 8
MIN_BASELINE_WEEKS = 4
# A count is anomalous if it exceeds reference * factor + margin. The margin prevents false alerts
# from random variation in low-volume systems.
ANOMALY_FACTOR = 2
ANOMALY_ROW_MARGIN = 10


def count_arrivals(source: DataFrame) -> DataFrame:
    """Compute daily arrival metrics per source system from a batch or streaming DataFrame."""
    max_day = F.max("day")
    return (
        source.withColumn("day", when(has_valid_date_id(), day_number()))
        .groupBy(to_date("inserted_at").alias("arrival_date"), "source_system")
        .agg(
            row_count(),
            count_if(any_null("branch_id", "dealer_id", "model_id")).alias(
                "null_id_rows"
            ),
            count_if(isnull("day")).alias("bad_date_rows"),
            when(max_day.isNotNull(), as_date_id(max_day)).alias("max_date_id"),
        )
    )


def detect_arrival_anomalies(daily_counts: DataFrame) -> DataFrame:
    """Return the ``count_arrivals`` days with a volume ``surge``, ``drop`` or excess ``null_ids``.

    The baseline is the median for the same weekday in preceding weeks, which is robust to weekly
    seasonality and past incidents. After a system's first arrival, days with no data count as 0.
    """
    baseline_names = {"row_count": "usual_rows", "null_id_rows": "usual_null_id_rows"}
    daily_counts = materialize(
        daily_counts.select("source_system", "arrival_date", *baseline_names)
    )
    date_ranges = daily_counts.groupBy("source_system").agg(
        F.min("arrival_date").alias("first")
    )
    date_ranges = date_ranges.withColumn(
        "last", daily_counts.agg(F.max("arrival_date")).scalar()
    )
    date_spine = date_ranges.withColumn(
        "arrival_date", explode(sequence("first", "last"))
    )

    weekday_window = Window.partitionBy("source_system", dayofweek("arrival_date"))
    baseline_window = weekday_window.orderBy("arrival_date").rowsBetween(
        -BASELINE_WEEKS, -1
    )
    medians = {
        alias: percentile(name, 0.5).over(baseline_window)
        for name, alias in baseline_names.items()
    }
    anomaly_type = (
        when(_exceeds_anomaly_threshold("row_count", "usual_rows"), "surge")
        .when(_exceeds_anomaly_threshold("usual_rows", "row_count"), "drop")
        .when(
            _exceeds_anomaly_threshold("null_id_rows", "usual_null_id_rows"), "null_ids"
        )
    )
    return (
        union_all([daily_counts, date_spine])
        .groupBy("source_system", "arrival_date")
        .agg(*(sum_or_zero(name).alias(name) for name in baseline_names))
        .withColumns(medians | {"weeks": count("*").over(baseline_window)})
        .withColumn("finding", anomaly_type)
        .filter((col("weeks") >= MIN_BASELINE_WEEKS) & isnotnull("finding"))
        .drop("weeks")
    )


def _exceeds_anomaly_threshold(count_column: str, reference_column: str) -> Column:
    return (
        col(count_column) > col(reference_column) * ANOMALY_FACTOR + ANOMALY_ROW_MARGIN
    )
