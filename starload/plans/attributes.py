"""Supplementary dimension attributes: dealer name history and the date_id to calendar date mapping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnotnull,
    lag,
    lead,
    min_by,
    row_number,
    struct,
    when,
)

from starload.functions.dates import has_valid_date_id, make_sale_date
from starload.functions.sales import row_count
from starload.schemas import INT, STRING, schema
from starload.tables.lake import Lake

NAME_HISTORY_SCHEMA = schema(
    dealer_id=STRING,
    version_no=INT,
    dealer_name=STRING,
    valid_from=STRING,
    valid_to=STRING,
)


def build_dealer_name_history(sales: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of dealer names, with ``[valid_from, valid_to)`` date_id ranges.

    The most frequent name per dealer and day is used, with ties broken by the greatest name. The
    windows run over one row per dealer and valid date, so the number of dates bounds their size.
    """
    valid_sales = sales.filter(has_valid_date_id()).dropna(
        subset=["dealer_id", "dealer_name"]
    )
    daily_names = (
        valid_sales.groupBy("dealer_id", "date_id", "dealer_name")
        .agg(row_count("rows"))
        .groupBy("dealer_id", "date_id")
        .agg(F.max(struct("rows", "dealer_name"))["dealer_name"].alias("dealer_name"))
    )
    dealer_window = Window.partitionBy("dealer_id").orderBy("date_id")
    changes = daily_names.withColumn(
        "previous", lag("dealer_name").over(dealer_window)
    ).filter(~equal_null("dealer_name", "previous"))
    return changes.select(
        "dealer_id",
        row_number().over(dealer_window).alias("version_no"),
        "dealer_name",
        col("date_id").alias("valid_from"),
        lead("date_id").over(dealer_window).alias("valid_to"),
    )


def write_dealer_history(lake: Lake, sales: DataFrame) -> DataFrame:
    """Overwrite ``gold.dealer_name_history`` and return the written rows."""
    table = lake.table("gold/dealer_name_history", NAME_HISTORY_SCHEMA, registered=True)
    return table.replace(build_dealer_name_history(sales))


def build_date_calendar(sales: DataFrame) -> DataFrame:
    """Map each date_id to its most frequent valid date, breaking ties by the earliest date."""
    date_counts = (
        sales.filter(isnotnull("date_id"))
        .groupBy("date_id", "sale_year", "sale_month", "sale_day")
        .agg(row_count("rows"))
        .withColumn("date", make_sale_date())
    )
    valid_row_count = when(isnotnull("date"), col("rows")).otherwise(0)
    return date_counts.groupBy("date_id").agg(
        min_by("date", struct(-valid_row_count, "date")).alias("calendar_date"),
        count("date").alias("distinct_dates"),
        F.sum("rows").alias("row_count"),
        F.max(valid_row_count).alias("agreeing_rows"),
    )
