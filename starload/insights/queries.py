"""Named queries that run each insight on a directory of tables or a lake.

Predictive queries train on two years and report predictions alongside actuals for a held-out third.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.insights import forecast, identity, prices, segments, suggestions
from starload.sources.stored import read_table

TRAINING_YEARS = (2022, 2023)
HELD_OUT_YEAR = 2024


def dealer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the ids that belong to the same dealer."""
    return identity.identity_groups(read_table(spark, tables_dir, "source_cars"))


def dealer_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each dealer's price index, adjusted for model mix."""
    return prices.compute_price_indexes(read_table(spark, tables_dir, "source_cars"))


def unit_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return predicted and actual unit prices for each model and dealer."""
    source_df = read_table(spark, tables_dir, "source_cars")
    return prices.backtest_prices(source_df, TRAINING_YEARS, HELD_OUT_YEAR)


def missing_revenue_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate revenue for sales where it is null."""
    return prices.estimate_missing_revenue(read_table(spark, tables_dir, "source_cars"))


def category_units_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast a year of monthly units per category, alongside the actuals."""
    return forecast.forecast_units(
        read_table(spark, tables_dir, "source_cars"), HELD_OUT_YEAR
    )


def dealer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster dealers into five segments by volume, order size and price level."""
    return segments.segment_dealers(read_table(spark, tables_dir, "source_cars"))


def dealer_model_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend five models that each dealer has not sold yet."""
    source_df = read_table(spark, tables_dir, "source_cars")
    return suggestions.suggest_models(
        source_df.filter(col("sale_year").isin(*TRAINING_YEARS))
    )
