"""Named queries that run each report against a directory of tables or a lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from starload.plans.attributes import build_dealer_name_history
from starload.reports import incremental, marts, sketches, trends
from starload.sources.stored import read_table, create_sandbox_lake

NUM_REFRESHES = 3


def units_by_year_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report units sold per year and branch name, ordered by year and descending units."""
    return trends.compute_yearly_branch_units(
        read_table(spark, tables_dir, "bronze_cars")
    )


def mart_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each branch's revenue, units and rank."""
    fact = read_table(spark, tables_dir, "gold_fact")
    return marts.build_branch_performance(
        fact, read_table(spark, tables_dir, "gold_branch")
    )


def mart_dealer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each dealer's revenue, units and cumulative revenue share."""
    fact = read_table(spark, tables_dir, "gold_fact")
    return marts.build_dealer_performance(
        fact, read_table(spark, tables_dir, "gold_dealer")
    )


def mart_model_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each model category's revenue, units and revenue share."""
    fact = read_table(spark, tables_dir, "gold_fact")
    return marts.build_category_performance(
        fact, read_table(spark, tables_dir, "gold_model")
    )


def mart_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report daily sales with running revenue."""
    fact = read_table(spark, tables_dir, "gold_fact")
    return marts.build_daily_sales(fact, read_table(spark, tables_dir, "gold_date"))


def top_models_per_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each branch's three best-selling models."""
    return marts.get_top_models(
        fact=read_table(spark, tables_dir, "gold_fact"),
        branches=read_table(spark, tables_dir, "gold_branch"),
        models=read_table(spark, tables_dir, "gold_model"),
    )


def dealer_sales_as_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report fact table sales by dealer name as of the sale date."""
    return marts.aggregate_sales_by_historical_name(
        fact=read_table(spark, tables_dir, "gold_fact"),
        dealers=read_table(spark, tables_dir, "gold_dealer"),
        dates=read_table(spark, tables_dir, "gold_date"),
        history=build_dealer_name_history(read_table(spark, tables_dir, "source_cars")),
    )


def dealer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report dealer retention by quarterly cohort."""
    return trends.compute_cohort_retention(read_table(spark, tables_dir, "source_cars"))


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report sales by year, month and category, with subtotals."""
    return trends.build_sales_rollup(read_table(spark, tables_dir, "source_cars"))


def category_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year revenue ratios per category."""
    return trends.compute_monthly_growth(read_table(spark, tables_dir, "source_cars"))


def customer_purchasing_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report purchase frequency, quantity and unit price per channel and month."""
    return trends.compute_purchasing_trends(
        read_table(spark, tables_dir, "source_cars")
    )


def customer_category_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how often repeat buyers stay with a model category, and which ones they switch to."""
    return trends.compute_category_loyalty(
        read_table(spark, tables_dir, "customer_sales")
    )


def branch_trailing_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each branch's daily revenue and trailing 28-day total."""
    return trends.compute_trailing_revenue(read_table(spark, tables_dir, "source_cars"))


def report_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the units report from bronze in several incremental refreshes and return the result."""
    lake = create_sandbox_lake(spark, tables_dir, "bronze_cars")
    quantiles = [step / NUM_REFRESHES for step in range(1, NUM_REFRESHES)]
    batches = lake.bronze.read().select("batch_id").distinct()
    (batch_cutoffs,) = batches.agg(percentile_approx("batch_id", quantiles)).first()
    for through_batch in [*(batch_cutoffs or []), None]:
        incremental.refresh_report(lake, through_batch)
    return incremental.get_report_table(lake).read()


def approx_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct branches, dealers and grains."""
    source = read_table(spark, tables_dir, "source_cars")
    summaries = sketches.store_monthly_summaries(
        create_sandbox_lake(spark, tables_dir), source
    )
    return sketches.estimate_member_counts(summaries)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the unit price per category."""
    return sketches.estimate_price_quantiles(
        read_table(spark, tables_dir, "source_cars")
    )


def approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the branches, dealers and models that appear in at least 1% of source rows."""
    source = read_table(spark, tables_dir, "source_cars")
    return sketches.find_heavy_hitters(source, ("branch_id", "dealer_id", "model_id"))
