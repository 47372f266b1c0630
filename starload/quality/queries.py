"""Named queries that run each data quality check on a directory of tables or a lake."""

from pyspark.sql import DataFrame, SparkSession
from starload.quality import (
    arrivals,
    columns,
    completeness,
    deliveries,
    duplicates,
    star,
    values,
)
from starload.schemas import INT, SALE_SCHEMA, SILVER_SCHEMA, schema
from starload.sources.stored import read_dimensions, read_table

# The original source schema: no calendar columns, and a 32-bit units_sold.
OUTDATED_SOURCE_SCHEMA = schema(
    **{
        field.name: INT if field.name == "units_sold" else field.dataType
        for field in SALE_SCHEMA
        if field.name not in ("sale_day", "sale_month", "sale_year")
    }
)


def landing_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each landing file's header against the sale columns and count its data lines."""
    files = read_table(spark, tables_dir, "landing_files")
    return deliveries.build_header_report(
        files, read_table(spark, tables_dir, "landing_lines")
    )


def landing_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag the landing files that duplicate an earlier delivery."""
    files = read_table(spark, tables_dir, "landing_files")
    return deliveries.find_redeliveries(
        files, read_table(spark, tables_dir, "landing_lines")
    )


def late_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the late-arriving rows that a nightly extract would miss."""
    return completeness.count_late_arrivals(
        read_table(spark, tables_dir, "source_cars")
    )


def dq_arrival_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the days on which a source system had anomalous row volume or excess null ids."""
    daily_counts = arrivals.count_arrivals(read_table(spark, tables_dir, "source_cars"))
    return arrivals.detect_arrival_anomalies(daily_counts)


def bronze_date_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the date ranges missing from bronze."""
    bronze = read_table(spark, tables_dir, "bronze_cars")
    return completeness.find_date_gaps(
        bronze, read_table(spark, tables_dir, "source_cars")
    )


def dq_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the nulls and blanks in every column of the source, bronze and fact tables."""
    table_names = ("source_cars", "bronze_cars", "gold_fact")
    return columns.count_nulls(
        {name: read_table(spark, tables_dir, name) for name in table_names}
    )


def dq_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the source to its current and outdated schemas, and bronze to the silver schema."""
    source = read_table(spark, tables_dir, "source_cars", as_stored=True)
    bronze = read_table(spark, tables_dir, "bronze_cars", as_stored=True)
    checks = {
        "mapping": (source, SALE_SCHEMA),
        "definition": (source, OUTDATED_SOURCE_SCHEMA),
        "silver": (bronze, SILVER_SCHEMA),
    }
    return columns.build_schema_report(spark, checks)


def dq_duplicate_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the grains that have multiple bronze rows."""
    return duplicates.find_duplicate_grains(
        read_table(spark, tables_dir, "bronze_cars")
    )


def dq_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the ids that have conflicting names in bronze."""
    return duplicates.find_name_conflicts(read_table(spark, tables_dir, "bronze_cars"))


def dq_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the source ids that differ from a more frequent id only in padding or case."""
    return duplicates.find_id_variants(read_table(spark, tables_dir, "source_cars"))


def dq_value_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows that violate a value rule, per source system."""
    return values.count_rule_violations(read_table(spark, tables_dir, "source_cars"))


def dq_date_id_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest corrections for the invalid source date ids that every extract rejects."""
    return values.suggest_date_id_repairs(read_table(spark, tables_dir, "source_cars"))


def dq_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the sales whose unit price is an outlier relative to their model's median."""
    return values.find_price_outliers(read_table(spark, tables_dir, "source_cars"))


def dq_unmatched_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the dealers and models whose cumulative units returned exceeded units sold to date."""
    return values.find_unmatched_returns(read_table(spark, tables_dir, "source_cars"))


def dq_star_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check referential integrity between the fact table and each dimension."""
    fact = read_table(spark, tables_dir, "gold_fact")
    return star.check_key_integrity(fact, read_dimensions(spark, tables_dir))


def dq_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the fact table against bronze and list the mismatched grains."""
    bronze = read_table(spark, tables_dir, "bronze_cars")
    fact = read_table(spark, tables_dir, "gold_fact")
    return star.reconcile(bronze, fact, read_dimensions(spark, tables_dir))
