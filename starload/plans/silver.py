"""Silver layer: sales enriched with model category and revenue per unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, isnotnull, isnull, struct, when

from starload.checks import require_equal
from starload.functions.sales import any_null, model_category, rev_per_unit, row_count
from starload.functions.text import trim_to_null
from starload.operators.frames import aggregate_by_sorting, with_columns_computed_once
from starload.operators.parallel import run_in_parallel
from starload.schemas import (
    ARRIVAL_SCHEMA,
    SALE_COLUMNS,
    SALE_ID_COLUMNS,
    SALE_STRING_COLUMNS,
    SILVER_SCHEMA,
    STRING,
    schema,
)
from starload.tables.backlog import Backlog, find_backlog
from starload.tables.lake import Lake
from starload.tables.table import Table


def to_silver(sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the sale columns, the two derived columns and any ``extra_columns``."""
    category = model_category().alias("model_category")
    unit_price = rev_per_unit().alias("rev_per_unit")
    return sales.select(*SALE_COLUMNS, category, unit_price, *extra_columns)


def standardize_sales(sales: DataFrame) -> DataFrame:
    """Return silver rows with strings trimmed and blanks converted to null.

    ``missing_id`` holds the name of the first null id column.
    """
    trimmed = with_columns_computed_once(
        sales, {name: trim_to_null(name) for name in SALE_STRING_COLUMNS}
    )
    missing_id = coalesce(*(when(isnull(name), name) for name in SALE_ID_COLUMNS))
    return to_silver(trimmed).withColumn("missing_id", missing_id)


def deduplicate_sales(source: DataFrame) -> DataFrame:
    """Return one silver row per distinct sale, with its earliest arrival and a ``copies`` count."""
    arrival = struct(
        "inserted_at", isnull("source_system").alias("anonymous"), "source_system"
    )
    first_arrival = F.min(arrival).alias("first")
    sales = aggregate_by_sorting(
        source, SALE_COLUMNS, first_arrival, row_count("copies")
    )
    return to_silver(
        sales, *(f"first.{name}" for name in ARRIVAL_SCHEMA.names), "copies"
    )


def get_incomplete_sales_table(lake: Lake) -> Table:
    """Return the quarantine table for rows with a missing id after cleansing."""
    return lake.quarantine("missing_ids", schema(SILVER_SCHEMA, missing_id=STRING))


def refresh_silver(lake: Lake, cleanse: bool = False, rebuild: bool = False) -> None:
    """Refresh silver from bronze, reconciling row counts before committing.

    Silver is fully rebuilt on the first run, after bronze is rewritten, or on request.
    Otherwise new batches are appended, which gives the same result with less work. With
    ``cleanse``, strings are standardized and rows with a missing id are quarantined.
    """
    mode = "cleansed" if cleanse else "plain"
    rebuild = rebuild or lake.silver.notes.get("recipe") != mode
    backlog = find_backlog(lake.bronze, lake.silver, "bronze_version", rebuild)
    if backlog is None:
        return
    sales = (
        _filter_complete_rows(standardize_sales(backlog.rows))
        if cleanse
        else to_silver(backlog.rows)
    )
    _, staged, bronze_count, quarantined_count = run_in_parallel(
        lake.spark,
        lake.bronze.check_schema,
        lambda: lake.silver.stage(
            sales, {"null_id_rows": count_if(any_null(*SALE_ID_COLUMNS))}
        ),
        backlog.rows.count,
        lambda: _quarantine_incomplete(lake, backlog) if cleanse else 0,
    )
    require_equal(
        "silver plus quarantined rows", staged.count + quarantined_count, bronze_count
    )
    backlog.store(
        lake.silver, staged, recipe=mode, figures={"set_aside": quarantined_count}
    )


def deduplicate_into_silver(lake: Lake, source: DataFrame) -> DataFrame:
    """Overwrite silver with the deduplicated source sales and return the written table."""
    return lake.silver.replace(deduplicate_sales(source), recipe="first arrivals")


def _filter_complete_rows(sales: DataFrame) -> DataFrame:
    return sales.filter(isnull("missing_id")).drop("missing_id")


def _quarantine_incomplete(lake: Lake, backlog: Backlog) -> int:
    """Update the quarantine table and return the number of incomplete rows in silver's backlog."""

    def filter_incomplete_rows(sales: DataFrame) -> DataFrame:
        return standardize_sales(sales).filter(isnotnull("missing_id"))

    quarantine = get_incomplete_sales_table(lake)
    is_in_sync = quarantine.notes.get("bronze_version") == lake.silver.notes.get(
        "bronze_version"
    )
    if backlog.is_everything or is_in_sync:
        staged = quarantine.stage(filter_incomplete_rows(backlog.rows))
        backlog.store(quarantine, staged)
        return staged.count
    # A previous run was interrupted between the quarantine commit and the silver commit.
    if quarantine_backlog := find_backlog(lake.bronze, quarantine, "bronze_version"):
        quarantine_backlog.store(
            quarantine, filter_incomplete_rows(quarantine_backlog.rows)
        )
    return filter_incomplete_rows(backlog.rows).count()
