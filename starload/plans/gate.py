"""Data quality gate between bronze and silver: each batch is published or quarantined in full."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from starload.functions.sales import any_null, row_count, sum_or_zero
from starload.operators.lookup import lookup_join, pruning_filter
from starload.operators.parallel import run_in_parallel
from starload.plans.silver import to_silver
from starload.schemas import (
    BOOLEAN,
    LONG,
    SALE_COLUMNS,
    SALE_ID_COLUMNS,
    SILVER_SCHEMA,
    schema,
)
from starload.tables.backlog import find_backlog
from starload.tables.lake import Lake
from starload.tables.table import Table

MAX_BAD_ROW_PERCENT = 5

BATCH_SCHEMA = schema(batch_id=LONG)
GATE_RESULTS_SCHEMA = schema(
    BATCH_SCHEMA,
    row_count=LONG,
    null_id_rows=LONG,
    surplus_rows=LONG,
    published=BOOLEAN,
)


def get_gate_results_table(lake: Lake) -> Table:
    """Return the table of gate results, with one row per validated batch."""
    return lake.table("state/batch_verdicts", GATE_RESULTS_SCHEMA)


def get_failed_batches_table(lake: Lake) -> Table:
    """Return the quarantine table for rows from failed batches."""
    return lake.quarantine("batches", schema(SILVER_SCHEMA, BATCH_SCHEMA))


def validate_batches(
    bronze: DataFrame, tolerated_percent: int = MAX_BAD_ROW_PERCENT
) -> DataFrame:
    """Count null-id and duplicate rows per batch, and flag whether each count is within tolerance."""
    sales = bronze.groupBy("batch_id", *SALE_COLUMNS).agg(row_count("copies"))
    counts = sales.groupBy("batch_id").agg(
        F.sum("copies").alias("row_count"),
        sum_or_zero("copies", any_null(*SALE_ID_COLUMNS)).alias("null_id_rows"),
        F.sum(col("copies") - 1).alias("surplus_rows"),
    )
    max_violations = greatest("null_id_rows", "surplus_rows")
    return counts.withColumn(
        "published", max_violations * 100 <= col("row_count") * tolerated_percent
    )


def append_passing_batches(
    lake: Lake, tolerated_percent: int = MAX_BAD_ROW_PERCENT
) -> None:
    """Validate new batches and route each to silver or quarantine.

    Results are committed first and then applied to both tables, so an interrupted run never loses
    or duplicates a batch.
    """
    results_table = get_gate_results_table(lake)
    if backlog := find_backlog(lake.bronze, results_table, "bronze_version"):
        pending = lookup_join(
            backlog.rows,
            results_table.read().select("batch_id"),
            BATCH_SCHEMA.names,
            "left_anti",
        )
        new_results = validate_batches(pending, tolerated_percent)
        # After a bronze rewrite, store all results again so that every batch is routed again.
        existing_results = results_table.read(None if backlog.is_everything else [])
        backlog.store(results_table, existing_results.unionByName(new_results))
    run_in_parallel(
        lake.spark,
        lambda: _route_batches(lake, lake.silver, published=True),
        lambda: _route_batches(lake, get_failed_batches_table(lake), published=False),
    )


def build_gate_report(lake: Lake) -> DataFrame:
    """Return each batch's gate result with its row count in silver."""
    silver_counts = (
        lake.silver.read(extra=BATCH_SCHEMA)
        .groupBy("batch_id")
        .agg(row_count("silver_rows"))
    )
    return (
        get_gate_results_table(lake)
        .read()
        .join(silver_counts, "batch_id", "left")
        .fillna({"silver_rows": 0})
    )


def _route_batches(lake: Lake, target: Table, published: bool) -> None:
    full_refresh = target.notes.get("recipe") != "gated"
    if backlog := find_backlog(
        get_gate_results_table(lake), target, "verdicts_version", full_refresh
    ):
        batch_ids = backlog.rows.filter(col("published") == published).select(
            "batch_id"
        )
        candidates = lake.bronze.read().filter(pruning_filter(batch_ids, "batch_id"))
        rows = lookup_join(candidates, batch_ids, BATCH_SCHEMA.names, "left_semi")
        backlog.store(target, to_silver(rows, "batch_id"), recipe="gated")
