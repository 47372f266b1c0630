"""A materialized report of units per year and branch, refreshed incrementally from bronze.

Unless it is a supplement, a batch supersedes earlier batches for its dates. To avoid rescanning
those batches, a ledger records each date's contribution and reverses it when the date is replaced.
The report is the sum of the ledger, and each refresh applies only the new entries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from starload.functions.sales import row_count, sum_or_zero, sums
from starload.operators.lookup import lookup_join, pruning_filter
from starload.operators.scratch import materialize_with_metrics
from starload.plans.bronze import newest_copy
from starload.schemas import INT, LONG, SUPPLEMENT_SCHEMA, STRING, schema
from starload.tables.backlog import find_backlog
from starload.tables.lake import Lake
from starload.tables.table import Table

REPORT_KEY_SCHEMA = schema(sale_year=INT, branch_id=STRING)
REPORT_SCHEMA = schema(REPORT_KEY_SCHEMA, row_count=LONG, total_units=LONG)
# Count the rows with non-null units to distinguish a total of 0 from an all-null total.
UNIT_ROWS_SCHEMA = schema(unit_rows=LONG)
LEDGER_SCHEMA = schema(REPORT_SCHEMA, UNIT_ROWS_SCHEMA, date_id=STRING)
AMOUNTS = ("row_count", "total_units", "unit_rows")


def get_report_table(lake: Lake) -> Table:
    """The report, which SQL users know as ``gold.units_by_year_branch``."""
    return lake.table("gold/units_by_year_branch", REPORT_SCHEMA, registered=True)


def refresh_report(lake: Lake, through_batch: int | None = None) -> None:
    """Apply pending bronze batches to the report, up to and including ``through_batch`` if set."""
    ledger = append_batches_to_ledger(lake, through_batch)
    report = get_report_table(lake)
    if backlog := find_backlog(ledger, report, "ledger_version"):
        existing_totals = report.read(
            [] if backlog.is_everything else None, UNIT_ROWS_SCHEMA
        )
        balances = _compute_balances(
            existing_totals.unionByName(backlog.rows.drop("date_id")),
            *REPORT_KEY_SCHEMA.names,
        )
        units = when(col("unit_rows") > 0, col("total_units"))
        report.replace(balances.withColumn("total_units", units), **backlog.notes)


def append_batches_to_ledger(lake: Lake, through_batch: int | None = None) -> Table:
    """Append pending batches to the ledger and return it. This is the first step of a refresh."""
    ledger = lake.table("state/units_ledger", LEDGER_SCHEMA)
    batch_id = col("batch_id")
    last_applied_batch = ledger.notes.get("last_batch")
    pending_rows = lake.bronze.read(extra=SUPPLEMENT_SCHEMA)
    if last_applied_batch is not None:
        pending_rows = pending_rows.filter(batch_id > last_applied_batch)
    if through_batch is not None:
        pending_rows = pending_rows.filter(batch_id <= through_batch)

    latest_batches = pending_rows.groupBy("date_id").agg(
        newest_copy(), F.max(batch_id).alias("last")
    )
    affected_dates, metrics = materialize_with_metrics(
        latest_batches, last_batch=F.max("last")
    )
    if not metrics["rows"]:
        return ledger
    sales = pending_rows.select(
        "batch_id", "date_id", *REPORT_KEY_SCHEMA.names, "units_sold"
    )
    new_entries = (
        lookup_join(sales, affected_dates, ["date_id"], null_safe=True)
        .filter(isnull("newest_copy") | (batch_id >= col("newest_copy")))
        .groupBy(*REPORT_KEY_SCHEMA.names, "date_id")
        .agg(
            row_count(),
            sum_or_zero("units_sold").alias("total_units"),
            count("units_sold").alias("unit_rows"),
        )
    )
    if ledger.exists:
        replaced_dates = affected_dates.filter(isnotnull("newest_copy")).select(
            "date_id"
        )
        new_entries = new_entries.unionByName(
            _build_reversal_entries(ledger.read(), replaced_dates)
        )
    ledger.append(new_entries, last_batch=metrics["last_batch"])
    return ledger


def _build_reversal_entries(ledger: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the entries that zero out the ledger balances for ``dates``."""
    candidates = ledger.filter(pruning_filter(dates, "date_id"))
    entries = lookup_join(candidates, dates, ["date_id"], "left_semi", null_safe=True)
    balances = _compute_balances(entries, *REPORT_KEY_SCHEMA.names, "date_id")
    return balances.withColumns({name: -col(name) for name in AMOUNTS})


def _compute_balances(entries: DataFrame, *group_keys: str) -> DataFrame:
    return (
        entries.groupBy(*group_keys).agg(*sums(*AMOUNTS)).filter(col("row_count") > 0)
    )
