"""Incremental extracts with one watermark per source system.

With a shared watermark, a fast system could advance it past a slower system's pending rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from starload.checks import require_columns
from starload.functions.dates import is_above_watermark
from starload.functions.sales import row_count, sum_or_zero
from starload.operators.frames import union_all
from starload.operators.lookup import lookup_join, null_safe_join
from starload.plans.bronze import as_supplement, next_batch_id
from starload.plans.mark import stored_mark
from starload.schemas import INT, LONG, SALE_SCHEMA, STRING, schema
from starload.tables.lake import Lake
from starload.tables.table import Table

SYSTEM_SCHEMA = schema(source_system=STRING)
RUN_LOG_SCHEMA = schema(
    SYSTEM_SCHEMA, run_no=INT, old_mark=STRING, new_mark=STRING, copied_rows=LONG
)


def get_run_log_table(lake: Lake) -> Table:
    """Return the run log: one row per known system and run. Run 0 holds preregistered systems."""
    return lake.table("state/system_marks", RUN_LOG_SCHEMA)


def register_systems(lake: Lake, source: DataFrame) -> None:
    """Preregister source systems so that the log includes runs in which they sent no data."""
    initial_watermark = _get_initial_watermark(lake)
    log_entry = {
        "run_no": lit(0),
        "old_mark": initial_watermark,
        "new_mark": initial_watermark,
    }
    systems = source.select("source_system").distinct()
    get_run_log_table(lake).append(
        systems.withColumns(log_entry | {"copied_rows": lit(0).cast(LONG)})
    )


def extract_per_system(lake: Lake, source: DataFrame) -> None:
    """Copy valid rows above each system's watermark as one batch, then log the new watermarks."""
    require_columns("the source", source.schema, schema(SALE_SCHEMA, SYSTEM_SCHEMA))
    _log_last_run(lake)
    copy_per_system(lake, source)
    _log_last_run(lake)


def copy_per_system(lake: Lake, source: DataFrame) -> None:
    """Run the first extract phase: append the batch to bronze with metadata for logging the run."""
    watermarks = _get_current_watermarks(lake)
    system_watermark = coalesce("old_mark", _get_initial_watermark(lake))
    systems = null_safe_join(
        source.select(*SYSTEM_SCHEMA.names).distinct(),
        watermarks,
        SYSTEM_SCHEMA.names,
        "left",
    )
    # Rows at or below the minimum watermark are never needed; this filter enables file skipping.
    (min_watermark,) = systems.agg(F.min(system_watermark)).first()
    candidates = source.filter(is_above_watermark(lit(min_watermark)))
    with_watermarks = lookup_join(
        candidates, watermarks, SYSTEM_SCHEMA.names, null_safe=True
    )
    pending = with_watermarks.filter(col("date_id") > system_watermark)

    batch_id = next_batch_id(lake)
    staged = lake.bronze.stage(as_supplement(pending, batch_id, *SYSTEM_SCHEMA.names))
    run_no = get_run_log_table(lake).notes.get("run_no", 0) + 1
    run = {"run_no": run_no, "batch_id": batch_id, "after_commit": lake.bronze.commits}
    lake.bronze.append(
        staged, last_batch=batch_id, system_run=run, fed_by="a mark per system"
    )


def _get_initial_watermark(lake: Lake) -> Column:
    """Return every system's starting watermark: the lake's global watermark, if it has used one."""
    return lit(lake.bronze.notes.get("mark") or stored_mark(lake))


def _get_current_watermarks(lake: Lake) -> DataFrame:
    return (
        get_run_log_table(lake)
        .read()
        .groupBy("source_system")
        .agg(F.max("new_mark").alias("old_mark"))
    )


def _log_last_run(lake: Lake) -> None:
    """Log the watermarks derived from the committed batch, unless the run is already logged."""
    run = lake.bronze.notes.get("system_run")
    if run is None or run["run_no"] == get_run_log_table(lake).notes.get("run_no"):
        return
    bronze = lake.bronze.appended_since(run["after_commit"], SYSTEM_SCHEMA)
    bronze = lake.bronze.read(extra=SYSTEM_SCHEMA) if bronze is None else bronze
    batch = bronze.filter(col("batch_id") == run["batch_id"])
    counts_by_date = batch.groupBy("source_system", "date_id").agg(row_count("rows"))
    old_watermark = coalesce(F.max("old_mark"), _get_initial_watermark(lake))
    log_entries = (
        union_all([_get_current_watermarks(lake), counts_by_date])
        .groupBy("source_system")
        .agg(
            lit(run["run_no"]).alias("run_no"),
            old_watermark.alias("old_mark"),
            greatest(old_watermark, F.max("date_id")).alias("new_mark"),
            sum_or_zero("rows").alias("copied_rows"),
        )
    )
    get_run_log_table(lake).append(log_entries, run_no=run["run_no"])
