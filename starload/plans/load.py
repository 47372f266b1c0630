"""End-to-end load pipeline: extract to bronze, then silver, the four dimensions and the fact table.

Each stage determines its pending work from persisted state. The same idempotent call therefore
handles the initial load, nightly incremental loads and recovery from an interrupted run.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from starload.checks import require_equal
from starload.functions.dates import days_through_watermark
from starload.plans.bronze import backfill
from starload.plans.dimensions import refresh_dimensions
from starload.plans.extract import copy_new_rows, extract_from_table
from starload.plans.fact import refresh_fact
from starload.plans.gate import append_passing_batches
from starload.plans.landing import prepare_source
from starload.plans.mark import settle_mark
from starload.plans.silver import refresh_silver
from starload.sources.database import DatabaseTable, read_days
from starload.sources.deliveries import Deliveries
from starload.tables.lake import Lake
from starload.tables.table import Commit, Table

Source = DataFrame | Table | DatabaseTable | Deliveries

STAGES = ("bronze", "mark", "silver", "dimensions", "fact")
SILVER_STRATEGIES = {
    "plain": refresh_silver,
    "cleansed": partial(refresh_silver, cleanse=True),
    "gated": append_passing_batches,
}

log = logging.getLogger(__name__)


def run_load(
    lake: Lake,
    source: Source | None,
    strategy: str | None = None,
    late_days: int = 0,
    until: str = "fact",
) -> Commit | None:
    """Load new source data into the lake, running the stages up to and including ``until``.

    Delivered files are first ingested into the lake's source table. If ``source`` is None, the load
    starts from data that other jobs wrote to bronze. ``strategy`` selects the bronze-to-silver
    transformation and is persisted for later runs. ``late_days`` sets a lookback window ending at
    the watermark: late-arriving rows for those days are backfilled and their totals recomputed.

    Each stage validates its output (schema, record counts, null and duplicate keys) before
    committing and records metrics in its table's ``notes``. These metrics reconcile every row from
    the input files to the fact table. Returns the commit of the fact merge, if any.
    """
    stages = {
        "bronze": partial(_load_bronze, source=source, late_days=late_days),
        "mark": settle_mark,
        "silver": _resolve_silver_stage(lake, strategy),
        "dimensions": refresh_dimensions,
        "fact": refresh_fact,
    }
    lake.register()
    results = {}
    first_stage = "silver" if source is None else "bronze"
    for stage in STAGES[STAGES.index(first_stage) : STAGES.index(until) + 1]:
        log.info("%s: %s", lake.root, stage)
        results[stage] = stages[stage](lake)
    return results.get("fact")


def _resolve_silver_stage(lake: Lake, strategy: str | None) -> Callable[[Lake], None]:
    """Return the silver stage, defaulting to a no-op if another job (e.g. a stream) maintains silver.

    The strategy cannot change once the fact table has been loaded from silver. A different one
    could move sales to new grains and leave stale totals at the old ones.
    """
    current_strategy = lake.silver.notes.get("recipe", strategy or "plain")
    if strategy is None:
        return SILVER_STRATEGIES.get(current_strategy, lambda lake: None)
    if "silver_version" in lake.fact.notes:
        require_equal(
            "the recipe of the silver behind the fact", current_strategy, strategy
        )
    return SILVER_STRATEGIES[strategy]


def _load_bronze(lake: Lake, source: Source, late_days: int) -> None:
    if isinstance(source, Deliveries):
        prepare_source(lake, source)
        source = lake.source
    if late_days:
        _append_late_rows(lake, source, late_days)
    if isinstance(source, DatabaseTable):
        extract_from_table(lake, source)
    else:
        copy_new_rows(lake, source)


def _append_late_rows(lake: Lake, source: Source, late_days: int) -> None:
    """Append late-arriving rows rather than reloading their days, so later stages stay incremental."""
    # Skip day 0: it is the initial watermark and is never extracted.
    days = days_through_watermark(settle_mark(lake))[1:][-late_days:]
    if not days:
        return
    if isinstance(source, DatabaseTable):
        source = read_days(lake.spark, source, days)
    backfill(lake, source.read() if isinstance(source, Table) else source, len(days))
