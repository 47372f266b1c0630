"""Sales fact table: measures by model, branch, dealer and date, referenced by surrogate key."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, isnotnull, lit, when

from starload.checks import require_equal
from starload.functions.sales import (
    any_null,
    rev_per_unit,
    row_count,
    sum_or_zero,
    sums,
)
from starload.operators.frames import diff_row_counts, union_all
from starload.operators.lookup import (
    lookup_join,
    classify_merge_actions,
    pruning_filter,
)
from starload.operators.matching import matching
from starload.operators.parallel import run_in_parallel
from starload.operators.scratch import materialize
from starload.operators.star import Dimensions, lookup_surrogate_keys
from starload.schemas import (
    AMOUNTS,
    DIM_DATE,
    FACT_SCHEMA,
    GRAIN_IDS,
    GRAIN_KEYS,
    MEASURES_SCHEMA,
    TIMESTAMP,
)
from starload.tables.backlog import find_backlog
from starload.tables.lake import Lake
from starload.tables.merge import replace_matching
from starload.tables.table import Commit, Table

DATE_FIRST_GRAIN_KEYS = (
    DIM_DATE.key,
    *(key for key in GRAIN_KEYS if key != DIM_DATE.key),
)


def build_fact_rows(
    sales: DataFrame, dimensions: Dimensions, *extra_cols: str
) -> DataFrame:
    """Build one fact row per sale, passing through any ``extra_cols``."""
    keyed_sales = lookup_surrogate_keys(
        sales.select(*AMOUNTS, *GRAIN_IDS, *extra_cols), dimensions
    )
    return keyed_sales.withColumn("rev_per_unit", rev_per_unit()).select(
        *FACT_SCHEMA.names, *extra_cols
    )


def aggregate_by_grain(fact_rows: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate fact rows by the four grain keys, including any ``extra_aggs``."""
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    totals = fact_rows.groupBy(*GRAIN_KEYS).agg(*sums(*AMOUNTS), *agg_exprs)
    return totals.withColumn("rev_per_unit", rev_per_unit()).select(
        *FACT_SCHEMA.names, *extra_aggs
    )


def create_fact(lake: Lake, silver: DataFrame) -> DataFrame:
    """Create the fact table with one unaggregated row per sale and return the written rows."""
    if lake.fact.exists:
        raise FileExistsError(f"{lake.fact.path} exists; merge into it instead")
    staged, expected_count = run_in_parallel(
        lake.spark,
        lambda: lake.fact.stage(build_fact_rows(silver, lake.dimension_rows())),
        silver.count,
    )
    require_equal("fact rows", staged.count, expected_count)
    return lake.fact.replace(staged)


def merge_fact(
    lake: Lake, silver: DataFrame, all_ids_known: bool = False, **notes: Any
) -> Commit:
    """Aggregate sales by grain and upsert the totals into the fact table, creating it if needed.

    Totals overwrite existing values rather than adding to them, so the merge is idempotent. This
    also means ``silver`` must contain all sales for every affected grain. An id missing from its
    dimension produces a null surrogate key, or fails the merge if ``all_ids_known`` is set.

    Only files containing an affected date are read, matched and rewritten.
    """
    table = lake.fact
    dimensions = lake.dimension_rows()
    flagged = silver.withColumn("lacks_id", any_null(*GRAIN_IDS))
    incoming = build_fact_rows(flagged, dimensions, "lacks_id")
    totals = aggregate_by_grain(
        incoming, _sales=count("*"), _lacks_id=bool_and("lacks_id")
    )
    dates = lookup_surrogate_keys(
        silver.select(DIM_DATE.id), {DIM_DATE: dimensions[DIM_DATE]}
    )
    if affected_parts := table.parts_sharing(dates, DIM_DATE.key):
        merged = classify_merge_actions(
            totals, table.read(affected_parts), DATE_FIRST_GRAIN_KEYS, "_outcome"
        )
        outcome = col("_outcome")
    else:
        merged, outcome = totals, "inserted"

    staged, expected_count = run_in_parallel(
        lake.spark,
        lambda: table.stage(merged, _build_merge_metrics(outcome), outcome),
        silver.count,
    )
    require_equal("sales summed into the fact", staged.figures["sales"], expected_count)
    if all_ids_known:
        require_equal(
            "grains whose id found no key", staged.figures["unknown_grains"], 0
        )
    return table.commit([staged], affected_parts, **notes)


def build_change_feed(commit: Commit) -> DataFrame:
    """Return the rows ``added`` and ``removed`` by ``merge_fact``, for syncing a downstream copy.

    Rows that were rewritten with identical values are omitted.
    """
    net_changes = diff_row_counts(commit.written, commit.replaced, "copies")
    change_type = when(col("copies") > 0, "added").otherwise("removed").alias("change")
    return net_changes.select(
        *FACT_SCHEMA.names, change_type, F.abs("copies").alias("copies")
    )


def refresh_fact(lake: Lake) -> Commit | None:
    """Recompute and merge each date that has new silver rows, using all silver rows for that date.

    Returns None if the fact table is already up to date.
    """
    backlog = find_backlog(lake.silver, lake.fact, "silver_version")
    if backlog is None:
        return None
    stale_dimensions = [
        table.name
        for table in lake.dimensions.values()
        if not backlog.is_stored_in(table)
    ]
    require_equal("dimensions that have yet to take in silver", stale_dimensions, [])
    sales = (
        backlog.rows
        if backlog.is_everything
        else read_silver_for_dates(lake, backlog.rows)
    )
    return merge_fact(lake, sales, all_ids_known=True, **backlog.notes)


def read_silver_for_dates(lake: Lake, sales: DataFrame) -> DataFrame:
    """Read all silver rows whose date_id exactly matches one in ``sales``, with partition pruning."""
    dates = materialize(sales.select(DIM_DATE.id).distinct())
    return matching(lake.silver.read(where=lake.silver.near(dates, DIM_DATE.id)), dates)


def restate_late_dates(lake: Lake, source: DataFrame, arrived_since: str) -> Commit:
    """Fully recompute each date in the date dimension that received rows since ``arrived_since``."""
    dimensions = lake.dimension_rows()
    late_rows = source.filter(col("inserted_at") >= lit(arrived_since).cast(TIMESTAMP))
    late_date_ids = late_rows.select(DIM_DATE.id).distinct()
    dates = materialize(
        dimensions[DIM_DATE].join(late_date_ids, DIM_DATE.id, "left_semi")
    )
    fact_rows = build_fact_rows(
        source.filter(pruning_filter(dates, DIM_DATE.id)),
        dimensions | {DIM_DATE: dates},
    )
    staged = lake.fact.stage(
        aggregate_by_grain(fact_rows.filter(isnotnull(DIM_DATE.key)))
    )
    affected_parts = lake.fact.parts_sharing(dates, DIM_DATE.key)
    return replace_matching(
        lake.fact, affected_parts, dates.select(DIM_DATE.key), staged
    )


def get_merge_conflicts_table(lake: Lake) -> Table:
    """Return the quarantine table for conflicting sales from the latest strict merge."""
    return lake.quarantine("fact_conflicts", FACT_SCHEMA)


def merge_fact_strictly(lake: Lake, silver: DataFrame) -> DataFrame:
    """Upsert unaggregated sales on the four grain keys with SQL MERGE semantics.

    Null keys never match, so those sales are reinserted on every run. SQL MERGE fails when multiple
    source rows match a target row; here the target row keeps its values (outcome ``conflict``) and
    the source rows are quarantined. ``merge_fact`` has neither problem.

    Returns the fact table with each row's merge outcome.
    """
    table = lake.fact
    incoming = materialize(build_fact_rows(silver, lake.dimension_rows()))
    affected_parts = table.parts_sharing(incoming, DIM_DATE.key)
    existing = table.read(affected_parts)
    matches = materialize(_find_matched_grains(incoming, existing))

    match_count = col("matches")
    outcome = (
        when(match_count == 1, "updated")
        .when(match_count > 1, "conflict")
        .otherwise("kept")
    )
    measure_updates = {
        name: when(match_count == 1, col(f"incoming_{name}")).otherwise(col(name))
        for name in MEASURES_SCHEMA.names
    }
    updated = lookup_join(existing, matches, GRAIN_KEYS).withColumns(
        measure_updates | {"_outcome": outcome}
    )
    with_counts = lookup_join(
        incoming, matches.select(*GRAIN_KEYS, "matches"), GRAIN_KEYS
    )
    inserted = with_counts.filter(match_count.isNull()).withColumn(
        "_outcome", lit("inserted")
    )
    merged = union_all(
        df.select(*FACT_SCHEMA.names, "_outcome") for df in (updated, inserted)
    )
    staged, _ = run_in_parallel(
        lake.spark,
        lambda: table.stage(merged, kind=col("_outcome")),
        lambda: get_merge_conflicts_table(lake).replace(
            with_counts.filter(match_count > 1).select(*FACT_SCHEMA.names)
        ),
    )
    table.commit([staged], affected_parts)
    return table.read_with_kinds("outcome")


def _build_merge_metrics(outcome: Column | str) -> dict[str, Column]:
    sales_count = col("_sales")
    has_null_key = any_null(*GRAIN_KEYS)
    return {
        "sales": sum_or_zero(sales_count),
        "sales_lacking_a_key": sum_or_zero(sales_count, has_null_key),
        "sales_repeating_a_grain": sum_or_zero(sales_count - 1),
        "unknown_grains": count_if(has_null_key & ~col("_lacks_id")),
        "updated": count_if(lit(outcome) == "updated"),
    }


def _find_matched_grains(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return matched grains with their incoming row count and measures (valid only if the count is 1)."""
    measures = [F.max(name).alias(f"incoming_{name}") for name in MEASURES_SCHEMA.names]
    grains = incoming.groupBy(*GRAIN_KEYS).agg(row_count("matches"), *measures)
    return grains.join(existing.select(*GRAIN_KEYS).distinct(), GRAIN_KEYS, "left_semi")
