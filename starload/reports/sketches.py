"""Approximate aggregates that use small mergeable sketches to avoid a full-table shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from starload.functions.sales import (
    any_null,
    is_purchase,
    model_category,
    rev_per_unit,
    row_count,
    sums,
)
from starload.operators.frames import coalesce_for_sketches, union_all
from starload.operators.parallel import run_in_parallel
from starload.reports.trends import rollup_depth
from starload.schemas import GRAIN_IDS, INT, LONG, schema
from starload.tables.lake import Lake

# 2^14 registers give a standard error of 0.8%, using at most 16 kB per sketch.
REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_PERCENT = 1

DISTINCT_COUNT_COLUMNS = {
    "branches": ["branch_id"],
    "dealers": ["dealer_id"],
    "grains": GRAIN_IDS,
}
MONTH_SCHEMA = schema(sale_year=INT, sale_month=INT)
MONTHLY_SUMMARY_SCHEMA = schema(
    MONTH_SCHEMA, row_count=LONG, **dict.fromkeys(DISTINCT_COUNT_COLUMNS, BinaryType())
)


def store_monthly_summaries(lake: Lake, sales: DataFrame) -> DataFrame:
    """Store each month's row count and HyperLogLog sketches, and return the written rows."""

    def build_sketch(id_columns: Sequence[str]) -> Column:
        # Hash first to support composite keys and empty strings, which the sketch would skip.
        return hll_sketch_agg(
            when(~any_null(*id_columns), xxhash64(*id_columns)), REGISTER_BITS
        )

    sketches = [
        build_sketch(id_columns).alias(name)
        for name, id_columns in DISTINCT_COUNT_COLUMNS.items()
    ]
    summaries = (
        coalesce_for_sketches(sales)
        .groupBy(*MONTH_SCHEMA.names)
        .agg(row_count(), *sketches)
    )
    return lake.table("gold/monthly_summaries", MONTHLY_SUMMARY_SCHEMA).replace(
        summaries
    )


def estimate_member_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct branches, dealers and grains per month, per year and overall."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    ]
    return (
        summaries.rollup(*MONTH_SCHEMA.names)
        .agg(rollup_depth(*MONTH_SCHEMA.names), *sums("row_count"), *estimates)
        .select("depth", *MONTHLY_SUMMARY_SCHEMA.names)
    )


def estimate_price_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of purchase unit prices per model category."""
    estimates = percentile_approx(
        rev_per_unit(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        coalesce_for_sketches(sales.filter(is_purchase()))
        .groupBy(model_category().alias("model_category"))
        .agg(row_count(), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: float = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Return the values of the string ``columns`` that appear in at least ``min_percent``% of rows.

    A frequent-items sketch, which has no false negatives, yields up to 200 / min_percent candidates
    per column. A second pass counts only those, so the long tail of values is never shuffled.
    """
    frequent_items = coalesce_for_sketches(df).freqItems(
        list(columns), min_percent / 200
    )
    candidates, total_rows = run_in_parallel(
        df.sparkSession, frequent_items.first, df.count
    )
    counts = union_all(
        df.filter(col(name).isin([value for value in values if value is not None]))
        .groupBy(lit(name).alias("column_name"), col(name).alias("member_id"))
        .agg(row_count("estimated_rows"))
        for name, values in zip(columns, candidates, strict=True)
    )
    return counts.filter(col("estimated_rows") * 100 >= total_rows * min_percent)
