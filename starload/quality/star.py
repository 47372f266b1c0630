"""Data quality checks for the gold layer: key integrity and reconciliation against bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    when,
)

from starload.functions.sales import row_count, sum_or_zero, sums
from starload.operators.frames import union_all
from starload.operators.lookup import lookup_join
from starload.operators.scratch import materialize
from starload.operators.star import Dimensions, lookup_natural_keys
from starload.schemas import (
    AMOUNTS,
    DIM_BRANCH,
    DIM_DATE,
    DIM_DEALER,
    GRAIN_IDS,
    GRAIN_KEYS,
    DIM_MODEL,
    Dimension,
)


def check_key_integrity(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count duplicate or null ids, unused keys and null or orphaned fact keys per dimension."""

    def check_dimension(dimension: Dimension, dim_df: DataFrame) -> DataFrame:
        fact_counts = fact.groupBy(dimension.key).agg(row_count("fact_rows"))
        dim_keys = dim_df.select(
            dimension.key, dimension.id, col(dimension.key).alias("stored")
        )
        has_key = isnotnull(dimension.key)
        has_id = isnotnull(dimension.id)
        stats_by_id = (
            dim_keys.join(fact_counts, dimension.key, "full")
            .groupBy(dimension.id)
            .agg(
                count("stored").alias("keys"),
                F.max("stored").alias("max_key"),
                count_if(isnull("fact_rows")).alias("unused_keys"),
                sum_or_zero("fact_rows", ~has_key).alias("fact_null_rows"),
                sum_or_zero("fact_rows", has_key & isnull("stored")).alias(
                    "fact_orphan_rows"
                ),
            )
        )
        count_columns = ("unused_keys", "fact_null_rows", "fact_orphan_rows")
        return stats_by_id.agg(
            lit(dimension.name).alias("dimension"),
            sum_or_zero("keys").alias("member_rows"),
            F.max("max_key").alias("max_key"),
            sum_or_zero("keys", ~has_id).alias("null_id_rows"),
            count_if(has_id & (col("keys") > 1)).alias("repeated_ids"),
            *(sum_or_zero(name).alias(name) for name in count_columns),
        )

    return union_all(
        check_dimension(dimension, dim_df) for dimension, dim_df in dimensions.items()
    )


def reconcile(bronze: DataFrame, fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the grains whose totals differ between bronze and the fact table on common dates.

    The common dates are computed first so that all other rows are filtered out before any shuffle.
    """
    common_dates = materialize(
        dimensions[DIM_DATE]
        .join(fact.select(DIM_DATE.key).distinct(), DIM_DATE.key, "left_semi")
        .join(bronze.select(DIM_DATE.id).distinct(), DIM_DATE.id, "left_semi")
    )
    filtered_bronze = lookup_join(
        bronze.select(*GRAIN_IDS, *AMOUNTS), common_dates, [DIM_DATE.id], "left_semi"
    )
    filtered_fact = lookup_join(
        fact.select(*GRAIN_KEYS, *AMOUNTS), common_dates, [DIM_DATE.key], "inner"
    )
    other_dimensions = {
        dimension: dimensions[dimension]
        for dimension in (DIM_MODEL, DIM_BRANCH, DIM_DEALER)
    }
    fact_with_ids = lookup_natural_keys(filtered_fact, other_dimensions)

    def prefix_measures(df: DataFrame, layer: str) -> DataFrame:
        return df.select(
            *GRAIN_IDS,
            col("revenue").alias(f"{layer}_revenue"),
            col("units_sold").alias(f"{layer}_units"),
            lit(1).alias(f"{layer}_rows"),
        )

    measure_columns = ["bronze_revenue", "bronze_units", "fact_revenue", "fact_units"]
    revenue_matches = equal_null("bronze_revenue", "fact_revenue")
    totals_match = revenue_matches & equal_null("bronze_units", "fact_units")
    status = (
        when(isnull("fact_rows"), "missing_in_fact")
        .when(isnull("bronze_rows"), "missing_in_bronze")
        .when(~totals_match, "differs")
    )
    return (
        union_all(
            [
                prefix_measures(filtered_bronze, "bronze"),
                prefix_measures(fact_with_ids, "fact"),
            ]
        )
        .groupBy(*GRAIN_IDS)
        .agg(*sums(*measure_columns, "bronze_rows", "fact_rows"))
        .select(*GRAIN_IDS, *measure_columns, status.alias("status"))
        .filter(isnotnull("status"))
    )
