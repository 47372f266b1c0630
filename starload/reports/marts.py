"""Performance reports built from the star schema.

Single-dimension reports pre-aggregate the fact table by surrogate key, so both sides of the join
have one row per member regardless of data skew. Rows without a matching member form a null group
and still count towards the totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    isnotnull,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from starload.functions.dates import has_valid_date_id
from starload.functions.sales import rev_per_unit, row_count, sums
from starload.operators.frames import union_all
from starload.operators.ordering import with_descending_rank, with_running_total
from starload.operators.scratch import materialize
from starload.operators.star import lookup_natural_keys
from starload.schemas import (
    AMOUNTS,
    DIM_BRANCH,
    DIM_DATE,
    DIM_DEALER,
    DIM_MODEL,
    Dimension,
)

TOP_MODELS = 3


def build_branch_performance(fact: DataFrame, branches: DataFrame) -> DataFrame:
    """Return each branch's totals and revenue rank."""
    totals = _aggregate_by_member(fact, branches, DIM_BRANCH).withColumn(
        "rev_per_unit", rev_per_unit()
    )
    return with_descending_rank(totals, "revenue", DIM_BRANCH.id, "revenue_rank")


def build_dealer_performance(fact: DataFrame, dealers: DataFrame) -> DataFrame:
    """Return each dealer's totals and cumulative revenue share by descending revenue."""
    totals = _aggregate_by_member(fact, dealers, DIM_DEALER).drop("fact_rows")
    sort_order = [desc_nulls_last("revenue"), asc_nulls_last(DIM_DEALER.id)]
    return with_running_total(totals, sort_order, _widen_revenue(), "so_far").select(
        *totals.columns,
        rev_per_unit().alias("rev_per_unit"),
        _safe_ratio(col("so_far"), col("grand_total")).alias("cumulative_share"),
    )


def build_category_performance(fact: DataFrame, models: DataFrame) -> DataFrame:
    """Return totals, distinct models sold and revenue share per stored model category."""
    totals = materialize(
        _aggregate_by_key(fact, DIM_MODEL)
        .join(models, DIM_MODEL.key, "left")
        .groupBy("model_category")
        .agg(count_distinct(DIM_MODEL.id).alias("models_sold"), *sums(*AMOUNTS))
    )
    share = _safe_ratio(col("revenue"), totals.agg(F.sum(_widen_revenue())).scalar())
    return totals.withColumns({"rev_per_unit": rev_per_unit(), "revenue_share": share})


def build_daily_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Return daily totals with a running total of revenue."""
    totals = _aggregate_by_member(fact, dates, DIM_DATE)
    running_totals = with_running_total(
        totals, [asc_nulls_last(DIM_DATE.id)], col("revenue"), "so_far"
    )
    running_revenue = when(isnotnull(DIM_DATE.id), col("so_far"))
    return running_totals.select(
        *totals.columns, running_revenue.alias("running_revenue")
    )


def get_top_models(
    fact: DataFrame, branches: DataFrame, models: DataFrame, top_n: int = TOP_MODELS
) -> DataFrame:
    """Return each branch's ``top_n`` models by units sold, breaking ties by lowest model id."""
    units = fact.select(DIM_BRANCH.key, DIM_MODEL.key, "units_sold")
    units_with_ids = lookup_natural_keys(
        units, {DIM_MODEL: models, DIM_BRANCH: branches}
    )
    rank_window = Window.partitionBy(DIM_BRANCH.id).orderBy(
        desc("total_units"), DIM_MODEL.id
    )
    return (
        units_with_ids.filter(
            isnotnull(DIM_BRANCH.id) & isnotnull(DIM_MODEL.id) & isnotnull("units_sold")
        )
        .groupBy(DIM_BRANCH.id, DIM_MODEL.id)
        .agg(F.sum("units_sold").alias("total_units"))
        .select(
            DIM_BRANCH.id,
            row_number().over(rank_window).alias("place"),
            DIM_MODEL.id,
            "total_units",
        )
        .filter(col("place") <= top_n)
    )


def aggregate_sales_by_historical_name(
    fact: DataFrame, dealers: DataFrame, dates: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate each dealer's sales by its name as of the sale date, according to ``history``.

    All fact rows are included. ``name_source`` records how the name was resolved: ``on_the_day``
    for a point-in-time match, ``earliest`` if the sale predates the history or has no valid date,
    or ``stored`` if the dealer has no history. Sales without a dealer form a null group.

    Daily totals and name changes are unioned into one timeline per dealer, which avoids a range
    join and bounds each window partition by the number of dates.
    """
    fact_with_ids = lookup_natural_keys(
        fact.select(DIM_DEALER.key, DIM_DATE.key, *AMOUNTS),
        {DIM_DATE: dates, DIM_DEALER: dealers},
    )
    valid_date_id = when(has_valid_date_id(), col(DIM_DATE.id)).alias(DIM_DATE.id)
    daily_totals = fact_with_ids.groupBy(DIM_DEALER.id, valid_date_id).agg(
        row_count("fact_rows"), *sums(*AMOUNTS)
    )
    version = struct("version_no", "dealer_name").alias("version")
    name_changes = history.select(
        DIM_DEALER.id, col("valid_from").alias(DIM_DATE.id), version
    )
    lowest_key_name = min_by("dealer_name", DIM_DEALER.key).alias("name")
    stored_names = dealers.dropna().groupBy(DIM_DEALER.id).agg(lowest_key_name)

    dealer_window = Window.partitionBy(DIM_DEALER.id)
    name_candidates = {
        "on_the_day": F.max("version").over(dealer_window.orderBy(DIM_DATE.id)),
        "earliest": F.min("version").over(dealer_window),
        "stored": F.max("name").over(dealer_window),
    }
    resolved_version = coalesce("on_the_day", "earliest")
    name_source = coalesce(*(when(isnotnull(name), name) for name in name_candidates))
    return (
        union_all([daily_totals, name_changes, stored_names])
        .withColumns(name_candidates)
        .filter(isnotnull("fact_rows"))
        .groupBy(
            DIM_DEALER.id,
            resolved_version["version_no"].alias("version_no"),
            coalesce(resolved_version["dealer_name"], "stored").alias("dealer_name"),
            name_source.alias("name_source"),
        )
        .agg(*sums("fact_rows", *AMOUNTS))
    )


def _aggregate_by_key(fact: DataFrame, dimension: Dimension) -> DataFrame:
    return fact.groupBy(dimension.key).agg(row_count("fact_rows"), *sums(*AMOUNTS))


def _aggregate_by_member(
    fact: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Aggregate the fact table by natural key, across all of its surrogate keys.

    Attributes come from the lowest surrogate key, even if no fact row references it.
    """
    members_with_id = dim_df.filter(isnotnull(dimension.id))
    attributes = [
        min_by(name, dimension.key).alias(name) for name in dimension.attributes
    ]
    return (
        _aggregate_by_key(fact, dimension)
        .join(members_with_id, dimension.key, "full" if attributes else "left")
        .groupBy(dimension.id)
        .agg(*attributes, *sums("fact_rows", *AMOUNTS))
        .filter(isnotnull("fact_rows"))
    )


def _widen_revenue() -> Column:
    """Cast revenue to decimal: the grand total can overflow 64 bits before any member's does."""
    return col("revenue").cast("decimal(28, 0)")


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator.cast("double"), denominator.cast("double"))
