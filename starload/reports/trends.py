"""Time-series reports computed directly from sales records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    grouping_id,
    isnotnull,
    lead,
    lit,
    make_date,
    make_ym_interval,
    months_between,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from starload.functions.dates import day_number, has_plausible_month, has_valid_date_id
from starload.functions.sales import (
    is_purchase,
    model_category,
    row_count,
    sum_or_zero,
    sums,
)
from starload.functions.text import lower_ascii, trim_to_null
from starload.insights.identity import identity_groups
from starload.operators.scratch import materialize_with_metrics

TRAILING_DAYS = 28


def compute_yearly_branch_units(sales: DataFrame) -> DataFrame:
    """Return units sold per year and branch name, ordered by year and descending units."""
    return (
        sales.groupBy("sale_year", "branch_name")
        .agg(F.sum("units_sold").alias("total_units"))
        .orderBy(asc_nulls_first("sale_year"), desc_nulls_last("total_units"))
    )


def rollup_depth(*levels: str) -> Column:
    """Count the rollup levels a row is grouped by, to distinguish subtotals from null values."""
    return (len(levels) - bit_count(grouping_id())).alias("depth")


def build_sales_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales and distinct dealers by year, month and category, including a grand total."""
    levels = ("sale_year", "sale_month", "model_category")
    # Pre-aggregate, because a rollup replicates each input row once per level.
    return (
        sales.withColumn("model_category", model_category())
        .groupBy(*levels, "dealer_id")
        .agg(row_count(), *sums("revenue", "units_sold"))
        .rollup(*levels)
        .agg(
            rollup_depth(*levels),
            count_distinct("dealer_id").alias("dealers"),
            *sums("row_count", "revenue", "units_sold"),
        )
        .select("depth", *levels, "row_count", "dealers", "revenue", "units_sold")
    )


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Return each category's monthly revenue with month-over-month and year-over-year ratios."""
    return (
        sales.filter(has_plausible_month())
        .groupBy(model_category().alias("model_category"), "sale_year", "sale_month")
        .agg(*sums("revenue"))
        .withColumns(
            {
                "month_ratio": _ratio_to_prior_period(
                    "revenue", "model_category", months=1
                ),
                "year_ratio": _ratio_to_prior_period(
                    "revenue", "model_category", months=12
                ),
            }
        )
    )


def compute_purchasing_trends(source: DataFrame) -> DataFrame:
    """Compute purchase frequency, quantity and price metrics per sales channel and month.

    Sales have no customer id, so a purchase is a proxy for a customer, and the source system
    (showroom, web, fleet, etc.) for the customer segment. ``channel_share`` is the channel's share
    of the month's purchases, and ``year_ratio`` is the year-over-year ratio of its purchases.
    """
    purchase_condition = is_purchase()
    units = col("units_sold")
    monthly_totals = (
        source.filter(has_plausible_month())
        .groupBy(col("source_system").alias("channel"), "sale_year", "sale_month")
        .agg(
            count_if(purchase_condition).alias("purchases"),
            count_if(purchase_condition & (units > 1)).alias("multiple"),
            count_if(units < 0).alias("returns"),
            sum_or_zero(units, purchase_condition).alias("units_bought"),
            sum_or_zero("revenue", purchase_condition).alias("amount_spent"),
        )
    )
    all_channel_purchases = F.sum("purchases").over(
        Window.partitionBy("sale_year", "sale_month")
    )
    ratios = {
        "units_per_purchase": try_divide("units_bought", "purchases"),
        "price_per_unit": try_divide("amount_spent", "units_bought"),
        "multi_vehicle_share": try_divide("multiple", "purchases"),
        "return_rate": try_divide("returns", "purchases"),
        "channel_share": try_divide("purchases", all_channel_purchases),
        "year_ratio": _ratio_to_prior_period("purchases", "channel", months=12),
    }
    return monthly_totals.withColumns(ratios).drop("multiple")


def compute_category_loyalty(sales: DataFrame) -> DataFrame:
    """Compute model category transition rates between customers' consecutive purchase dates.

    A customer's category for a date is the one with the most units, with ties broken by lowest
    category. Window partitions are bounded to one row per valid date, even for the largest fleet
    customer.
    """
    purchases = sales.filter(has_valid_date_id() & (col("units_sold") > 0))
    top_category = F.min(struct(-col("units_sold"), "category"))["category"]
    customer_window = Window.partitionBy("customer_id").orderBy("date_id")
    from_category_total = F.sum("repurchases").over(Window.partitionBy("from_category"))
    return (
        purchases.dropna(subset=["customer_id", "model_id"])
        .groupBy("customer_id", "date_id", model_category().alias("category"))
        .agg(*sums("units_sold"))
        .groupBy("customer_id", "date_id")
        .agg(top_category.alias("from_category"))
        .withColumn("to_category", lead("from_category").over(customer_window))
        .filter(isnotnull("to_category"))
        .groupBy("from_category", "to_category", "customer_id")
        .agg(row_count("repurchases"))
        .groupBy("from_category", "to_category")
        .agg(*sums("repurchases"), row_count("customers"))
        .withColumn("share", col("repurchases") / from_category_total)
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute quarterly dealer retention, with cohorts defined by the quarter of first sale.

    Dealers are deduplicated by normalizing id whitespace and case and by merging ids linked by
    name. Blank ids are excluded. Each cohort has a row for every quarter through the latest one.
    """
    normalized_sales = sales.withColumn(
        "dealer_id", lower_ascii(trim_to_null("dealer_id"))
    )
    quarter = trunc(make_date("sale_year", "sale_month", lit(1)), "quarter")
    cohort_activity, metrics = materialize_with_metrics(
        normalized_sales.filter(is_purchase() & has_plausible_month())
        .groupBy("dealer_id", quarter.alias("quarter"))
        .agg(*sums("revenue"))
        .join(identity_groups(normalized_sales), "dealer_id")
        .groupBy("group_id", "quarter")
        .agg(*sums("revenue"))
        .withColumn(
            "first_quarter", F.min("quarter").over(Window.partitionBy("group_id"))
        )
        .groupBy("first_quarter", "quarter")
        .agg(row_count("active_dealers"), *sums("revenue")),
        last=F.max("quarter"),
    )

    last_quarter = lit(metrics["last"]).cast("date")
    step = make_ym_interval(months=lit(3))
    quarter_spine = cohort_activity.filter(
        col("quarter") == col("first_quarter")
    ).select(
        "first_quarter",
        explode(sequence("first_quarter", last_quarter, step)).alias("quarter"),
        col("active_dealers").alias("at_start"),
    )
    return (
        quarter_spine.join(cohort_activity, ["first_quarter", "quarter"], "left")
        .fillna(0)
        .select(
            "first_quarter",
            (months_between("quarter", "first_quarter") / 3)
            .cast("int")
            .alias("quarters_since"),
            "active_dealers",
            "revenue",
            (col("active_dealers") / col("at_start")).alias("retention"),
        )
    )


def compute_trailing_revenue(sales: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Return each branch's revenue per valid date and its total over the trailing ``days`` days.

    Window partitions are bounded to one row per day, even for the busiest branch.
    """
    trailing_window = (
        Window.partitionBy("branch_id").orderBy(day_number()).rangeBetween(1 - days, 0)
    )
    return (
        sales.filter(has_valid_date_id() & isnotnull("branch_id"))
        .groupBy("branch_id", "date_id")
        .agg(sum_or_zero("revenue").alias("day_revenue"))
        .withColumns(
            {
                "trailing_revenue": F.sum("day_revenue").over(trailing_window),
                "active_days": count("*").over(trailing_window).cast("int"),
            }
        )
    )


def _ratio_to_prior_period(measure: str, partition_key: str, months: int) -> Column:
    """Divide ``measure`` by its value ``months`` earlier; null if that is missing or <= 0."""
    month_index = col("sale_year") * 12 + col("sale_month")
    prior_window = (
        Window.partitionBy(partition_key)
        .orderBy(month_index)
        .rangeBetween(-months, -months)
    )
    return col(measure) / F.max(when(col(measure) > 0, col(measure))).over(prior_window)
