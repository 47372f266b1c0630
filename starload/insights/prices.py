"""Log-linear price models with vehicle model, dealer and time effects."""

from collections.abc import Callable, Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    isnotnull,
    isnull,
    lit,
    rint,
    when,
    zeroifnull,
)

from starload.functions.dates import has_plausible_month
from starload.functions.sales import (
    is_purchase,
    model_category,
    rev_per_unit,
    row_count,
    sums,
)
from starload.operators.lookup import lookup_join, lookup_join_all
from starload.operators.median import lower_median
from starload.operators.scratch import materialize
from starload.schemas import GRAIN_IDS, LONG

FIT_ITERATIONS = 10
# A price that deviates from its model's median by this factor is treated as a data entry error.
OUTLIER_FACTOR = 2
# Shrinkage priors: an effect estimated from this many sales gets half weight.
DEALER_PRIOR_SALES = 2
TREND_PRIOR_SALES = 50


def compute_price_indexes(
    sales_df: DataFrame, iterations: int = FIT_ITERATIONS
) -> DataFrame:
    """Compute each dealer's price index, adjusted for model mix; 1.05 is 5% above other dealers.

    Model and dealer effects on log price are fitted alternately, starting from dealer effects of 0.
    Sales are aggregated to one row per dealer and model, and repartitioned by dealer once. As long
    as the model effects can be broadcast, they are the only data shuffled in each iteration.
    """
    dealer_model_df = (
        _filter_purchases(sales_df)
        .groupBy("dealer_id", "model_id")
        .agg(row_count("rows"), F.sum(F.log(rev_per_unit())).alias("log_prices"))
        .repartition("dealer_id")
        .sortWithinPartitions("dealer_id")
        .persist()
    )
    dealer_window = Window.partitionBy("dealer_id")

    def sum_residuals(effect_col: str) -> Column:
        return F.sum(col("log_prices") - col("rows") * col(effect_col))

    try:
        fitted_df = dealer_model_df.withColumn("dealer_effect", lit(0.0))
        for _ in range(iterations):
            model_effect = (sum_residuals("dealer_effect") / F.sum("rows")).alias(
                "model_effect"
            )
            models_df = materialize(fitted_df.groupBy("model_id").agg(model_effect))
            dealer_effect = sum_residuals("model_effect").over(dealer_window) / F.sum(
                "rows"
            ).over(dealer_window)
            fitted_df = lookup_join(
                dealer_model_df, models_df, ["model_id"]
            ).withColumn("dealer_effect", dealer_effect)
        price_index = exp(F.max("dealer_effect")).alias("price_index")
        return materialize(
            fitted_df.groupBy("dealer_id").agg(
                F.sum("rows").alias("row_count"), price_index
            )
        )
    finally:
        dealer_model_df.unpersist()


def predict_prices(
    history_df: DataFrame, input_df: DataFrame, year: Column
) -> DataFrame:
    """Add the ``predicted_price`` per unit in ``year`` to rows with a model_id and a dealer_id.

    The prediction is the model's median price in ``history_df``, adjusted for the yearly trend and
    the dealer's typical markup. Unseen models fall back to the category average, then the global
    average. Unseen dealers get no markup, and null years get no trend adjustment. The prediction is
    null if there is no history.
    """
    purchases_df = _filter_purchases(history_df).withColumn("price", rev_per_unit())
    medians_df = lower_median(purchases_df, "model_id", "price", "median")
    models_df = medians_df.withColumn("model_level", F.log("median"))
    categories_df = models_df.groupBy(model_category().alias("category")).agg(
        avg("model_level").alias("category_level")
    )

    prices_df = purchases_df.select("model_id", "dealer_id", "sale_year", "price")
    markup = F.log("price") - col("model_level")
    markups_df = materialize(
        lookup_join(prices_df, models_df, ["model_id"], "inner")
        .filter(F.abs(markup) < log(OUTLIER_FACTOR))
        .groupBy("dealer_id", "sale_year")
        .agg(row_count("rows"), F.sum(markup).alias("markups"))
    )
    trend = _fit_trend(markups_df)
    detrended_markups = F.sum(col("markups") - col("rows") * trend(col("sale_year")))
    dealers_df = markups_df.groupBy("dealer_id").agg(
        (detrended_markups / (F.sum("rows") + DEALER_PRIOR_SALES)).alias(
            "dealer_markup"
        )
    )

    lookups = [
        (models_df, ["model_id"]),
        (categories_df, ["category"]),
        (dealers_df, ["dealer_id"]),
    ]
    enriched_df = lookup_join_all(
        input_df.withColumn("category", model_category()), lookups
    )
    fallback_level = coalesce(
        "category_level", models_df.agg(avg("model_level")).scalar()
    )
    base_price = coalesce("median", exp(fallback_level))
    price = base_price * exp(trend(year) + zeroifnull("dealer_markup"))
    return enriched_df.select(*input_df.columns, price.alias("predicted_price"))


def backtest_prices(
    sales_df: DataFrame, training_years: Sequence[int], year: int
) -> DataFrame:
    """Return actual and predicted prices for each model and dealer with purchases in ``year``."""
    actual_df = (
        _filter_purchases(sales_df.filter(col("sale_year") == year))
        .groupBy("model_id", "dealer_id")
        .agg(*sums("revenue", "units_sold"))
        .select("model_id", "dealer_id", rev_per_unit().alias("actual_price"))
    )
    history_df = sales_df.filter(col("sale_year").isin(*training_years))
    return predict_prices(history_df, materialize(actual_df), lit(year))


def estimate_missing_revenue(sales_df: DataFrame) -> DataFrame:
    """Return sales with units but null revenue, imputing ``estimated_revenue`` from other sales.

    Revenue sums skip these rows, so the estimates show how much the reports understate revenue.
    """
    missing_revenue_df = sales_df.filter(isnull("revenue") & isnotnull("units_sold"))
    year = when(has_plausible_month(), col("sale_year")).alias("year")
    input_df = missing_revenue_df.select(*GRAIN_IDS, "units_sold", year)
    predictions_df = predict_prices(
        sales_df.filter(has_plausible_month()), input_df, col("year")
    )
    estimate = rint(col("predicted_price") * col("units_sold")).try_cast(LONG)
    return predictions_df.select(
        *GRAIN_IDS, "units_sold", estimate.alias("estimated_revenue")
    )


def _filter_purchases(sales_df: DataFrame) -> DataFrame:
    return sales_df.filter(
        is_purchase() & isnotnull("model_id") & isnotnull("dealer_id")
    )


def _fit_trend(markups_df: DataFrame) -> Callable[[Column], Column]:
    """Fit a least-squares trend of markup by year and return it as a function of a year column."""
    yearly_totals = (
        markups_df.groupBy("sale_year").agg(*sums("rows", "markups")).dropna().collect()
    )
    n_sales = sum(row.rows for row in yearly_totals)
    mean_year = sum(row.rows * row.sale_year for row in yearly_totals) / max(n_sales, 1)
    mean_markup = sum(row.markups for row in yearly_totals) / (
        n_sales + TREND_PRIOR_SALES
    )
    sum_squares = sum(
        row.rows * (row.sale_year - mean_year) ** 2 for row in yearly_totals
    )
    sum_products = sum(
        row.markups * (row.sale_year - mean_year) for row in yearly_totals
    )
    slope = (
        sum_products / sum_squares * n_sales / (n_sales + TREND_PRIOR_SALES)
        if sum_squares
        else 0.0
    )
    return lambda year: mean_markup + zeroifnull(slope * (year - mean_year))
