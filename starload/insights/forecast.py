"""Forecast a year of monthly units per model category from the previous two years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    element_at,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from starload.functions.sales import model_category, sum_or_zero, sums
from starload.operators.scratch import materialize

# Units above this cap in one sale count as bulk, a poor predictor of the same month next year.
REGULAR_ORDER_UNITS = 10
# A month is stable year over year if its higher total <= its lower total * factor + units.
YOY_TOLERANCE_FACTOR = 1.6
YOY_TOLERANCE_UNITS = 30
# Shrinkage priors: at this volume, a category's own estimate gets half the weight. For seasonality
# and growth, the remaining weight goes to the market estimate.
SEASON_PRIOR_UNITS = 30_000
GROWTH_PRIOR_UNITS = 10_000
BULK_PRIOR_ORDERS = 24

FORECAST_KEYS = ["model_category", "sale_month"]


def forecast_units(sales_df: DataFrame, year: int) -> DataFrame:
    """Return forecast and actual units for each category and month of ``year``.

    Every category sold in the previous two years gets twelve rows. The forecast is
    level * growth * seasonal share, plus the bulk volume common to both years spread evenly across
    months. Growth and seasonality are noisy for small categories, so they are shrunk towards the
    market estimates.

    For months outside the year-over-year tolerance, such as after a launch or a duplicate load, the
    difference is ignored and the later year is carried forward. Rows from ``year`` are used only
    for the actuals.
    """
    monthly_df = _monthly_units(sales_df, year)
    market_df = monthly_df.groupBy("sale_month").agg(*sums("earlier", "later"))
    stable_months = [
        row.sale_month for row in market_df.filter(_is_within_yoy_tolerance()).collect()
    ]
    is_stable = _is_within_yoy_tolerance() & col("sale_month").isin(stable_months)

    earlier, later = col("earlier"), col("later")
    adjusted_df = monthly_df.withColumns(
        {
            "units": when(is_stable, earlier + later).otherwise(
                2 * least(earlier, later)
            ),
            "rise": when(is_stable, later - earlier).otherwise(0),
        }
    )
    forecast = (
        when(is_stable, _regular_forecast(adjusted_df)).otherwise(later)
        + _bulk_forecast()
    )
    return adjusted_df.select(
        *FORECAST_KEYS, "actual_units", forecast.alias("forecast_units")
    )


def _monthly_units(sales_df: DataFrame, year: int) -> DataFrame:
    """Sum regular and bulk units by category and month for the ``earlier`` and ``later`` years."""
    units = col("units_sold")
    sale_year = col("sale_year")
    regular_units = least(units, lit(REGULAR_ORDER_UNITS))
    aggregates = [sum_or_zero(units, sale_year == year).alias("actual_units")]
    for name, in_year in (
        ("earlier", sale_year == year - 2),
        ("later", sale_year == year - 1),
    ):
        aggregates += [
            sum_or_zero(regular_units, in_year).alias(name),
            sum_or_zero(units - regular_units, in_year).alias(f"{name}_bulk"),
            count_if(in_year & (units > regular_units)).alias(f"{name}_orders"),
        ]
    totals_df = materialize(
        sales_df.filter(
            isnotnull("model_id") & (units > 0) & col("sale_month").between(1, 12)
        )
        .filter(sale_year.between(year - 2, year))
        .groupBy(model_category().alias("model_category"), "sale_month")
        .agg(*aggregates)
    )
    categories_df = (
        totals_df.filter(col("earlier") + col("later") > 0)
        .select("model_category")
        .distinct()
    )
    month_spine_df = categories_df.withColumn(
        "sale_month", explode(sequence(lit(1), lit(12)))
    )
    return month_spine_df.join(totals_df, FORECAST_KEYS, "left").fillna(0)


def _is_within_yoy_tolerance() -> Column:
    max_units = greatest("earlier", "later")
    min_units = least("earlier", "later")
    return max_units <= min_units * YOY_TOLERANCE_FACTOR + YOY_TOLERANCE_UNITS


def _regular_forecast(adjusted_df: DataFrame) -> Column:
    market_rows = sorted(
        adjusted_df.groupBy("sale_month").agg(*sums("units", "rise")).collect()
    )
    market_units = sum(row.units for row in market_rows)
    market_growth = sum(row.rise for row in market_rows) / (
        market_units + GROWTH_PRIOR_UNITS
    )
    market_seasonality = lit(
        [row.units / max(market_units, 1) for row in market_rows] or [0.0]
    )

    category_units = _sum_over_category("units")

    def shrink_ratio(
        numerator: Column, market_ratio: Column | float, prior_units: int
    ) -> Column:
        return (numerator + prior_units * market_ratio) / (category_units + prior_units)

    growth = shrink_ratio(_sum_over_category("rise"), market_growth, GROWTH_PRIOR_UNITS)
    seasonal_prior = element_at(market_seasonality, col("sale_month"))
    # The two years are (units - rise) / 2 and (units + rise) / 2; extrapolate by one more rise.
    yearly_units = category_units * greatest(0.5 + 1.5 * growth, lit(0.0))
    return yearly_units * shrink_ratio(col("units"), seasonal_prior, SEASON_PRIOR_UNITS)


def _bulk_forecast() -> Column:
    units, orders = (
        least(
            _sum_over_category(f"earlier_{suffix}"),
            _sum_over_category(f"later_{suffix}"),
        )
        for suffix in ("bulk", "orders")
    )
    return units / 12 * orders / (orders + BULK_PRIOR_ORDERS)


def _sum_over_category(col_name: str) -> Column:
    return F.sum(col_name).over(Window.partitionBy("model_category"))
