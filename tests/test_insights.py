"""Tests for estimates and ML models, using brute-force baselines or holdout data."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from starload.insights import forecast, prices, segments, suggestions
from starload.registry import get_named_queries
from starload.sources.stored import read_table
from tests import baselines
from tests.support import make_df, make_sale, values

parametrize_checks = pytest.mark.parametrize(
    "check", baselines.CHECKS, ids=lambda check: check.__name__
)


def run_baseline_check(spark, tables_dir: str, check) -> None:
    result_df = get_named_queries()[check.__name__](spark, tables_dir)
    check(
        pd.read_parquet(Path(tables_dir, "source_cars.parquet")), result_df.toPandas()
    )


@parametrize_checks
def test_meets_baseline_on_typical_data(spark, medium_dir, check):
    run_baseline_check(spark, medium_dir, check)


@parametrize_checks
def test_meets_baseline_on_edge_cases_without_broadcast(
    spark, awkward_dir, no_broadcast, check
):
    run_baseline_check(spark, awkward_dir, check)


@parametrize_checks
def test_empty_input_returns_no_rows(spark, empty_dir, check):
    assert get_named_queries()[check.__name__](spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("predict", "actual"),
    [
        (
            lambda sales_df: prices.backtest_prices(sales_df, (2022, 2023), 2024),
            "actual_price",
        ),
        (lambda sales_df: forecast.forecast_units(sales_df, 2024), "actual_units"),
    ],
    ids=["prices", "units"],
)
def test_holdout_year_does_not_leak_into_predictions(spark, small_dir, predict, actual):
    source_df = read_table(spark, small_dir, "source_cars")
    factor = when(col("sale_year") == 2024, 3).otherwise(1)
    scaled_df = source_df.withColumn("units_sold", col("units_sold") * factor)
    expected = [pytest.approx(row) for row in values(predict(source_df).drop(actual))]
    assert values(predict(scaled_df).drop(actual)) == expected


@pytest.mark.parametrize(("year", "units"), [(2022, 2), (2022, 200), (2023, 2)])
def test_forecast_is_robust_to_heavily_duplicated_sale(spark, medium_dir, year, units):
    duplicates_df = make_df(
        spark, [make_sale(sale_year=year, units_sold=units)] * 10_000
    )
    source_df = read_table(spark, medium_dir, "source_cars").union(duplicates_df)
    result_df = forecast.forecast_units(source_df, 2024)
    baselines.category_units_forecast(source_df.toPandas(), result_df.toPandas())


def test_price_prediction_for_unseen_ids_requires_training_data(spark):
    unseen_sale = make_sale(sale_year=2024, model_id="New-1", dealer_id="D7")

    def predict_prices(*rows: dict) -> list:
        return values(
            prices.backtest_prices(make_df(spark, rows), [2022], 2024),
            "predicted_price",
        )

    assert predict_prices(unseen_sale) == [None]
    assert predict_prices(unseen_sale, make_sale(revenue=250)) == [pytest.approx(250)]


def test_missing_revenue_estimates_are_close_to_holdout_values(spark, medium_dir):
    source_df = read_table(spark, medium_dir, "source_cars").where(
        "revenue > 0 AND units_sold > 0"
    )
    # branch_id is not a price feature, so use it to pass the actual revenue through.
    masked_columns = {
        "branch_id": col("revenue").cast("string"),
        "revenue": when(col("sale_day") != 15, col("revenue")),
    }
    estimates = prices.estimate_missing_revenue(
        source_df.withColumns(masked_columns)
    ).toPandas()
    relative_errors = (
        estimates.estimated_revenue / estimates.branch_id.astype(int) - 1
    ).abs()
    assert (
        len(relative_errors)
        == source_df.where("sale_day = 15 OR sale_day IS NULL").count()
    )
    assert relative_errors.notna().all() and relative_errors.median() < 0.1


def test_similar_dealers_share_a_segment(spark):
    sales = [make_sale(dealer_id=f"D{i}") for i in range(6)]
    assert set(values(segments.segment_dealers(make_df(spark, sales)), "segment")) == {
        0
    }
    with_outlier_df = segments.segment_dealers(make_df(spark, sales + sales[-1:] * 9))
    assert values(with_outlier_df, "row_count", "segment") == [(1, 0)] * 5 + [(10, 1)]


def test_suggests_all_unsold_models_when_fewer_than_five_remain(spark):
    dealer_models = {"D1": ["A-1", "A-2", "B-1"], "D2": ["A-1"]}
    rows = [
        make_sale(dealer_id=d, model_id=model)
        for d, models in dealer_models.items()
        for model in models
    ]
    suggested = values(suggestions.suggest_models(make_df(spark, rows)))
    assert suggested == [("D2", 1, "A-2"), ("D2", 2, "B-1")]
