"""Brute-force reference implementations and baselines in pandas, for queries with no SQL equivalent.

Each check takes the source table and a query result, and asserts that the result is correct or
meets a quality threshold.
"""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd

from starload.schemas import GRAIN_IDS

TRAINING_YEARS = [2022, 2023]


def get_purchases(source: pd.DataFrame, *required_columns: str) -> pd.DataFrame:
    df = source[(source.revenue > 0) & (source.units_sold > 0)].dropna(
        subset=list(required_columns)
    )
    return df.assign(price=df.revenue / df.units_sold)


def extract_category(df: pd.DataFrame) -> pd.Series:
    return df.model_id.map(lambda model: model.split("-")[0], na_action="ignore")


def equal_or_both_null(column: pd.Series, value) -> pd.Series:
    return column.isna() if pd.isna(value) else column == value


def dealer_identity_groups(source: pd.DataFrame, result: pd.DataFrame) -> None:
    lowercase_map = str.maketrans(ascii_uppercase, ascii_lowercase)
    groups, dealers_by_name = {}, {}
    for dealer, name in set(zip(source.dealer_id, source.dealer_name)):
        if dealer and dealer.strip(" "):
            groups[dealer] = {dealer}
            if name and name.strip(" "):
                dealers_by_name.setdefault(
                    name.strip(" ").translate(lowercase_map), set()
                ).add(dealer)
    for dealers in dealers_by_name.values():
        merged = set().union(*(groups[dealer] for dealer in dealers))
        groups.update(dict.fromkeys(merged, merged))
    expected = [(dealer, min(group), len(group)) for dealer, group in groups.items()]
    assert sorted(result.itertuples(index=False, name=None)) == sorted(expected)


def dealer_price_index(source: pd.DataFrame, result: pd.DataFrame) -> None:
    df = get_purchases(source, "dealer_id", "model_id")
    log_price, dealer_effect = np.log(df.price), 0.0
    for _ in range(10):
        model_effect = (
            (log_price - dealer_effect).groupby(df.model_id).transform("mean")
        )
        dealer_effect = (
            (log_price - model_effect).groupby(df.dealer_id).transform("mean")
        )
    expected = np.exp(dealer_effect).groupby(df.dealer_id).agg(["size", "first"])
    actual = result.set_index("dealer_id").sort_index()
    assert list(actual.row_count.items()) == list(expected["size"].items())
    np.testing.assert_allclose(actual.price_index, expected["first"], rtol=1e-9)


def unit_price_model(source: pd.DataFrame, result: pd.DataFrame) -> None:
    df = get_purchases(source, "dealer_id", "model_id")
    holdout_groups = df[df.sale_year == 2024].groupby(["model_id", "dealer_id"])
    expected = holdout_groups.revenue.sum() / holdout_groups.units_sold.sum()
    actual = result.set_index(["model_id", "dealer_id"]).sort_index()
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(actual.actual_price, expected)
    assert (np.isfinite(result.predicted_price) & (result.predicted_price > 0)).all()

    train_df = df[df.sale_year.isin(TRAINING_YEARS)]
    medians = result.model_id.map(train_df.groupby("model_id").price.median())
    baseline_error = (
        (medians.fillna(train_df.price.median()) / result.actual_price - 1)
        .abs()
        .median()
    )
    assert (
        result.predicted_price / result.actual_price - 1
    ).abs().median() <= 1.1 * baseline_error


def category_units_forecast(source: pd.DataFrame, result: pd.DataFrame) -> None:
    df = source[source.model_id.notna() & (source.units_sold > 0)]
    df = df[df.sale_month.between(1, 12)]
    units = (
        df.groupby([extract_category(df), "sale_month", "sale_year"])
        .units_sold.sum()
        .to_dict()
    )
    train_df = df[df.sale_year.isin(TRAINING_YEARS)]
    keys = list(zip(result.model_category, result.sale_month))
    assert sorted(keys) == [
        (c, m) for c in sorted(set(extract_category(train_df))) for m in range(1, 13)
    ]
    assert list(result.actual_units) == [units.get((*key, 2024), 0) for key in keys]
    assert (np.isfinite(result.forecast_units) & (result.forecast_units >= 0)).all()
    if len(train_df) >= 1_000:
        prior_year_units = [units.get((*key, 2023), 0) for key in keys]
        baseline_error = (result.actual_units - prior_year_units).abs().sum()
        assert (
            result.actual_units - result.forecast_units
        ).abs().sum() <= baseline_error


def dealer_segments(source: pd.DataFrame, result: pd.DataFrame) -> None:
    dealers = get_purchases(source, "dealer_id").groupby("dealer_id")
    actual = result.set_index("dealer_id").sort_index()
    assert list(actual.row_count.items()) == list(dealers.size().items())
    assert list(actual.units_sold) == list(dealers.units_sold.sum())
    assert list(actual.revenue) == list(dealers.revenue.sum())
    assert set(actual.segment) <= set(range(5))

    raw_features = [
        actual.row_count,
        actual.units_sold / actual.row_count,
        actual.revenue / actual.units_sold,
    ]
    features = np.log(pd.concat(raw_features, axis=1))
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    segments = features.groupby(actual.segment)
    assigned_sq_dist = ((features - segments.transform("mean")) ** 2).sum(axis=1)
    nearest_sq_dist = np.min(
        [((features - c) ** 2).sum(axis=1) for c in segments.mean().values], axis=0
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.97
    assert assigned_sq_dist.sum() <= 0.6 * (features**2).values.sum()


def dealer_model_suggestions(source: pd.DataFrame, result: pd.DataFrame) -> None:
    df = source[source.units_sold > 0].dropna(subset=["dealer_id", "model_id"])
    train_df = df[df.sale_year.isin(TRAINING_YEARS)]
    holdout_models = df[df.sale_year == 2024].groupby("dealer_id").model_id.agg(set)
    dealer_counts = train_df.groupby("model_id").dealer_id.nunique().to_dict()
    ranked_models = sorted(
        dealer_counts, key=lambda model: (-dealer_counts[model], model)
    )
    suggestions_by_dealer = dict(iter(result.sort_values("place").groupby("dealer_id")))
    assert set(suggestions_by_dealer) <= set(train_df.dealer_id)

    hits = baseline_hits = 0
    for dealer, sold_models in train_df.groupby("dealer_id").model_id.agg(set).items():
        eligible = [model for model in ranked_models if model not in sold_models]
        suggestions = suggestions_by_dealer.get(dealer, result[:0])
        assert list(suggestions.place) == list(range(1, min(len(eligible), 5) + 1))
        assert suggestions.model_id.is_unique and set(suggestions.model_id) <= set(
            eligible
        )
        hits += len(
            holdout_models.get(dealer, set()).intersection(suggestions.model_id)
        )
        baseline_hits += len(
            holdout_models.get(dealer, set()).intersection(eligible[:5])
        )
    if train_df.dealer_id.nunique() >= 20:
        assert hits >= baseline_hits


def approx_member_counts(source: pd.DataFrame, result: pd.DataFrame) -> None:
    levels = ["sale_year", "sale_month"]
    group_counts = [1] + [
        len(source.drop_duplicates(levels[:depth])) for depth in (1, 2)
    ]
    assert list(result.depth.value_counts().sort_index()) == group_counts
    for row in result.itertuples():
        df = source
        for level in levels[: row.depth]:
            df = df[equal_or_both_null(df[level], getattr(row, level))]
        assert row.row_count == len(df)
        columns_by_metric = {
            "branches": ["branch_id"],
            "dealers": ["dealer_id"],
            "grains": GRAIN_IDS,
        }
        for metric, columns in columns_by_metric.items():
            exact_count = len(df[columns].dropna().drop_duplicates())
            assert abs(getattr(row, metric) - exact_count) <= max(0.05 * exact_count, 2)


def approx_price_quantiles(source: pd.DataFrame, result: pd.DataFrame) -> None:
    df = get_purchases(source)
    categories = extract_category(df)
    assert len(result) == categories.nunique(dropna=False)
    for row in result.itertuples():
        prices = df.price[equal_or_both_null(categories, row.model_category)]
        assert row.row_count == len(prices)
        assert prices.min() <= row.p50 <= row.p90 <= row.p99 <= prices.max()
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (prices < estimate).sum() <= (quantile + 0.01) * len(prices)
            assert (prices <= estimate).sum() >= int((quantile - 0.01) * len(prices))


CHECKS = (
    dealer_identity_groups,
    dealer_price_index,
    unit_price_model,
    category_units_forecast,
    dealer_segments,
    dealer_model_suggestions,
    approx_member_counts,
    approx_price_quantiles,
)
