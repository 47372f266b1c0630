"""Tests for each silver recipe across bronze appends, rewrites and interrupted runs."""

import pytest

from starload.plans import gate
from starload.plans.silver import get_incomplete_sales_table, refresh_silver
from starload.schemas import BRONZE_SCHEMA
from tests.support import make_df, make_sale, stopped_at_commit, values


@pytest.fixture
def add_batch(spark, lake):
    def append_to_bronze(*rows: dict) -> None:
        batch_id = lake.bronze.commits + 1
        lake.bronze.append(
            make_df(
                spark, [row | {"batch_id": batch_id} for row in rows], BRONZE_SCHEMA
            )
        )

    return append_to_bronze


def test_changing_recipe_rebuilds_silver(lake, add_batch):
    add_batch(make_sale(model_id=" Ald-M1"), make_sale(dealer_id="\t"))
    refresh_silver(lake)
    assert values(lake.silver.read(), "model_category") == [" Ald", "Ald"]
    refresh_silver(lake, cleanse=True)
    assert values(lake.silver.read(), "model_category") == ["Ald"]
    assert values(get_incomplete_sales_table(lake).read(), "missing_id") == [
        "dealer_id"
    ]


def test_failure_between_quarantine_and_silver_commits_creates_no_duplicates(
    lake, add_batch
):
    add_batch(make_sale(revenue=1), make_sale(revenue=-1, branch_id=""))
    refresh_silver(lake, cleanse=True)
    add_batch(make_sale(revenue=2), make_sale(revenue=-2, branch_id=""))
    with stopped_at_commit(lake.silver):
        refresh_silver(lake, cleanse=True)
    add_batch(make_sale(revenue=3), make_sale(revenue=-3, branch_id=""))
    refresh_silver(lake := lake.reopened(), cleanse=True)
    assert values(lake.silver.read(), "revenue") == [1, 2, 3]
    assert values(get_incomplete_sales_table(lake).read(), "revenue") == [-3, -2, -1]


def test_quality_gate_routes_each_batch_exactly_once_despite_failed_commit(
    lake, add_batch
):
    unique_sales = [make_sale(revenue=i) for i in range(18)]
    add_batch(*unique_sales, make_sale(dealer_id=None), unique_sales[0])
    add_batch(*unique_sales, make_sale(dealer_id=None))
    with stopped_at_commit(lake.silver):
        gate.append_passing_batches(lake)
    add_batch(*unique_sales, unique_sales[0])
    gate.append_passing_batches(lake := lake.reopened())

    report = values(
        gate.build_gate_report(lake), "batch_id", "published", "silver_rows"
    )
    assert report == [(1, True, 20), (2, False, 0), (3, False, 0)]
    assert (
        values(gate.get_failed_batches_table(lake).read(), "batch_id")
        == [2] * 19 + [3] * 19
    )
