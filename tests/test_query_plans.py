"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from starload.functions.dates import is_in_day_range
from starload.plans.fact import build_fact_rows
from starload.plans.silver import standardize_sales
from starload.registry import get_named_queries
from starload.sources.stored import read_dimensions, read_table
from tests.support import get_physical_plan, make_sale, sale_on, write_parquet_file


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning columns of each hash shuffle in the plan."""
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", columns) for columns in keys]


def test_day_range_filter_skips_old_files_despite_invalid_dates(spark, tmp_path):
    for start_day in (0, 100, 200):
        rows = [sale_on(start_day + i % 100) for i in range(1_000)]
        write_parquet_file(
            tmp_path / f"{start_day}.parquet",
            [make_sale(date_id=""), *rows, make_sale(date_id="dt1")],
        )
    filtered_df = spark.read.parquet(str(tmp_path)).filter(
        is_in_day_range(range(250, 280))
    )
    assert len(filtered_df.collect()) == 300
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1_002


def test_silver_plan_has_no_shuffle_or_python_udf(spark, small_dir):
    plan = get_physical_plan(
        standardize_sales(read_table(spark, small_dir, "bronze_cars"))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_small_dimensions_use_broadcast_joins(spark, small_dir):
    sales_df = read_table(spark, small_dir, "bronze_cars")
    plan = get_physical_plan(
        build_fact_rows(sales_df, read_dimensions(spark, small_dir))
    )
    assert plan.count("BroadcastHashJoin") == 4 and "dealer_name" not in plan


def test_large_dimensions_use_salted_joins(spark, medium_dir, no_broadcast):
    sales_df = read_table(spark, medium_dir, "bronze_cars")
    plan = get_physical_plan(
        build_fact_rows(sales_df, read_dimensions(spark, medium_dir))
    )
    assert plan.count(
        "ShuffledHashJoin"
    ) == 4 and "branch_id, _salt" in get_shuffle_keys(plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("units_by_year_branch", "units_sold:bigint,sale_year:int,branch_name:string"),
    ],
)
def test_reports_use_column_pruning_and_partial_aggregation(
    spark, small_dir, name, columns
):
    plan = get_physical_plan(get_named_queries()[name](spark, small_dir))
    assert f"ReadSchema: struct<{columns}>" in plan
    assert len(get_shuffle_keys(plan)) == 1 and "partial_" in plan


@pytest.mark.parametrize("name", ["mart_branch", "mart_dealer", "surrogate_keys_dense"])
def test_global_ordering_of_growing_tables_avoids_single_partition(
    spark, small_dir, name
):
    assert "SinglePartition" not in get_physical_plan(
        get_named_queries()[name](spark, small_dir)
    )
