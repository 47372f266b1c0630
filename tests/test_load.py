"""End-to-end tests for incremental loads, with interrupted runs, task failures and late data."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from starload.checks import CheckFailed
from starload.plans.fact import restate_late_dates, read_silver_for_dates
from starload.plans.load import run_load
from starload.plans.queries import fact_first_load
from starload.plans.system_marks import extract_per_system
from starload.schemas import ATTRIBUTES, DIM_DEALER, GRAIN_IDS, MEASURES_SCHEMA
from starload.sources.stored import read_table
from starload.tables.lake import Lake
from tests.support import (
    collect_fact_with_ids,
    list_table_files,
    make_df,
    get_physical_plan,
    make_sale,
    sale_on,
    stopped_at_commit,
    values,
    get_table_versions,
    write_parquet_file,
)

STAR_COLUMNS = [*GRAIN_IDS, *ATTRIBUTES, *MEASURES_SCHEMA.names]


def test_load_records_metrics_and_rerun_is_noop(spark, lake, tmp_path):
    rows = [
        make_sale(),
        make_sale(),
        make_sale(dealer_id=None),
        make_sale(date_id="DT1"),
    ]
    source_df = spark.read.parquet(
        write_parquet_file(tmp_path / "source.parquet", rows)
    )
    run_load(lake, source_df)
    assert lake.silver.notes["figures"] == {
        "rows": 3,
        "null_id_rows": 1,
        "set_aside": 0,
    }
    expected = {
        "rows": 2,
        "sales": 3,
        "sales_lacking_a_key": 1,
        "sales_repeating_a_grain": 1,
    }
    assert expected.items() <= lake.fact.notes["figures"].items()

    versions_before = get_table_versions(lake)
    assert (
        run_load(lake.reopened(), source_df) is None
        and get_table_versions(lake) == versions_before
    )


def test_incremental_load_matches_full_load(spark, lake, awkward_dir):
    source_df = read_table(spark, awkward_dir, "source_cars")
    for cutoff in ("DT00009", "DT00036", "DT99999"):
        run_load(lake.reopened(), source_df.filter(col("date_id") <= cutoff))
    full_load_lake = Lake(spark, f"{lake.root} at once")
    run_load(full_load_lake, source_df)
    assert collect_fact_with_ids(lake, *STAR_COLUMNS) == collect_fact_with_ids(
        full_load_lake, *STAR_COLUMNS
    )


def test_next_run_recovers_from_failure_before_any_commit(spark, lake):
    rows = [sale_on(1, dealer_id="D9")]
    run_load(lake, make_df(spark, rows))
    published_dealers = set()
    tables = [
        lake.bronze,
        lake.mark,
        lake.silver,
        lake.dimensions[DIM_DEALER],
        lake.fact,
    ]
    for day, table in enumerate(tables, start=2):
        rows.append(sale_on(day, dealer_id=f"D{10 - day}"))
        with stopped_at_commit(table):
            run_load(lake.reopened(), make_df(spark, rows))
        assert spark.table("gold.factsales").count() == 1
        published_dealers.update(values(spark.table("gold.dim_dealer")))

    run_load(lake.reopened(), make_df(spark, rows))
    columns = ("date_id", "dealer_id", "revenue")
    assert collect_fact_with_ids(lake, *columns) == values(
        make_df(spark, rows), *columns
    )
    assert published_dealers == set(values(spark.table("gold.dim_dealer")))


def test_late_arriving_rows_restate_only_affected_dates(spark, lake):
    lake.source.append(
        make_df(spark, [*map(sale_on, range(1, 321)), make_sale(date_id=None)])
    )
    run_load(lake, lake.source)
    silver_files = list_table_files(lake.silver)
    fact_files = list_table_files(lake.fact)
    lake.source.append(
        make_df(spark, [*map(sale_on, (315, 316, 321)), make_sale(date_id="")])
    )
    merge_result = run_load(lake, lake.source, late_days=5)

    assert values(merge_result.written, "revenue") == [100, 200]
    totals = dict(collect_fact_with_ids(lake, "date_id", "units_sold"))
    assert totals == {f"DT{day:05d}": 2 if day == 316 else 1 for day in range(1, 322)}
    assert (
        silver_files < list_table_files(lake.silver)
        and len(fact_files) > len(fact_files - list_table_files(lake.fact)) == 1
    )
    plan = get_physical_plan(
        read_silver_for_dates(lake, make_df(spark, [sale_on(316)]))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*\(period#\d+ = 2\)", plan)
    assert values(lake.invalid_dates.read(), "date_id") == [None, ""]
    assert lake.invalid_dates.notes["figures"] == {
        "arrived": 4,
        "rows": 1,
        "not_above_mark": 2,
    }
    assert run_load(lake, lake.source, late_days=5) is None


def test_trial_load_does_not_replace_production_catalog_tables(spark, lake):
    run_load(lake, make_df(spark, [make_sale(), make_sale()]))
    assert fact_first_load(spark, lake.root).count() == 2
    assert values(spark.table("gold.factsales"), "revenue") == [200]
    assert values(spark.table("trial_gold.factsales"), "revenue") == [100, 100]


@pytest.mark.parametrize(("recipe", "dealers"), [("cleansed", ["D1"]), ("gated", [])])
def test_silver_recipe_determines_fact_rows(spark, lake, recipe, dealers):
    run_load(
        lake,
        make_df(
            spark, [make_sale(), make_sale(dealer_id="D1 "), make_sale(dealer_id=None)]
        ),
        recipe,
    )
    assert collect_fact_with_ids(lake, "dealer_id") == dealers


def test_silver_recipe_is_persisted_and_cannot_change_once_fact_exists(spark, lake):
    run_load(lake, make_df(spark, [sale_on(1, dealer_id="D1 ")]), "cleansed")
    next_batch_df = make_df(spark, [sale_on(2, dealer_id=" D1")])
    with pytest.raises(CheckFailed, match="recipe"):
        run_load(lake, next_batch_df, "plain")
    run_load(lake, next_batch_df)
    assert collect_fact_with_ids(lake, "dealer_id") == ["D1", "D1"]


def test_switch_to_per_system_watermarks_is_irreversible(spark, lake):
    source_df = make_df(
        spark, [sale_on(1), sale_on(5), sale_on(3, source_system="slow")]
    )
    run_load(lake, source_df.filter("date_id = 'DT00001'"), until="mark")
    extract_per_system(lake, source_df)
    with pytest.raises(CheckFailed, match="a mark per system"):
        run_load(lake, source_df)
    run_load(lake, source=None)
    assert collect_fact_with_ids(lake, "date_id", "revenue") == values(
        source_df, "date_id", "revenue"
    )


def test_task_retries_do_not_affect_rows_or_metrics(spark, lake):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    source_df = make_df(spark, map(sale_on, range(1, 41))).coalesce(2)
    run_load(lake, source_df.mapInArrow(fail_on_first_attempt, source_df.schema))
    assert lake.bronze.notes["figures"]["rows"] == lake.bronze.read().count() == 40
    assert collect_fact_with_ids(lake, "revenue") == [100] * 40
