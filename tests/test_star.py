"""Tests for merging, repairing and publishing the dimension and fact tables."""

from collections import Counter
from datetime import datetime
from functools import partial

import pytest

from starload.checks import CheckFailed
from starload.functions.dates import PERIOD_DAYS, date_id_text
from starload.operators.sizes import get_shuffle_partitions
from starload.plans import fact, publish
from starload.plans.dimensions import extract_members, merge_members
from starload.plans.repair import repair_star
from starload.plans.silver import to_silver
from starload.schemas import DIM_BRANCH, DIM_DATE, DIM_DEALER, FACT_SCHEMA, DIM_MODEL
from tests.support import (
    collect_fact_with_ids,
    list_table_files,
    make_df,
    make_sale,
    sale_on,
    track_shuffle_rows,
    stopped_at_commit,
    values,
)

DIMENSION_ROWS = {
    DIM_MODEL: [(1, "Ald-M1", "Ald")],
    DIM_BRANCH: [(1, "B1", "North Yard")],
    DIM_DEALER: [(1, "D1", "Hill"), (9, "D1", "Hill again"), (5, None, "nobody")],
    DIM_DATE: [(1, "DT00001"), (2, "DT00002")],
}


def make_fact_row(revenue: int, dealer_key: int | None = 1, date_key: int = 1) -> tuple:
    return (revenue, 1, float(revenue), 1, 1, dealer_key, date_key)


@pytest.fixture
def star(spark, lake):
    """Return a lake with all four dimensions populated and no fact table."""
    for dimension, rows in DIMENSION_ROWS.items():
        lake.dimensions[dimension].replace(make_df(spark, rows, dimension.schema))
    return lake


@pytest.fixture
def merge_dealers(spark, lake):
    def merge(*sales: dict) -> list:
        merge_members(
            lake,
            DIM_DEALER,
            extract_members(make_df(spark, sales), DIM_DEALER),
            is_portion=True,
        )
        return values(spark.table("gold.dim_dealer"))

    return merge


def test_surrogate_keys_are_stable_and_consecutive_from_one(merge_dealers):
    initial_sales = [
        make_sale(dealer_id=dealer, dealer_name=None)
        for dealer in ("D5", None, "D3", "D5")
    ]
    assert (
        merge_dealers(*initial_sales)
        == merge_dealers(*initial_sales)
        == [(1, "D3", None), (2, "D5", None)]
    )
    dealers = merge_dealers(
        *initial_sales, make_sale(dealer_id="D4"), make_sale(dealer_id="")
    )
    assert [row[:2] for row in dealers] == [(1, "D3"), (2, "D5"), (3, ""), (4, "D4")]


def test_dimension_keeps_latest_non_null_name_regardless_of_arrival_order(
    merge_dealers,
):
    assert merge_dealers(sale_on(3, dealer_name="Old")) == [(1, "D1", "Old")]
    assert merge_dealers(sale_on(7, dealer_name="New")) == [(1, "D1", "New")]
    late_sales = sale_on(5, dealer_name="Old"), sale_on(9, dealer_name=None)
    assert merge_dealers(*late_sales) == [(1, "D1", "New")]


def test_dimension_files_are_rewritten_only_when_a_member_changes(lake, merge_dealers):
    table = lake.dimensions[DIM_DEALER]
    merge_dealers(sale_on(1))
    initial_files = list_table_files(table)
    merge_dealers(sale_on(2))
    assert list_table_files(table) == initial_files
    merge_dealers(sale_on(3, dealer_id="D2"))
    assert list_table_files(table) > initial_files
    assert merge_dealers(sale_on(4, dealer_name="Vale"))[0] == (1, "D1", "Vale")
    assert (
        lake.spark.read.parquet(table.path, mergeSchema=True).schema
        == DIM_DEALER.schema
    )


def test_new_member_does_not_reuse_orphaned_foreign_key(spark, star, merge_dealers):
    star.fact.replace(make_df(spark, [make_fact_row(1, dealer_key=10)], FACT_SCHEMA))
    assert merge_dealers(make_sale(dealer_id="D2"))[-1] == (11, "D2", "Hill Motors")


def test_dimension_with_duplicate_key_is_not_committed(spark, lake, merge_dealers):
    lake.dimensions[DIM_DEALER].replace(
        make_df(spark, [(1, "D1", "a"), (1, "D2", "b")], DIM_DEALER.schema)
    )
    with pytest.raises(CheckFailed, match="dealer keys"):
        merge_dealers(make_sale())
    assert lake.reopened().dimensions[DIM_DEALER].commits == 1


def test_fact_merge_upserts_totals_by_grain_and_is_idempotent(spark, star):
    star.fact.replace(
        make_df(
            spark,
            [make_fact_row(7), make_fact_row(7), make_fact_row(8, date_key=2)],
            FACT_SCHEMA,
        )
    )
    sales_df = make_df(
        spark,
        [
            make_sale(revenue=10),
            make_sale(revenue=20),
            make_sale(revenue=5, dealer_id="new"),
        ],
    )
    for _ in range(2):
        fact.merge_fact(star, sales_df)
        assert values(
            spark.table("gold.factsales"), "revenue", "rev_per_unit", DIM_DEALER.key
        ) == [
            (5, 5.0, None),
            (8, 8.0, 1),
            (30, 15.0, 1),
        ]
    with pytest.raises(CheckFailed, match="found no key"):
        fact.merge_fact(star, sales_df, all_ids_known=True)


def test_refresh_fact_raises_if_dimensions_are_stale(spark, star):
    star.silver.replace(to_silver(make_df(spark, [make_sale()])))
    with pytest.raises(CheckFailed, match="yet to take in silver"):
        fact.refresh_fact(star)


def test_create_fact_raises_if_table_exists(spark, star):
    assert (
        fact.create_fact(star, make_df(spark, [make_sale(), make_sale()])).count() == 2
    )
    with pytest.raises(FileExistsError):
        fact.create_fact(star, make_df(spark, [make_sale()]))


def test_strict_merge_quarantines_conflicting_sales(spark, star):
    star.fact.replace(
        make_df(
            spark,
            [make_fact_row(1), make_fact_row(2, date_key=2), make_fact_row(3, None)],
            FACT_SCHEMA,
        )
    )
    sales = [
        make_sale(revenue=10),
        make_sale(revenue=11),
        sale_on(2, revenue=20),
        make_sale(dealer_id=None),
    ]
    merged_df = fact.merge_fact_strictly(star, make_df(spark, sales))
    outcomes = [(1, "conflict"), (3, "kept"), (20, "updated"), (100, "inserted")]
    assert values(merged_df, "revenue", "outcome") == outcomes
    assert values(fact.get_merge_conflicts_table(star).read(), "revenue") == [10, 11]


def test_restatement_is_idempotent_and_preserves_other_dates(spark, star):
    star.fact.replace(
        make_df(spark, [make_fact_row(1), make_fact_row(2, 9, date_key=2)], FACT_SCHEMA)
    )
    late_sale = sale_on(2, revenue=5, inserted_at=datetime(2024, 8, 1))
    for _ in range(2):
        fact.restate_late_dates(
            star, make_df(spark, [make_sale(), sale_on(2), late_sale]), "2024-07-01"
        )
        assert collect_fact_with_ids(star, "date_id", "revenue") == [
            ("DT00001", 1),
            ("DT00002", 105),
        ]


def test_repair_resumes_after_failure_and_is_idempotent(spark, star):
    star.fact.replace(
        make_df(spark, [make_fact_row(key, key) for key in (1, 5, 7, 9)], FACT_SCHEMA)
    )
    for table in (star.fact, star.dimensions[DIM_DEALER]):
        with stopped_at_commit(table):
            repair_star(star.reopened())
    repaired = values(
        repair_star(star.reopened()), "revenue", DIM_DEALER.key, "repointed"
    )
    assert repaired == [(1, 1, False), (5, None, True), (7, None, True), (9, 1, True)]
    assert values(spark.table("gold.dim_dealer")) == [(1, "D1", "Hill")]
    assert values(repair_star(star.reopened()), "repointed") == [False] * 4


def test_replaying_change_feed_reproduces_merged_fact(spark, star):
    existing_rows = [
        make_fact_row(7),
        make_fact_row(7),
        make_fact_row(8, date_key=2),
        make_fact_row(3, None),
        make_fact_row(4, 9),
    ]
    star.fact.replace(make_df(spark, existing_rows, FACT_SCHEMA))
    sales = [
        make_sale(revenue=9),
        sale_on(2, revenue=8),
        sale_on(2, revenue=5, dealer_id=None),
    ]
    change_feed_df = fact.build_change_feed(
        fact.merge_fact(star, make_df(spark, sales))
    )
    changes = values(change_feed_df, "revenue", "change", "copies")
    assert changes == [(5, "added", 1), (7, "removed", 2), (9, "added", 1)]

    replica = Counter(existing_rows)
    for *row, change_type, count in values(change_feed_df):
        replica[tuple(row)] += count if change_type == "added" else -count
    assert replica == Counter(values(star.fact.read()))


def test_merge_shuffles_each_existing_row_once(spark, star, no_broadcast):
    existing_rows = [
        make_fact_row(1, dealer_key)
        for dealer_key in [1] * 2_000 + list(range(10, 4_010))
    ]
    star.fact.replace(make_df(spark, existing_rows, FACT_SCHEMA))
    with track_shuffle_rows(spark) as shuffle_counts:
        merge_result = fact.merge_fact(star, make_df(spark, [make_sale()]))
    assert len(existing_rows) <= sum(shuffle_counts) < 1.1 * len(existing_rows)
    assert merge_result.replaced.count() == 2_000
    outcomes = Counter(values(star.fact.read_with_kinds("outcome"), "outcome"))
    assert outcomes == {"kept": 4_000, "updated": 1}


def test_merge_does_not_write_one_file_per_task_and_period(
    spark, star, many_partitions
):
    days = range(1, 6 * PERIOD_DAYS, PERIOD_DAYS)
    dealer_keys = range(10, 110)
    date_rows = [(day, date_id_text(day)) for day in days]
    star.dimensions[DIM_DATE].replace(make_df(spark, date_rows, DIM_DATE.schema))
    existing_rows = [
        make_fact_row(1, dealer_key, date_key=day)
        for day in days
        for dealer_key in dealer_keys
    ]
    star.fact.replace(make_df(spark, existing_rows, FACT_SCHEMA))

    fact.merge_fact(star, make_df(spark, [sale_on(day) for day in days]))
    unchanged_row_files = [
        name for name in list_table_files(star.fact) if "-kept-" in name
    ]
    assert (
        len(days)
        <= len(unchanged_row_files)
        < len(days) + get_shuffle_partitions(spark)
    )
    assert star.fact.read().count() == len(existing_rows) + len(days)


def test_jobs_do_not_write_temporary_columns_to_fact(spark, star):
    sales_df = make_df(spark, [make_sale()])
    merge_fns = (fact.merge_fact, fact.merge_fact, fact.merge_fact_strictly)
    for job in [
        *(partial(merge_fn, silver=sales_df) for merge_fn in merge_fns),
        repair_star,
    ]:
        job(star)
        fact_df = spark.read.parquet(
            star.fact.path, mergeSchema=True, recursiveFileLookup=True
        )
        assert fact_df.schema == FACT_SCHEMA


def test_publish_and_export_are_idempotent(spark, star, tmp_path):
    fact_df = make_df(spark, [make_fact_row(1), make_fact_row(1)], FACT_SCHEMA)
    for _ in range(2):
        publish.publish_star(star, fact_df, star.dimension_rows())
        export = publish.export_flat(
            fact_df, star.dimension_rows(), str(tmp_path / "export")
        )
    assert spark.catalog.getTable("gold.factsales").tableType == "EXTERNAL"
    assert values(spark.table("gold.factsales")) == values(fact_df)
    assert values(spark.read.parquet(export.path), "dealer_name") == ["Hill", "Hill"]
