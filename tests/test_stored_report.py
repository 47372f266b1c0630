"""Tests for incremental refresh of the units report as batches add and replace dates."""

from starload.reports.incremental import refresh_report, get_report_table
from starload.schemas import BRONZE_SCHEMA
from tests.support import make_df, sale_on, stopped_at_commit, values


def test_totals_for_replaced_date_are_retracted_despite_failed_commit(spark, lake):
    def add_batch(batch_id: int, *rows: tuple) -> None:
        sales = [
            sale_on(day, branch_id=branch, units_sold=units, batch_id=batch_id)
            for day, branch, units in rows
        ]
        lake.bronze.append(make_df(spark, sales, BRONZE_SCHEMA))

    def refresh_and_collect() -> list:
        refresh_report(lake.reopened())
        return values(spark.table("gold.units_by_year_branch").drop("sale_year"))

    add_batch(1, (1, "B1", None), (2, "B1", 5), (2, "B2", 1))
    assert refresh_and_collect() == [("B1", 2, 5), ("B2", 1, 1)]
    add_batch(2, (2, "B3", 4))
    with stopped_at_commit(get_report_table(lake)):
        refresh_and_collect()
    add_batch(3, (2, "B3", 2), (3, "B3", -2))
    assert (
        refresh_and_collect()
        == refresh_and_collect()
        == [("B1", 1, None), ("B3", 2, 0)]
    )
    assert get_report_table(lake.reopened()).commits == 2
