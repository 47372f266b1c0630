"""Test the dealer and customer history reports against hand-calculated results."""

from datetime import date

from starload.plans.attributes import NAME_HISTORY_SCHEMA
from starload.reports.marts import aggregate_sales_by_historical_name
from starload.reports.trends import compute_category_loyalty, compute_cohort_retention
from starload.schemas import CUSTOMER_SALES_SCHEMA, DIM_DATE, DIM_DEALER, FACT_SCHEMA
from tests.support import make_df, make_sale, sale_on, values


def test_retention_deduplicates_dealer_variants_and_includes_inactive_quarters(spark):
    activity = [
        (1, "D1", "Hill"),
        (1, "D2", "Vale"),
        (4, " d1\t", None),
        (10, "D9", "HILL "),
        (10, "D1", "Hill"),
        (10, "D3", "Lake"),
        (10, " ", "Nobody"),
    ]
    sales = [
        make_sale(sale_month=m, dealer_id=dealer, dealer_name=name)
        for m, dealer, name in activity
    ]
    january = date(2022, 1, 1)
    october = date(2022, 10, 1)
    assert values(compute_cohort_retention(make_df(spark, sales))) == [
        (january, 0, 2, 200, 1.0),
        (january, 1, 1, 100, 0.5),
        (january, 2, 0, 0, 0.0),
        (january, 3, 1, 200, 0.5),
        (october, 0, 1, 100, 1.0),
    ]


def test_reports_every_fact_row_under_point_in_time_name_or_fallback(spark):
    foreign_keys = [(1, 1), (1, 5), (2, 9), (1, None), (3, 5), (None, 5), (77, 5)]
    fact_rows = [
        (2**n, 1, None, 1, 1, dealer, day)
        for n, (dealer, day) in enumerate(foreign_keys)
    ]
    dealers = [(1, "D1", "Stored"), (2, "D1", None), (3, "D2", "Only stored")]
    history = [
        ("D1", 1, "Old", "DT00005", "DT00009"),
        ("D1", 2, "New", "DT00009", None),
    ]
    report_df = aggregate_sales_by_historical_name(
        make_df(spark, fact_rows, FACT_SCHEMA),
        make_df(spark, dealers, DIM_DEALER.schema),
        make_df(spark, [(day, f"DT{day:05d}") for day in (1, 5, 9)], DIM_DATE.schema),
        make_df(spark, history, NAME_HISTORY_SCHEMA),
    )
    assert values(report_df, "dealer_id", "dealer_name", "name_source", "revenue") == [
        (None, None, None, 32 + 64),
        ("D1", "New", "on_the_day", 4),
        ("D1", "Old", "earliest", 1 + 8),
        ("D1", "Old", "on_the_day", 2),
        ("D2", "Only stored", "stored", 16),
    ]


def test_loyalty_counts_customer_transitions_between_daily_top_categories(spark):
    purchases = [
        (7, 1, "A-1", 1),
        (7, 1, "B-1", 1),
        (7, 2, "B-2", -5),
        (7, 90, "A-2", 1),
    ]
    purchases += [(7, 91, "B", 2), (7, 91, "A-1", 1), (8, 1, "B", 1), (None, 2, "B", 1)]
    sales = [
        sale_on(d, customer_id=c, model_id=m, units_sold=units)
        for c, d, m, units in purchases
    ]
    loyalty_df = compute_category_loyalty(make_df(spark, sales, CUSTOMER_SALES_SCHEMA))
    assert values(loyalty_df) == [("A", "A", 1, 1, 0.5), ("A", "B", 1, 1, 0.5)]
