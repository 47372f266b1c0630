"""Test streaming job recovery from a crash between the table commit and the checkpoint commit."""

from datetime import date, datetime
from functools import partial
from itertools import count, product
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest

from starload.plans.fact import create_fact
from starload.plans.load import run_load
from starload.plans.silver import to_silver
from starload.schemas import (
    DIM_DEALER,
    LANDING_FILES_SCHEMA,
    LANDING_LINES_SCHEMA,
    SALE_SCHEMA,
    SALE_COLUMNS,
    SOURCE_SCHEMA,
)
from starload.streaming import ingest, monitor, star
from starload.streaming.inbox import Inbox, MicroBatch
from tests.support import (
    collect_fact_with_ids,
    make_df,
    make_sale,
    sale_on,
    track_shuffle_rows,
    stopped_at_commit,
    values,
    get_table_versions,
    write_parquet_file,
)


@pytest.fixture
def inbox(tmp_path):
    return Inbox(str(tmp_path / "inbox"))


def write_input_file(inbox: Inbox, rows: list, schema=SOURCE_SCHEMA) -> None:
    write_parquet_file(Path(inbox.folder, f"{uuid4().hex}.parquet"), rows, schema)


@pytest.fixture
def run_with_stop(lake, inbox):
    """Run a job on one file, crash it after it commits a second file, then restart it twice."""

    def run(job, table, first_batch: list, second_batch: list, schema=SOURCE_SCHEMA):
        write_input_file(inbox, first_batch, schema)
        job(lake.reopened(), inbox)
        write_input_file(inbox, second_batch, schema)
        with stopped_at_commit(table, after=True):
            job(lake.reopened(), inbox)
        job(lake.reopened(), inbox)
        recovered_versions = get_table_versions(lake)
        job(lake.reopened(), inbox)
        assert get_table_versions(lake) == recovered_versions
        return lake.reopened()

    return run


def test_ingests_sales_into_bronze_and_silver_exactly_once(lake, run_with_stop):
    late_and_null_date_sales = [make_sale(date_id="DT00000"), make_sale(date_id=None)]
    lake = run_with_stop(
        ingest.ingest_sales,
        lake.bronze,
        [make_sale(), make_sale()],
        late_and_null_date_sales,
    )
    dates = [None, "DT00000", "DT00001", "DT00001"]
    assert values(lake.bronze.read(), "date_id", "batch_id") == list(
        zip(dates, (2, 2, 1, 1))
    )
    assert values(lake.silver.read(), "date_id") == dates


def test_backlog_is_ingested_in_micro_batches_and_picked_up_by_batch_load(lake, inbox):
    for revenue in range(3):
        write_input_file(inbox, [make_sale(revenue=revenue)])
    ingest.ingest_sales(lake, Inbox(inbox.folder, portion_bytes=1))
    assert values(lake.bronze.read(), "batch_id") == [1, 2, 3]
    run_load(lake, source=None)
    assert collect_fact_with_ids(lake, "revenue", "units_sold") == [(3, 3)]


def test_deduplicates_sales_resent_years_later(lake, run_with_stop):
    first_batch = [make_sale(), make_sale(), make_sale(date_id=None)]
    duplicates = [
        row | {"inserted_at": datetime(2030, 1, 1), "source_system": None}
        for row in first_batch
    ]
    second_batch = [*duplicates, make_sale(revenue=5)]
    lake = run_with_stop(
        ingest.ingest_distinct_sales, lake.silver, first_batch, second_batch
    )
    expected = [(None, 100), ("DT00001", 5), ("DT00001", 100)]
    assert values(lake.silver.read(), "date_id", "revenue") == expected


def test_routes_each_line_to_source_or_quarantine(spark, lake, run_with_stop):
    # The landing file and its malformed lines are synthetic test data.
    header = ",".join(SALE_COLUMNS)
    valid_line = ",".join(str(make_sale()[name]) for name in SALE_COLUMNS)
    files_df = make_df(
        spark, [(1, "a.csv", "web", datetime(2025, 1, 1), header)], LANDING_FILES_SCHEMA
    )
    job = partial(ingest.ingest_lines, files=files_df)
    first_batch = [(1, 5, valid_line), (1, 3, "cut")]
    second_batch = [(1, 2, valid_line), (1, 4, '"'), (7, 2, valid_line)]
    lake = run_with_stop(
        job, lake.source, first_batch, second_batch, LANDING_LINES_SCHEMA
    )
    assert values(lake.source.read(), "revenue", "source_system") == [(100, "web")] * 2
    assert values(lake.rejected_lines.read(), "reason") == [
        "field_count",
        "header",
        "quoting",
    ]


def test_dealer_upsert_keeps_surrogate_keys_and_latest_name(spark, lake, run_with_stop):
    def make_dealer_sale(dealer_id: str, name: str | None, year: int) -> dict:
        return make_sale(
            dealer_id=dealer_id, dealer_name=name, inserted_at=datetime(year, 1, 1)
        )

    table = lake.dimensions[DIM_DEALER]
    table.replace(make_df(spark, [(7, "D1", "Stored")], DIM_DEALER.schema))
    first_batch = [
        make_dealer_sale("D1", None, 2024),
        make_dealer_sale("D5", "Latest", 2024),
    ]
    second_batch = [
        make_dealer_sale("D5", "Outdated", 2022),
        make_dealer_sale("D2", "New", 2022),
    ]
    lake = run_with_stop(star.upsert_dealers, table, first_batch, second_batch)
    expected = [(7, "D1", "Stored"), (8, "D5", "Latest"), (9, "D2", "New")]
    assert values(lake.dimensions[DIM_DEALER].read()) == expected


def test_micro_batch_is_added_to_fact_totals_exactly_once(lake, run_with_stop):
    first_batch = [
        make_sale(revenue=10),
        make_sale(revenue=None, dealer_id=None),
        make_sale(date_id="odd"),
    ]
    second_batch = [
        make_sale(revenue=30),
        make_sale(revenue=None, dealer_id=None),
        make_sale(dealer_id="D2"),
    ]
    lake = run_with_stop(star.upsert_star, lake.fact, first_batch, second_batch)
    assert collect_fact_with_ids(
        lake, "dealer_id", "date_id", "revenue", "units_sold", "rev_per_unit"
    ) == [
        (None, "DT00001", None, 2, None),
        ("D1", "DT00001", 40, 2, 20.0),
        ("D1", "odd", 100, 1, 100.0),
        ("D2", "DT00001", 100, 1, 100.0),
    ]


def test_micro_batch_aggregates_only_matching_rows_of_unaggregated_fact(
    spark, lake, inbox
):
    sales_df = make_df(
        spark, [sale_on(1)] * 3 + [sale_on(2), sale_on(2, dealer_id="D2")] * 2
    )
    run_load(lake, sales_df, until="dimensions")
    create_fact(lake, sales_df.coalesce(1))
    write_input_file(inbox, [sale_on(2)])
    star.upsert_star(lake, inbox)
    assert values(lake.fact.read(), "revenue") == [100] * 5 + [300]


def test_micro_batch_replaces_only_existing_grain_keys(lake, inbox):
    write_input_file(inbox, [make_sale(dealer_id=None), make_sale()])
    star.upsert_star(lake, inbox)
    write_input_file(
        inbox, [make_sale(dealer_id=dealer_id) for dealer_id in (None, "D2", "D3")]
    )
    with patch.object(
        star, "replace_matching", wraps=star.replace_matching
    ) as replace_spy:
        star.upsert_star(lake, inbox)
    _, _, matched_keys_df, _ = replace_spy.call_args.args
    assert values(matched_keys_df, DIM_DEALER.key) == [None]
    expected = [(None, 200), ("D1", 100), ("D2", 100), ("D3", 100)]
    assert collect_fact_with_ids(lake, "dealer_id", "revenue") == expected


@pytest.mark.parametrize("job", [star.upsert_star, ingest.ingest_distinct_sales])
def test_micro_batch_shuffle_size_is_stable_with_10x_history(
    spark, lake, tmp_path, no_broadcast, job
):
    batch_ids = count()

    def run_and_count_shuffle_rows(grain_keys: list[tuple]) -> int:
        sales = [
            sale_on(day, dealer_id=f"D{d}", branch_id=f"B{b}")
            for day, d, b in grain_keys
        ]
        silver_df = to_silver(make_df(spark, sales, SALE_SCHEMA).coalesce(1))

        def fake_drain(lake, name, stream, process_batch):
            process_batch(
                MicroBatch(name, next(batch_ids), silver_df.select(*stream.columns))
            )

        with patch(f"{job.__module__}.drain", fake_drain), track_shuffle_rows(
            spark
        ) as shuffle_row_counts:
            job(lake, Inbox(str(tmp_path)))
        return sum(shuffle_row_counts)

    history_keys = list(product(range(50), range(30), range(30)))
    keys_across_all_dates = list(product(range(50), range(2), range(1)))
    run_and_count_shuffle_rows(
        [key for key in history_keys if sum(key) % 10 == 0] + keys_across_all_dates
    )
    baseline_shuffle_rows = run_and_count_shuffle_rows(keys_across_all_dates)
    run_and_count_shuffle_rows(history_keys)
    assert (
        0
        < run_and_count_shuffle_rows(keys_across_all_dates)
        < 1.2 * baseline_shuffle_rows
    )


def test_monitor_counts_late_arriving_rows(lake, run_with_stop):
    first_batch = [
        make_sale(),
        make_sale(inserted_at=datetime(2024, 5, 1), date_id="x"),
    ]
    second_batch = [make_sale(model_id=None, date_id="DT00007")]
    lake = run_with_stop(
        monitor.monitor_arrivals,
        monitor.get_daily_arrivals_table(lake),
        first_batch,
        second_batch,
    )
    assert values(monitor.get_daily_arrivals_table(lake).read()) == [
        (date(2022, 1, 1), "web", 2, 1, 0, "DT00007"),
        (date(2024, 5, 1), "web", 1, 0, 1, None),
    ]
