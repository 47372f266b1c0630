"""Test bronze extraction and repair jobs: watermarks, reruns and failure recovery."""

import pytest
from starload.plans.system_marks import extract_per_system, get_run_log_table
from starload.schemas import BRONZE_SCHEMA
from tests.support import make_df, sale_on, stopped_at_commit, values


def read_bronze_batches(lake) -> list[tuple[int, int]]:
    """Return the day number and batch ID of every stored bronze row."""
    rows = values(lake.reopened().bronze.read(), "date_id", "batch_id")
    return [(int(date_id[2:]), batch_id) for date_id, batch_id in rows]


def read_stored_watermarks(lake) -> list[str]:
    return values(lake.reopened().mark.read())


@pytest.fixture
def days(spark):
    return lambda *day_numbers: make_df(spark, map(sale_on, day_numbers))


def test_lagging_source_system_keeps_own_watermark_after_failure(spark, lake):
    rows = [sale_on(9, source_system="fast"), sale_on(2, source_system=None)]
    with stopped_at_commit(get_run_log_table(lake)):
        extract_per_system(lake, make_df(spark, rows))
    rows += [sale_on(3, source_system=system) for system in ("fast", None, "new")]
    extract_per_system(lake.reopened(), make_df(spark, rows))

    assert read_bronze_batches(lake) == [(2, 1), (3, 2), (3, 2), (9, 1)]
    assert values(get_run_log_table(lake.reopened()).read().filter("run_no = 2")) == [
        (None, 2, "DT00002", "DT00003", 1),
        ("fast", 2, "DT00009", "DT00009", 0),
        ("new", 2, "DT00000", "DT00003", 1),
    ]
