"""Tests for source ingestion from files. All data, including malformed lines, is synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from starload.checks import CheckFailed
from starload.plans.landing import prepare_source
from starload.quality.queries import landing_redeliveries
from starload.schemas import CAPITALISED_NAMES, SALE_COLUMNS, SOURCE_SCHEMA
from starload.sources.deliveries import Deliveries, Dialect, read_raw_lines
from tests.support import (
    make_sale,
    settings,
    stopped_at_commit,
    values,
    get_table_versions,
)

HEADER = ",".join(SALE_COLUMNS)


def make_csv_line(columns=tuple(SALE_COLUMNS), **overrides) -> str:
    return ",".join(str(make_sale(**overrides)[name]) for name in columns)


def write_csv(path: Path, *lines: str, end: str = "\r\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "deliveries").mkdir()
    return tmp_path / "deliveries"


def test_each_file_is_parsed_with_its_own_header(lake, folder):
    reordered = ["batch_id", *reversed(SALE_COLUMNS)]
    write_csv(
        folder / "web" / "a b+c.csv",
        HEADER,
        make_csv_line(dealer_name='"Hill, ""H"" Motors"'),
    )
    write_csv(
        folder / "plain.csv",
        ",".join(reordered),
        make_csv_line(reordered, revenue=" 7.9", sale_day=""),
    )
    appended_df = prepare_source(lake, Deliveries(str(folder)))
    assert values(
        appended_df, "revenue", "sale_day", "dealer_name", "source_system"
    ) == [
        (7, None, "Hill Motors", None),
        (100, 1, 'Hill, "H" Motors', "web"),
    ]
    assert set(values(lake.landed_lines.read(), "file_name")) == {
        "plain.csv",
        "web/a b+c.csv",
    }


def test_glob_selects_files_with_custom_headers_and_line_endings(lake, folder):
    for name, revenue in (("march.csv", 3), ("april.csv", 4)):
        header = ",".join(CAPITALISED_NAMES[column] for column in SALE_COLUMNS)
        write_csv(
            folder / name,
            header,
            make_csv_line(revenue=revenue, product_name="x" * 300),
            end="\n",
        )
    deliveries = Deliveries(
        str(folder), "mar*", dialect=Dialect(CAPITALISED_NAMES), line_end="\n"
    )
    assert values(prepare_source(lake, deliveries), "revenue", "product_name") == [
        (3, "x" * 200)
    ]


def test_missing_file_raises_but_empty_directory_is_allowed(lake, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        prepare_source(lake, Deliveries(str(folder), "absent.csv"))
    prepare_source(lake, Deliveries(str(folder)))
    assert lake.source.exists and lake.source.read().schema == SOURCE_SCHEMA


def test_rejected_lines_keep_line_numbers_across_file_splits(spark, lake, folder):
    lines = [HEADER, *(make_csv_line(revenue=line_no) for line_no in range(2, 301))]
    malformed = {
        17: "",
        150: make_csv_line(dealer_name='x"y'),
        300: make_csv_line(units_sold="two", sale_day="x"),
    }
    write_csv(
        folder / "a.csv",
        *(malformed.get(n, line) for n, line in enumerate(lines, start=1)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        appended_df = prepare_source(lake, Deliveries(str(folder)))

    assert len(set(values(lake.landed_lines.read(), "block_start"))) > 5
    valid_rows = [
        (line_no, line_no) for line_no in range(2, 301) if line_no not in malformed
    ]
    assert values(appended_df, "line_no", "revenue") == valid_rows
    assert values(
        lake.rejected_lines.read(), "line_no", "line_text", "reason", "bad_column"
    ) == [
        (17, malformed[17], "field_count", None),
        (150, malformed[150], "quoting", None),
        (300, malformed[300], "number", "units_sold"),
    ]


def test_file_is_loaded_exactly_once_across_failures_and_reruns(spark, lake, folder):
    deliveries = Deliveries(str(folder))
    write_csv(folder / "a.csv", HEADER, make_csv_line(revenue=1), "cut")
    for table in (lake.landed_lines, lake.parsed_lines, lake.rejected_lines):
        with stopped_at_commit(table):
            prepare_source(lake.reopened(), deliveries)
    write_csv(folder / "b.csv", HEADER, make_csv_line(revenue=2))
    with stopped_at_commit(lake.source):
        prepare_source(lake.reopened(), deliveries)
    lake = lake.reopened()
    prepare_source(lake, deliveries)
    assert values(lake.source.read(), "revenue") == [1, 2]
    assert values(lake.rejected_lines.read(), "line_text") == ["cut"]

    versions_before = get_table_versions(lake)
    assert (
        prepare_source(lake, deliveries).isEmpty()
        and get_table_versions(lake) == versions_before
    )
    loaded_files_df = lake.landed_lines.read().select("file_id").distinct()
    assert (
        read_raw_lines(spark, deliveries, loaded_files_df).rdd.getNumPartitions() == 0
    )


@pytest.mark.parametrize(("actual", "expected"), [("\n", "\r\n"), ("\r\n", "\n")])
def test_line_ending_mismatch_raises_and_can_be_retried(lake, folder, actual, expected):
    write_csv(
        folder / "a.csv",
        HEADER,
        make_csv_line(revenue=1),
        make_csv_line(revenue=2),
        end=actual,
    )
    with pytest.raises(CheckFailed, match="line ends of a.csv"):
        prepare_source(lake, Deliveries(str(folder), line_end=expected))
    for _ in range(2):
        prepare_source(lake, Deliveries(str(folder), line_end=actual))
        assert values(lake.source.read(), "revenue") == [1, 2]


@pytest.mark.parametrize("stopping_table", ["source", "rejected_lines"])
def test_corrected_dialect_loads_rejected_lines_exactly_once(
    lake, folder, stopping_table
):
    no_day_columns = [name for name in SALE_COLUMNS if name != "sale_day"]
    write_csv(
        folder / "a1.csv",
        HEADER,
        make_csv_line(revenue=1),
        make_csv_line(revenue='"2,000"'),
        "cut",
    )
    write_csv(
        folder / "a2.csv",
        ",".join(no_day_columns).upper(),
        make_csv_line(no_day_columns, revenue=3),
        "cut too",
    )
    write_csv(folder / "b.csv", HEADER.upper(), make_csv_line(revenue=4))
    assert values(prepare_source(lake, Deliveries(str(folder))), "revenue") == [1]

    dialect = Dialect(loose_names=True, optional=("sale_day",), number_commas=True)
    corrected = Deliveries(str(folder), "a*", dialect=dialect)
    with stopped_at_commit(getattr(lake, stopping_table)):
        prepare_source(lake, corrected)
    for _ in range(2):
        assert prepare_source(lake := lake.reopened(), corrected).isEmpty()
        assert values(lake.source.read(), "revenue", "sale_day") == [
            (1, 1),
            (3, None),
            (2_000, 1),
        ]
        reasons = values(lake.rejected_lines.read(), "reason")
        assert reasons == ["field_count", "field_count", "header"]


def test_duplicate_delivery_is_appended_and_flagged(spark, lake, folder):
    for name in ("a.csv", "a again.csv"):
        write_csv(
            folder / name, HEADER, make_csv_line(revenue=1), make_csv_line(revenue=2)
        )
    assert prepare_source(lake, Deliveries(str(folder))).count() == 4
    redeliveries_df = landing_redeliveries(spark, lake.root)
    assert values(redeliveries_df, "line_count", "is_repeat") == [(2, False), (2, True)]
