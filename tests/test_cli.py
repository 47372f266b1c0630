"""Test the CLI as a scheduler would invoke it."""

import json
from datetime import datetime

import pytest

from starload.cli import main
from starload.schemas import (
    CAPITALISED_NAMES,
    LANDING_FILES_SCHEMA,
    LANDING_LINES_SCHEMA,
    SALE_COLUMNS,
)
from tests.support import (
    collect_fact_with_ids,
    make_df,
    make_sale,
    sale_on,
    values,
    write_parquet_file,
)

# Contents of a synthetic source CSV file.
SOURCE_CSV_LINES = [
    ",".join(CAPITALISED_NAMES[column] for column in SALE_COLUMNS),
    'B1,D1,Ald-M1,700,1,DT00046,28,5,2020,North Yard,"Hill, Vale Motors",Aldrix',
    "B2,D2,Ald-M2,2100,3,DT00046,30,5,2020,South Yard,Lake Motors,Aldrix",
    "X9,X3,QM13,2400,3,DT00047,31,5,2020,East Yard,Brook Dealers,Quill",
]


@pytest.fixture
def run(lake, capsys):
    def run_command(name: str, *args) -> str:
        main([name, lake.root, *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_loads_queries_and_exports_csv_deliveries(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "may.csv").write_bytes("\r\n".join(SOURCE_CSV_LINES).encode())
    run("load", "--deliveries", tmp_path / "in", "--names", "capitalised")

    assert "Hill, Vale Motors" in run("sql", "SELECT * FROM gold.dim_dealer")
    assert "DT00047" in run("sql", "SELECT * FROM water_mark")
    run("query", "mart_model_category", "--output", tmp_path / "report")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert values(report_df, "model_category", "rev_per_unit") == [
        ("Ald", 700.0),
        ("QM13", 800.0),
    ]
    assert spark.read.parquet(run("export", tmp_path / "export").strip()).count() == 3

    statuses = {
        s["table"].split("/")[-1]: s
        for s in map(json.loads, run("status").splitlines())
    }
    assert (
        statuses["dim_date"]["last_key"] == 2
        and statuses["factsales"]["figures"]["rows"] == 3
    )


def test_restates_streamed_star_schema_from_source(lake, run, tmp_path):
    write_parquet_file(tmp_path / "inbox" / "a.parquet", [make_sale(), sale_on(2)])
    run("stream", "star", tmp_path / "inbox")
    corrected_path = write_parquet_file(
        tmp_path / "corrected.parquet", [make_sale(revenue=90)]
    )
    run("restate", "2022-01-01", "--source", corrected_path)
    assert collect_fact_with_ids(lake, "date_id", "revenue") == [
        ("DT00001", 90),
        ("DT00002", 100),
    ]


def test_stream_lines_requires_file_headers(lake, run, tmp_path):
    header = ",".join(SALE_COLUMNS)
    file_metadata = [(1, "may.csv", "web", datetime(2020, 6, 1), header)]
    metadata_path = write_parquet_file(
        tmp_path / "files.parquet", file_metadata, LANDING_FILES_SCHEMA
    )
    write_parquet_file(
        tmp_path / "inbox" / "a.parquet",
        [(1, 2, SOURCE_CSV_LINES[1])],
        LANDING_LINES_SCHEMA,
    )
    with pytest.raises(SystemExit, match="needs --files"):
        run("stream", "lines", tmp_path / "inbox")
    run("stream", "lines", tmp_path / "inbox", "--files", metadata_path)
    assert values(lake.source.read(), "revenue") == [700]


def test_migration_with_legacy_names_preserves_surrogate_keys_and_sql(
    spark, run, tmp_path
):
    schema = "Branch_ID string, BranchName string, dim_branch_key int"
    make_df(spark, [("B1", "Old Yard", 41)], schema).write.parquet(
        str(tmp_path / "old")
    )
    run("copy", "gold_branch", f"parquet.`{tmp_path}/old`", "--names", "capitalised")
    run(
        "load",
        "--source",
        write_parquet_file(
            tmp_path / "new.parquet", [make_sale(), make_sale(branch_id="B2")]
        ),
    )

    statement = (
        "SELECT dim_branch_key, b.BranchName, Year, RevPerUnit "
        "FROM silver_cars JOIN gold_branch b USING (Branch_ID)"
    )
    run("sql", statement, "--names", "capitalised", "--output", tmp_path / "result")
    result = values(spark.read.parquet(str(tmp_path / "result")))
    assert result == [(41, "North Yard", 2022, 100.0), (42, "North Yard", 2022, 100.0)]
