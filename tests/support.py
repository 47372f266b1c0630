"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, ExitStack, contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload import files
from starload.operators.sizes import get_parallelism
from starload.operators.star import lookup_natural_keys
from starload.registry import Query
from starload.schemas import SOURCE_SCHEMA
from starload.specification import get_reference_sql
from starload.tables.lake import Lake
from starload.tables.table import Commit, Table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Synthetic data, like every name and amount in the tests.
DEFAULT_SALE = {
    "branch_id": "B1",
    "dealer_id": "D1",
    "model_id": "Ald-M1",
    "revenue": 100,
    "units_sold": 1,
    "date_id": "DT00001",
    "sale_day": 1,
    "sale_month": 1,
    "sale_year": 2022,
    "branch_name": "North Yard",
    "dealer_name": "Hill Motors",
    "product_name": "Aldrix",
    "source_system": "web",
    "inserted_at": datetime(2022, 1, 1),
    "batch_id": 1,
}


def make_sale(**changes) -> dict:
    """Return the default sale record with the given field overrides."""
    return DEFAULT_SALE | changes


def sale_on(day: int, **changes) -> dict:
    """Return the default sale record for a day number, with the given field overrides."""
    return make_sale(date_id=f"DT{day:05d}", **changes)


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table with the given schema from mappings or tuples in column order."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str = SOURCE_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, using the source schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet_file(
    path: Path, rows: Iterable, schema: StructType = SOURCE_SCHEMA
) -> str:
    """Write rows to a single Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def collect_fact_with_ids(lake: Lake, *columns: str) -> list:
    """Collect sorted rows from the stored fact table joined to its dimensions."""
    reopened = lake.reopened()
    return values(
        lookup_natural_keys(
            reopened.fact.read(), reopened.dimension_rows(), attributes=True
        ),
        *columns,
    )


def get_table_versions(lake: Lake) -> dict[str, int]:
    """Return the commit count of each table in the main load, keyed by path."""
    return {table.path: table.commits for table in lake.reopened().existing_tables()}


@contextmanager
def stopped_at_commit(table: Table, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the table's next commit and expect the job to raise."""
    original_commit = Table.commit

    def failing_commit(self: Table, *args, **kwargs) -> Commit:
        if self.path != table.path:
            return original_commit(self, *args, **kwargs)
        if after:
            original_commit(self, *args, **kwargs)
        raise InterruptedError("stopped for the test")

    with patch.object(Table, "commit", failing_commit), pytest.raises(
        Exception, match="stopped for the"
    ):
        yield


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if there is only one column."""
    rows = sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))
    return [row[0] if len(row) == 1 else row for row in rows]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last since they may differ slightly."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return [exact_key, [value for value in row if isinstance(value, float)]]

    return sorted(rows, key=sort_key)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            conn.read_parquet(files).create_view(path.stem)
        return pa.table(conn.sql(sql).arrow())


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert columns and rows match the SQL result, ignoring row order and float rounding error."""
    expected = run_sql(sql, tables_dir)
    assert result_df.columns == expected.column_names
    expected_rows = sort_rows(tuple(row.values()) for row in expected.to_pylist())
    actual_rows = sort_rows(map(tuple, result_df.collect()))
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, row, expected_row)), f"{row} != {expected_row}"


def compare_with_sql(
    spark: SparkSession,
    queries: Mapping[str, Query],
    tables_dir: str,
    as_if_large: bool = False,
) -> dict[str, Future]:
    """Check queries against their SQL, concurrently to save time, and return completed futures."""

    def compare(query: Query) -> None:
        assert_matches_sql(
            query(spark, tables_dir), get_reference_sql(query), tables_dir
        )

    with ExitStack() as stack:
        if as_if_large:
            stack.enter_context(settings(spark, NO_BROADCAST))
            stack.enter_context(patch("starload.operators.ordering.ONE_RANGE_ROWS", 0))
        pool = stack.enter_context(ThreadPoolExecutor(get_parallelism(spark)))
        # Run these serially: they read their scratch lake by table names shared across the session.
        serial_queries = queries.keys() & {
            "gold_catalog_publish",
            "lake_tables_by_path",
        }
        futures = {}
        for names in (*zip(serial_queries), queries.keys() - serial_queries):
            futures |= {
                name: pool.submit(compare, queries[name]) for name in sorted(names)
            }
            wait(futures.values())
    return futures


def list_table_files(table: Table) -> set[str]:
    """Return the Parquet files in a table's directory."""
    return set(files.list_parquet(table.spark, table.path))


def track_shuffle_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is filled on exit with the rows shuffled by each stage run in the block."""
    return _track_stage_metrics(spark, "shuffleWriteRecords")


def track_result_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is filled on exit with task result bytes per stage, e.g. for broadcasts."""
    return _track_stage_metrics(spark, "resultSize")


@contextmanager
def _track_stage_metrics(spark: SparkSession, figure: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = []
    sc.setJobGroup(job_group, "measured for a test")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    ):
        metrics.append(getattr(jvm_sc.statusStore().lastStageAttempt(stage), figure)())


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted
