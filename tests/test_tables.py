"""Test atomic table writes, upserts, incremental backlogs and catalog registration."""

import json
import os
from itertools import islice
from tempfile import TemporaryDirectory
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, floor, raise_error, upper, zeroifnull

from starload import files
from starload.checks import CheckFailed
from starload.schemas import INT, STRING, schema
from starload.tables.backlog import find_source_backlog, find_backlog
from starload.tables.merge import upsert
from starload.tables.table import PartitionSpec, Table
from tests.support import (
    list_table_files,
    make_df,
    stopped_at_commit,
    values,
    write_parquet_file,
)

KEY_TEXT_SCHEMA = schema(key=INT, text=STRING)
KEY_RANGE_PARTITIONING = PartitionSpec(
    "key", lambda: zeroifnull(floor(col("key") / 10)).cast(INT)
)


@pytest.fixture
def table(lake):
    return lake.table(
        "gold/pairs", KEY_TEXT_SCHEMA, registered=True, periods=KEY_RANGE_PARTITIONING
    )


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, KEY_TEXT_SCHEMA)


def read_table_rows(table: Table) -> list:
    return values(
        Table(table.spark, table.path, table.columns, periods=table.periods).read()
    )


def read_parquet_rows(table: Table) -> list:
    return values(table.spark.read.parquet(table.path), *table.columns.names)


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists
    assert (
        table.read().dtypes == [("key", "int"), ("text", "string")]
        and read_table_rows(table) == []
    )


def test_replace_accepts_rows_derived_from_same_table(table, pairs):
    table.replace(pairs((1, "a")))
    table.replace(table.read().withColumn("text", upper("text")))
    assert read_table_rows(table) == [(1, "A")]


def test_failed_write_leaves_table_readable(spark, table, pairs):
    table.replace(pairs((1, "a")))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("text", raise_error("disk full").cast(STRING))
        )
    with stopped_at_commit(table):
        upsert(table, pairs((1, "b"), (2, "c")), ["key"])
    assert (
        read_table_rows(table)
        == read_parquet_rows(table)
        == values(spark.table("gold.pairs"))
        == [(1, "a")]
    )


@pytest.mark.parametrize("moves_made", range(6))
def test_next_job_completes_commit_interrupted_during_file_moves(
    table, pairs, moves_made
):
    def interrupt_moves(spark, manifest_path: str) -> None:
        if files.exists(spark, manifest_path):
            for move in islice(
                json.loads(files.read_text(spark, manifest_path)).items(), moves_made
            ):
                files.move(spark, *move)
            raise InterruptedError

    table.replace(pairs((1, "a")))
    with patch.object(files, "finish_moves", interrupt_moves), pytest.raises(
        InterruptedError
    ):
        table.replace(pairs((1, "b"), (11, "c")), reached=2)
    assert read_table_rows(table) == read_parquet_rows(table) == [(1, "b"), (11, "c")]
    assert Table(table.spark, table.path, KEY_TEXT_SCHEMA).notes["reached"] == 2


def test_rejects_write_to_directory_with_untracked_files(spark, pairs, tmp_path):
    untracked_path = write_parquet_file(
        tmp_path / "theirs" / "a.parquet", [(1, "precious")], KEY_TEXT_SCHEMA
    )
    with pytest.raises(FileExistsError, match="other origin"):
        Table(spark, str(tmp_path / "theirs"), KEY_TEXT_SCHEMA).replace(pairs((2, "b")))
    assert values(spark.read.parquet(untracked_path)) == [(1, "precious")]


def test_rejects_schema_mismatch(spark, table, tmp_path):
    with pytest.raises(CheckFailed, match="key:int"):
        table.append(make_df(spark, [("1", "a")], "key string, text string"))
    with pytest.raises(CheckFailed, match="text:string"):
        table.adopt(
            [write_parquet_file(tmp_path / "keys.parquet", [(1,)], schema(key=INT))]
        )
    assert not table.exists


def test_second_concurrent_writer_fails(spark, table, pairs):
    concurrent_writer = Table(spark, table.path, KEY_TEXT_SCHEMA)
    assert not concurrent_writer.exists
    table.append(pairs((1, "a")))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(pairs((2, "b")))
    assert read_table_rows(table) == [(1, "a")]


def test_external_table_catalog_and_path_reads_match_after_every_commit(
    spark, table, pairs, tmp_path
):
    table.adopt(
        [write_parquet_file(tmp_path / "old.parquet", [(0, "old")], KEY_TEXT_SCHEMA)]
    )
    for write, keys, expected_count in [
        (table.append, [1], 2),
        (table.append, [1, 25], 4),
        (table.replace, [], 0),
        (table.replace, [None, 13], 2),
    ]:
        write(pairs(*((key, "new") for key in keys)))
        assert (
            values(spark.table("gold.pairs"))
            == read_table_rows(table)
            == read_parquet_rows(table)
        )
        assert len(read_table_rows(table)) == expected_count
        assert spark.read.parquet(table.path).columns == ["key", "text", "period"]
        assert spark.catalog.getTable("gold.pairs").tableType == "EXTERNAL"


def test_catalog_name_from_deleted_lake_can_be_reused(spark, table, pairs):
    with TemporaryDirectory() as temp_dir:
        Table(spark, f"{temp_dir}/pairs", KEY_TEXT_SCHEMA, table.name).append(
            pairs((1, "a"))
        )
    table.append(pairs((2, "b")))
    assert values(spark.table(table.name)) == [(2, "b")]


def test_managed_table_with_same_name_is_not_dropped(spark, lake, pairs):
    pairs((1, "precious")).write.saveAsTable("gold.managed")
    with pytest.raises(ValueError, match="would delete its data"):
        lake.table("gold/managed", KEY_TEXT_SCHEMA, registered=True).replace(
            pairs((2, "b"))
        )
    assert values(spark.table("gold.managed")) == [(1, "precious")]


def test_upsert_updates_inserts_and_matches_null_keys(table, pairs):
    table.replace(pairs((1, "a"), (2, "b"), (2, "b"), (None, "n")))
    for _ in range(2):
        upsert(table, pairs((2, "B"), (3, "C"), (None, "N")), ["key"])
        assert read_table_rows(table) == [(None, "N"), (1, "a"), (2, "B"), (3, "C")]


def test_upsert_rewrites_only_file_with_matching_key(spark, table, pairs):
    table.replace(pairs(*((key, "old") for key in range(40))).coalesce(1))
    files_before = list_table_files(table)
    upsert(table, pairs((7, "new")), ["key"])
    (rewritten_file,) = files_before - list_table_files(table)
    assert len(files_before) == 4 and files.exists(
        spark, f"{table.unused_paths[0]}/2/{rewritten_file}"
    )
    expected = [(key, "new" if key == 7 else "old") for key in range(40)]
    assert read_table_rows(table) == values(spark.table("gold.pairs")) == expected


def test_upsert_does_not_modify_adopted_files(spark, table, pairs, tmp_path):
    source_dir = str(tmp_path / "partitioned")
    pairs((1, "a"), (2, "b")).write.partitionBy("key").parquet(source_dir)
    table.adopt([source_dir])
    upsert(table, pairs((2, "B")), ["key"])
    assert read_table_rows(table) == [(1, "a"), (2, "B")]
    assert values(spark.read.parquet(source_dir), "text") == ["a", "b"]


def test_adopts_another_table_without_modifying_it(lake, table, pairs):
    source_table = lake.table(
        "gold/original", KEY_TEXT_SCHEMA, periods=KEY_RANGE_PARTITIONING
    )
    rows = values(source_table.replace(pairs(*((key, "old") for key in range(40)))))
    table.adopt(source_table.paths)
    upsert(table, pairs((0, "new")), ["key"])
    assert values(lake.spark.table("gold.pairs")) == [(0, "new"), *rows[1:]]
    assert read_table_rows(source_table) == rows


def test_backlog_is_incremental_until_existing_rows_change(lake, table, pairs):
    target_table = lake.table("state/copy", KEY_TEXT_SCHEMA)
    for write, row, expect_full_load in [
        (table.append, (1, "a"), True),
        (table.append, (2, "b"), False),
        (table.replace, (3, "c"), True),
    ]:
        write(pairs(row))
        backlog = find_backlog(table, target_table, "seen")
        assert (values(backlog.rows), backlog.is_everything) == (
            [row],
            expect_full_load,
        )
        backlog.store(target_table, backlog.rows)
        assert (
            read_table_rows(target_table) == read_table_rows(table)
            and find_backlog(table, target_table, "seen") is None
        )


def test_source_backlog_reads_only_new_files_unless_counts_mismatch(
    spark, table, tmp_path
):
    source_dir = tmp_path / "source"

    def write_and_ingest(file_name: str, mtime: int, *keys: int) -> list:
        path = write_parquet_file(
            source_dir / file_name, [(key, file_name) for key in keys], KEY_TEXT_SCHEMA
        )
        os.utime(path, (mtime, mtime))
        source_df = spark.read.parquet(str(source_dir))
        backlog = find_source_backlog(source_df, table)
        backlog.store(table, backlog.rows)
        assert (
            read_table_rows(table) == values(source_df)
            and find_source_backlog(source_df, table) is None
        )
        return values(backlog.rows, "key")

    assert write_and_ingest("first", 100, 1, 2) == [1, 2]
    assert write_and_ingest("second", 200, 3) == [3]
    assert write_and_ingest("backdated", 150, 4) == [1, 2, 3, 4]
    assert write_and_ingest("first", 300, 5, 6) == [3, 4, 5, 6]
