"""Copy-on-write merges for Parquet tables: replace rows by key and preserve the rest."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from starload.operators.matching import not_matching
from starload.tables.table import KEPT, Commit, StagedWrite, Table


def replace_matching(
    table: Table,
    parts: Sequence[str],
    keys: DataFrame,
    draft: StagedWrite | None,
    **notes: Any
) -> Commit:
    """Delete the rows matching ``keys`` and insert the rows staged in ``draft``, in one commit.

    ``keys`` holds distinct values for a subset of the table's columns; matching is null-safe. All
    matching rows must be in ``parts``, which are rewritten. Other parts are not read.
    """
    staged_writes = [draft] if draft else []
    if parts:
        staged_writes.append(
            table.stage(
                not_matching(table.read(parts, table.optional), keys), kind=KEPT
            )
        )
    return table.commit(staged_writes, parts, **notes)


def upsert(
    table: Table, updates_df: DataFrame, key_columns: Sequence[str], **notes: Any
) -> Commit:
    """Upsert ``updates_df`` into the table. Its rows must be unique on ``key_columns``.

    The first key column determines which parts are rewritten.
    """
    staged_write = table.stage(updates_df)
    keys_df = staged_write.rows.select(*key_columns)
    return replace_matching(
        table,
        table.parts_sharing(keys_df, key_columns[0]),
        keys_df,
        staged_write,
        **notes
    )
