"""Find the upstream rows that a downstream table has not yet processed."""

from dataclasses import dataclass, replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, timestamp_micros, unix_micros

from starload.tables.table import StagedWrite, Table

_INITIAL_SOURCE_OFFSETS = dict.fromkeys(
    ["source_version", "source_rows", "source_until"]
)


@dataclass(frozen=True)
class Backlog:
    """Upstream rows to process: new rows only, or the full table if ``is_everything``.

    Committing the offsets in ``notes`` together with the result makes restarts safe: either both
    the rows and the offsets are committed, or neither is.
    """

    rows: DataFrame
    is_everything: bool
    notes: dict[str, Any]

    def is_stored_in(self, table: Table) -> bool:
        """Return whether an earlier run, finished or not, committed this backlog to the table."""
        return all(table.notes.get(key) == value for key, value in self.notes.items())

    def store(
        self, table: Table, result: DataFrame | StagedWrite, **notes: Any
    ) -> DataFrame:
        """Commit the result of a row-wise transformation and return the written rows."""
        write = table.replace if self.is_everything else table.append
        return write(result, **self.notes, **notes)


def find_backlog(
    upstream: Table, target: Table, offset_key: str, full_refresh: bool = False
) -> Backlog | None:
    """Return the backlog since the commit recorded under ``offset_key``, or None if up to date."""
    last_version = None if full_refresh else target.notes.get(offset_key)
    if last_version == upstream.commits:
        return None
    appended_df = (
        None if last_version is None else upstream.appended_since(last_version)
    )
    pending_df = upstream.read() if appended_df is None else appended_df
    return Backlog(pending_df, appended_df is None, {offset_key: upstream.commits})


def find_source_backlog(source: DataFrame | Table, target: Table) -> Backlog | None:
    """Return the backlog of a lake table or external source, or None if there is no new data.

    File sources read only the files modified since the last run; the rest are counted from their
    footers. If the row counts do not reconcile, as after a rewrite, the backlog is the full source.
    """
    if isinstance(source, Table):
        full_refresh = "source_rows" in target.notes
        backlog = find_backlog(source, target, "source_version", full_refresh)
        return backlog and replace(
            backlog, notes=_INITIAL_SOURCE_OFFSETS | backlog.notes
        )
    try:
        modified_at = source.metadataColumn("_metadata")["file_modification_time"]
    except AnalysisException:
        return Backlog(source, True, _INITIAL_SOURCE_OFFSETS)

    previous_count = target.notes.get("source_rows")
    watermark = target.notes.get("source_until", -1)
    new_df = source.filter(modified_at > timestamp_micros(lit(watermark)))
    new_count, new_watermark = new_df.agg(
        count("*"), F.max(unix_micros(modified_at))
    ).first()
    total_count = new_count if previous_count is None else source.count()
    counts_match = previous_count == total_count - new_count
    if counts_match and not new_count:
        return None
    offsets = _INITIAL_SOURCE_OFFSETS | {
        "source_rows": total_count,
        "source_until": new_watermark or watermark,
    }
    return Backlog(new_df if counts_match else source, not counts_match, offsets)
