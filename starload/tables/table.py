"""Plain Parquet tables with stable paths and crash-safe commits.

A table directory contains only current data files. Spark's overwrite mode would clear it before
writing, and append mode would expose partial batches. Rows are therefore written to a sibling
staging directory and validated first. The files are then moved into place along with a small state
file that tracks job progress. Replaced files are archived, never deleted.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, split_part, when
from pyspark.sql.types import StructType

from starload import files
from starload.checks import require_columns
from starload.operators.figures import Aggregates, observe_metrics
from starload.operators.frames import empty_frame, union_all
from starload.operators.lookup import pruning_filter
from starload.operators.parallel import run_in_parallel
from starload.schemas import INT, schema
from starload.tables import catalog

PARTITION_COLUMN = "period"
# File names encode the commit that added the file and the change type of its rows, such as these.
NEW, KEPT, REPLACED = "new", "kept", "replaced"
# Pruning false positives cause needless file rewrites, so match up to a decade of dates exactly.
MAX_LOOKUP_VALUES = 4_000

_EMPTY_SCHEMA = StructType()

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionSpec:
    """Table partitioning: ``number`` derives the period number from the date ``column``."""

    column: str
    number: Callable[[], Column]


@dataclass(frozen=True)
class TableState:
    """Metadata persisted alongside a table. ``notes`` tracks job progress.

    ``last_rewrite`` is the latest commit that removed rows. ``adopted`` lists Parquet paths
    imported in place, which belong to the table but are stored outside its directory.
    """

    commits: int = 0
    last_rewrite: int = 0
    adopted: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Uncommitted rows in a staging directory, readable there until they are committed."""

    spark: SparkSession
    folder: str
    columns: StructType
    figures: dict[str, Any]

    @property
    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(
            self.folder, recursiveFileLookup=True
        )

    @property
    def count(self) -> int:
        return self.figures["rows"]


@dataclass(frozen=True)
class Commit:
    """A commit's changes: newly ``written`` rows and those that a merge marked ``replaced``."""

    spark: SparkSession
    columns: StructType
    kinds_by_path: dict[str, str]

    @property
    def written(self) -> DataFrame:
        return self._read(lambda kind: kind not in (KEPT, REPLACED))

    @property
    def replaced(self) -> DataFrame:
        return self._read(lambda kind: kind == REPLACED)

    def _read(self, kind_filter: Callable[[str], bool]) -> DataFrame:
        paths = [path for path, kind in self.kinds_by_path.items() if kind_filter(kind)]
        if not paths:
            return empty_frame(self.spark, self.columns)
        return self.spark.read.schema(self.columns).parquet(*paths)


@dataclass(eq=False)
class Table:
    """A single-writer table backed by a directory of Parquet files.

    If ``name`` is set, it is registered as an external table. ``sparse`` rebalances writes to avoid
    small files when many tasks each emit a few rows. ``optional`` columns exist for only some rows
    and are preserved on rewrite. A table's *parts* are its data files and imported paths. As with
    any Parquet table, it must be read again after parts are replaced.
    """

    spark: SparkSession
    path: str
    columns: StructType
    name: str | None = None
    periods: PartitionSpec | None = None
    sparse: bool = False
    optional: StructType = field(default_factory=StructType)

    @cached_property
    def progress(self) -> TableState:
        return self._stored_progress()

    @property
    def commits(self) -> int:
        return self.progress.commits

    @property
    def exists(self) -> bool:
        return self.commits > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self.progress.notes

    @property
    def paths(self) -> list[str]:
        """The data locations: any imported paths, then the table's own directory."""
        return self.progress.adopted + [self.path] * self._has_files()

    @property
    def unused_paths(self) -> list[str]:
        """The directories of replaced files and failed writes, for a retention policy to clean up."""
        return [self._in_work("replaced"), self._in_work("staged")]

    def parts(self) -> list[str]:
        """List the table's imported paths and data files."""
        return self.progress.adopted + files.list_parquet(self.spark, self.path)

    def read(
        self,
        parts: Sequence[str] | None = None,
        extra: StructType = _EMPTY_SCHEMA,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table, or only the given parts. A table that does not exist reads as empty.

        ``extra`` adds columns beyond the declared schema; they are null where missing.
        ``where`` may filter on ``PARTITION_COLUMN`` to enable partition pruning.
        """
        df = self._scan(parts, extra)
        return (df if where is None else df.filter(where)).drop(
            PARTITION_COLUMN, "_file"
        )

    def read_with_kinds(self, column_name: str) -> DataFrame:
        """Read all rows with their change type in the latest commit, or ``KEPT`` if unchanged."""
        is_latest = col("_file").startswith(_format_commit_prefix(self.commits))
        kind = when(is_latest, split_part("_file", lit("-"), lit(2))).otherwise(KEPT)
        return self._scan(None, _EMPTY_SCHEMA).select(
            *self.columns.names, kind.alias(column_name)
        )

    def read_with_flag(self, column_name: str) -> DataFrame:
        """Read all rows, flagging those newly written by the latest commit."""
        return self.read_with_kinds(column_name).withColumn(
            column_name, col(column_name) != KEPT
        )

    def appended_since(
        self, version: int, extra: StructType = _EMPTY_SCHEMA
    ) -> DataFrame | None:
        """Return the rows appended after commit ``version``, or None if any were removed since."""
        if version < self.progress.last_rewrite:
            return None
        is_new = (col("_file") >= _format_commit_prefix(version + 1)) & ~col(
            "_file"
        ).contains(f"-{KEPT}-")
        return self.read(extra=extra, where=is_new if version else None)

    def near(self, rows: DataFrame, column_name: str) -> Column:
        """Build a ``read`` pruning filter that keeps at least the column's values in ``rows``."""
        if self.periods is None or self.periods.column != column_name:
            return pruning_filter(rows, column_name, MAX_LOOKUP_VALUES)
        value_filter, partitions = run_in_parallel(
            self.spark,
            lambda: pruning_filter(rows, column_name, MAX_LOOKUP_VALUES),
            rows.select(self.periods.number()).distinct().collect,
        )
        return value_filter & col(PARTITION_COLUMN).isin(
            [period for (period,) in partitions]
        )

    def parts_sharing(self, rows: DataFrame, column_name: str) -> list[str]:
        """List the parts that may contain a match for ``rows`` on the given column."""
        if not self._has_files():
            return self.progress.adopted
        candidates_df = self._scan(None, _EMPTY_SCHEMA).filter(
            self.near(rows, column_name)
        )
        partition_dirs = (
            [concat(lit(f"{PARTITION_COLUMN}="), PARTITION_COLUMN)]
            if self.periods
            else []
        )
        part_path = when(col("_file") != "", concat_ws("/", *partition_dirs, "_file"))
        parts = {
            path for (path,) in candidates_df.select(part_path).distinct().collect()
        }
        return sorted(parts - {None}) + self.progress.adopted * (None in parts)

    def stage(
        self,
        rows: DataFrame,
        metrics: Aggregates | None = None,
        kind: Column | str = NEW,
        max_records_per_file: int = 0,
    ) -> StagedWrite:
        """Write rows to staging and collect ``metrics`` on them, without changing the table.

        Extra columns are also written, unless they start with an underscore. ``kind`` is a one-word
        change type, either constant or per row. It is recorded only in the file names.
        """
        require_columns(f"a write to {self.path}", rows.schema, self.columns)
        staging_dir = self._in_work(f"staged/{uuid4().hex}")
        extra_fields = [
            f
            for f in rows.schema
            if f.name not in self.columns.names and f.name[0] != "_"
        ]
        write_schema = schema(self.columns, StructType(extra_fields))
        rows, observation = observe_metrics(
            rows.hint("rebalance") if self.sparse else rows, metrics
        )

        kind_cols = {} if isinstance(kind, str) else {"kind": kind}
        period_cols = {PARTITION_COLUMN: self.periods.number()} if self.periods else {}
        rows = rows.withColumns(kind_cols | period_cols).select(
            *write_schema.names, *kind_cols, *period_cols
        )
        rows.write.option("maxRecordsPerFile", max_records_per_file).parquet(
            staging_dir if kind_cols else f"{staging_dir}/kind={kind}",
            partitionBy=[*kind_cols, *period_cols],
        )
        staged_write = StagedWrite(
            self.spark, staging_dir, write_schema, observation.get
        )
        if not staged_write.count and (kind_cols or period_cols):
            # An empty partitioned write creates no files, but reading the table by path needs one.
            placeholder_path = (
                f"{staging_dir}/kind={KEPT}"
                + f"/{PARTITION_COLUMN}=0" * bool(period_cols)
            )
            empty_frame(self.spark, write_schema).write.parquet(placeholder_path)
        return staged_write

    def commit(
        self,
        staged_writes: Sequence[StagedWrite],
        removed_parts: Sequence[str] = (),
        **notes: Any,
    ) -> Commit:
        """Replace ``removed_parts`` with the staged writes and record the first write's metrics.

        Existing ``notes`` are kept unless overwritten, or set to None to remove them. A registered
        table also copies in its imported data, since the catalog exposes only the table directory.
        """
        previous_state = self.progress
        version = self.commits + 1
        imported_paths = [
            path for path in previous_state.adopted if path not in removed_parts
        ]
        if staged_writes:
            notes["figures"] = staged_writes[0].figures | (notes.get("figures") or {})
        if self.name and imported_paths:
            staged_writes = [
                *staged_writes,
                self.stage(self.read(imported_paths), kind=KEPT),
            ]
            imported_paths = []

        archive_dir = self._in_work(f"replaced/{version}")
        kinds_by_path = {}
        parts_to_archive = set(removed_parts) - set(previous_state.adopted)
        moves = {
            f"{self.path}/{part}": f"{archive_dir}/{part}" for part in parts_to_archive
        }
        for staged_write in staged_writes:
            for staged_file in files.list_parquet(self.spark, staged_write.folder):
                kind, *partition_dirs, file_name = staged_file.removeprefix(
                    "kind="
                ).split("/")
                target_dir = archive_dir if kind == REPLACED else self.path
                path = "/".join(
                    [
                        target_dir,
                        *partition_dirs,
                        f"{_format_commit_prefix(version)}{kind}-{file_name}",
                    ]
                )
                moves[f"{staged_write.folder}/{staged_file}"], kinds_by_path[path] = (
                    path,
                    kind,
                )

        notes = {
            key: value
            for key, value in (previous_state.notes | notes).items()
            if value is not None
        }
        last_rewrite = version if removed_parts else previous_state.last_rewrite
        self._record(TableState(version, last_rewrite, imported_paths, notes), moves)
        self.register()
        return Commit(
            self.spark,
            staged_writes[0].columns if staged_writes else self.columns,
            kinds_by_path,
        )

    def replace(self, rows: DataFrame | StagedWrite, **notes: Any) -> DataFrame:
        """Overwrite the table and return the written rows."""
        return self.commit([self._as_draft(rows)], self.parts(), **notes).written

    def append(self, rows: DataFrame | StagedWrite, **notes: Any) -> DataFrame:
        """Append to the table and return the written rows."""
        return self.commit([self._as_draft(rows)], **notes).written

    def adopt(self, paths: Sequence[str]) -> None:
        """Initialize the table from existing Parquet data, which is never modified or moved."""
        if self.exists:
            raise FileExistsError(self.path)
        paths = [files.qualify_path(self.spark, path) for path in paths]
        self.check_schema(paths)
        self._record(TableState(commits=1, adopted=paths), {})

    def check_schema(self, paths: Sequence[str] = ()) -> None:
        """Raise if imported files lack declared columns, which would otherwise read as null."""
        for path in paths or self.progress.adopted:
            require_columns(path, self.spark.read.parquet(path).schema, self.columns)

    def register(self) -> None:
        """Create or refresh the catalog entry if the table has a name and data files."""
        if self.name and self._has_files():
            catalog.register_table(self.spark, self.name, self.columns, self.path)

    def _as_draft(self, rows: DataFrame | StagedWrite) -> StagedWrite:
        return rows if isinstance(rows, StagedWrite) else self.stage(rows)

    def _has_files(self) -> bool:
        return self.exists and files.exists(self.spark, self.path)

    def _scan(self, parts: Sequence[str] | None, extra: StructType) -> DataFrame:
        """Read rows with ``PARTITION_COLUMN`` and their ``_file`` name (empty for imported data)."""
        read_schema = schema(self.columns, extra)
        imported_paths = [
            path for path in self.progress.adopted if parts is None or path in parts
        ]
        if parts is None:
            owned_paths = [self.path] * self._has_files()
        else:
            owned_paths = [
                f"{self.path}/{part}" for part in parts if part not in imported_paths
            ]

        def with_metadata_columns(df: DataFrame) -> DataFrame:
            period_cols = (
                [self.periods.number().alias(PARTITION_COLUMN)] if self.periods else []
            )
            return df.select(*read_schema.names, *period_cols, lit("").alias("_file"))

        scans = [
            with_metadata_columns(self.spark.read.schema(read_schema).parquet(path))
            for path in imported_paths
        ]
        if owned_paths:
            storage_schema = (
                schema(read_schema, **{PARTITION_COLUMN: INT})
                if self.periods
                else read_schema
            )
            owned_df = (
                self.spark.read.schema(storage_schema)
                .option("basePath", self.path)
                .parquet(*owned_paths)
            )
            scans.append(owned_df.withColumn("_file", col("_metadata.file_name")))
        return (
            union_all(scans)
            if scans
            else with_metadata_columns(empty_frame(self.spark, read_schema))
        )

    def _stored_progress(self) -> TableState:
        files.finish_moves(self.spark, self._in_work("moves.json"))
        state_path = self._in_work("progress.json")
        if not files.exists(self.spark, state_path):
            return TableState()
        return TableState(**json.loads(files.read_text(self.spark, state_path)))

    def _record(self, state: TableState, moves: dict[str, str]) -> None:
        if self._stored_progress().commits != self.commits:
            raise FileExistsError(f"another writer has changed {self.path}")
        if not self.exists and files.list_names(self.spark, self.path):
            raise FileExistsError(f"{self.path} holds files of other origin")
        state_path = self._in_work("progress.json")
        staged_path = self._in_work(f"staged/{uuid4().hex}")
        state_json = json.dumps(asdict(state), indent=1)
        if self.exists:
            moves = moves | {state_path: f"{staged_path}.before"}
        files.create_text(self.spark, staged_path if moves else state_path, state_json)
        if moves:
            journal_path = self._in_work("moves.json")
            files.move_all(
                self.spark, moves | {staged_path: state_path}, journal_path, staged_path
            )
        self.progress = state
        log.info("%s: commit %d, %s", self.path, state.commits, state.notes)

    def _in_work(self, relative_path: str) -> str:
        parent, _, dir_name = self.path.rstrip("/").rpartition("/")
        return f"{parent}/_{dir_name}/{relative_path}"


def _format_commit_prefix(version: int) -> str:
    return f"{version:010d}-"
