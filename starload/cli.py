"""The command line: one subcommand per job, for a scheduler or spark-submit to call."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from starload.plans import (
    bronze,
    extract,
    fact,
    landing,
    load,
    publish,
    repair,
    system_marks,
)
from starload.registry import get_named_queries
from starload.reports.incremental import refresh_report
from starload.schemas import CAPITALISED_NAMES, CANONICAL_NAMES, SALE_COLUMNS
from starload.session import start_session
from starload.sources import stored
from starload.sources.database import DatabaseTable, append_sales
from starload.sources.deliveries import Deliveries, Dialect
from starload.streaming import ingest, monitor, star
from starload.streaming.inbox import Inbox
from starload.tables.lake import Lake

COLUMN_NAME_STYLES = {"plain": CANONICAL_NAMES, "capitalised": CAPITALISED_NAMES}
LINE_ENDINGS = {"crlf": "\r\n", "lf": "\n"}
EXTRACT_MODES = {
    "new": extract.extract,
    "open-bound": partial(extract.extract, open_bound=True),
    "lookback": extract.extract_with_lookback,
    "per-system": system_marks.extract_per_system,
    "backfill": bronze.backfill,
}
MAINTENANCE_TASKS = {
    "compact": bronze.compact,
    "repair": repair.repair_star,
    "report": refresh_report,
}
STREAMS = {
    "lines": ingest.ingest_lines,
    "sales": ingest.ingest_sales,
    "distinct-sales": ingest.ingest_distinct_sales,
    "dealers": star.upsert_dealers,
    "star": star.upsert_star,
    "arrivals": monitor.monitor_arrivals,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starload").setLevel(logging.INFO)
    lake = Lake(start_session(), options.lake, options.schema_prefix)
    if options.job not in (_export, _query, _status):
        lake.register()
    options.job(lake, options)


def _adopt(lake: Lake, options: Namespace) -> None:
    """Start the lake from existing parquet tables. Only the star is copied into it."""
    stored.import_tables_in_place(lake, options.tables_dir, *options.tables)
    for table in lake.existing_tables():
        if table.name and table.progress.adopted:
            table.commit([])


def _copy(lake: Lake, options: Namespace) -> None:
    """Start one of the lake's tables from a copy of any table that Spark can read."""
    rows = stored.with_canonical_names(
        lake.spark.table(options.origin), COLUMN_NAME_STYLES[options.names]
    )
    stored.copy_table(lake, options.table, rows)


def _prepare(lake: Lake, options: Namespace) -> None:
    """Load delivered comma-separated files into the lake's source table."""
    appended = landing.prepare_source(lake, _build_deliveries(options))
    if options.database:
        append_sales(appended, _build_database_table(options))


def _load(lake: Lake, options: Namespace) -> None:
    """Run the whole load: extract, silver, the four dimensions and the fact."""
    if options.no_extract:
        source = None
    elif options.deliveries:
        source = _build_deliveries(options)
    elif options.database:
        source = _build_database_table(options)
    else:
        source = _read_source(lake, options) if options.source else lake.source
    load.run_load(lake, source, options.silver, options.late_days)


def _extract(lake: Lake, options: Namespace) -> None:
    """Copy source rows into bronze, and nothing more."""
    EXTRACT_MODES[options.kind](lake, _read_source(lake, options))


def _restate(lake: Lake, options: Namespace) -> None:
    """Rebuild the fact's dates that rows have arrived for since a time."""
    fact.restate_late_dates(lake, _read_source(lake, options), options.since)


def _maintain(lake: Lake, options: Namespace) -> None:
    """Compact bronze, repair the star or refresh the stored report."""
    MAINTENANCE_TASKS[options.kind](lake)


def _stream(lake: Lake, options: Namespace) -> None:
    """Take in the parquet files that have arrived in a folder since the last run."""
    if (options.kind == "lines") != bool(options.files):
        raise SystemExit(
            "the stream of lines needs --files, and no other stream takes it"
        )
    files = [lake.spark.read.parquet(options.files)] if options.files else []
    STREAMS[options.kind](lake, Inbox(options.inbox), *files)


def _export(lake: Lake, options: Namespace) -> None:
    """Export the star as one wide table, and print where it is."""
    print(
        publish.export_flat(
            lake.fact.read(), lake.dimension_rows(), options.folder
        ).path
    )


def _query(lake: Lake, options: Namespace) -> None:
    """Run a named query on a lake, or on a folder of parquet tables."""
    _output_result(get_named_queries()[options.name](lake.spark, lake.root), options)


def _sql(lake: Lake, options: Namespace) -> None:
    """Run SQL on the silver and gold schemas, or on views such as source_cars and water_mark."""
    stored.create_views(lake, COLUMN_NAME_STYLES[options.names])
    _output_result(lake.spark.sql(options.statement), options)


def _status(lake: Lake, options: Namespace) -> None:
    """Print each table's commits, its latest figures, and where its replaced files lie."""
    for table in lake.existing_tables():
        state = {"table": table.path, "commits": table.commits, **table.notes}
        print(json.dumps(state | {"unused": table.unused_paths}))


def _read_source(lake: Lake, options: Namespace) -> DataFrame:
    if options.source is None:
        return lake.source.read()
    return stored.with_canonical_names(
        lake.spark.read.parquet(options.source), COLUMN_NAME_STYLES[options.names]
    )


def _build_database_table(options: Namespace) -> DatabaseTable:
    connection = json.loads(options.database.read_text(encoding="utf-8"))
    return DatabaseTable(**connection, names=COLUMN_NAME_STYLES[options.names])


def _build_deliveries(options: Namespace) -> Deliveries:
    names = COLUMN_NAME_STYLES[options.names]
    optional = tuple(options.optional)
    dialect = Dialect(names, options.loose_names, optional, options.number_commas)
    line_end = LINE_ENDINGS[options.line_end]
    return Deliveries(
        options.deliveries, options.pattern, dialect=dialect, line_end=line_end
    )


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "starload", description="Load and analyse a lake of vehicle sales."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable[[Lake, Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = job.__name__.lstrip("_")
        summary = job.__doc__
        own = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        own.add_argument("lake", help="the lake's folder")
        own.add_argument(
            "--schema-prefix", default="", help="for several lakes in one catalog"
        )
        own.set_defaults(job=job)
        return own

    naming, files, result = (ArgumentParser(add_help=False) for _ in range(3))
    naming.add_argument(
        "--names",
        choices=COLUMN_NAME_STYLES,
        default="plain",
        help="how columns are spelt",
    )
    files.add_argument(
        "--pattern", default="*", help="the name or pattern of the files to load"
    )
    files.add_argument("--line-end", choices=LINE_ENDINGS, default="crlf")
    files.add_argument(
        "--loose-names", action="store_true", help="ignore case and underscores"
    )
    files.add_argument(
        "--number-commas", action="store_true", help="allow commas in numbers"
    )
    files.add_argument(
        "--optional", nargs="+", choices=SALE_COLUMNS, default=(), metavar="column"
    )
    result.add_argument(
        "--output", help="a new folder to write the result to as parquet"
    )
    result.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
    source_help = "parquet sales to read instead of the lake's source table"

    own = command(_adopt)
    own.add_argument(
        "tables_dir", help="the folder that holds each table as <name>.parquet"
    )
    own.add_argument(
        "--tables", nargs="+", choices=stored.LAKE_TABLES, default=stored.LAKE_TABLES
    )

    own = command(_copy, naming)
    own.add_argument("table", choices=stored.LAKE_TABLES)
    own.add_argument(
        "origin", help="a catalog name, or a path as in parquet.`/some/folder`"
    )

    own = command(_prepare, naming, files)
    own.add_argument("deliveries", help="the folder of the files")
    own.add_argument(
        "--database", type=Path, help="JSON file of a table to append the rows to too"
    )

    own = command(_load, naming, files)
    origin = own.add_mutually_exclusive_group()
    origin.add_argument("--source", help=source_help)
    origin.add_argument("--deliveries", help="a folder of files to prepare first")
    origin.add_argument(
        "--database", type=Path, help="JSON file: url, table, properties, readers"
    )
    origin.add_argument(
        "--no-extract", action="store_true", help="start from bronze as it is"
    )
    own.add_argument(
        "--silver", choices=load.SILVER_STRATEGIES, help="its recipe, which is kept"
    )
    own.add_argument(
        "--late-days", type=int, default=0, help="how far to look back for late rows"
    )

    own = command(_extract, naming)
    own.add_argument("kind", choices=EXTRACT_MODES)
    own.add_argument("--source", help=source_help)

    own = command(_restate, naming)
    own.add_argument("since", help="a date or time, such as 2024-07-01")
    own.add_argument("--source", help=source_help)

    command(_maintain).add_argument("kind", choices=MAINTENANCE_TASKS)

    own = command(_stream)
    own.add_argument("kind", choices=STREAMS)
    own.add_argument("inbox", help="the folder that files arrive in")
    own.add_argument(
        "--files", help="parquet that holds the header and sender of each file_id"
    )

    command(_export).add_argument("folder", help="the folder to write the export to")

    own = command(_query, result)
    own.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of: %(choices)s"
    )

    command(_sql, naming, result).add_argument("statement")
    command(_status)
    return parser
