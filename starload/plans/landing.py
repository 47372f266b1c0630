"""Source preparation: parse delivered CSV files into typed rows in the source table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    substring,
    transform,
    when,
)

from starload.checks import CheckFailed, require_equal
from starload.functions.delimited import field_text, split_fields, parse_integer
from starload.functions.text import lower_ascii
from starload.operators.frames import (
    with_columns_computed_once,
    repartition_small_input,
    union_all,
)
from starload.operators.lookup import lookup_join, pruning_filter
from starload.operators.parallel import run_in_parallel
from starload.operators.scratch import materialize, materialize_with_metrics
from starload.schemas import (
    LANDING_LINES_SCHEMA,
    MAX_TEXT_LENGTH,
    REJECTED_LINES_SCHEMA,
    SALE_SCHEMA,
    SALE_COLUMNS,
    SALE_NUMERIC_COLUMNS,
    SALE_STRING_COLUMNS,
    SOURCE_SCHEMA,
    ATTEMPTED_DIALECT_SCHEMA,
)
from starload.sources.deliveries import (
    Deliveries,
    Dialect,
    split_headers_and_lines,
    list_deliveries,
    read_raw_lines,
)
from starload.tables.backlog import find_backlog
from starload.tables.lake import Lake
from starload.tables.merge import replace_matching
from starload.tables.table import Table

LINE_BREAK_PATTERN = r"[\r\n]"
MAX_REPORTED_FILES = 10


def prepare_source(lake: Lake, deliveries: Deliveries) -> DataFrame:
    """Append valid lines from the deliveries to the source table and quarantine the rest.

    Creates the source table if needed and returns the appended rows. Redelivered or modified files
    are treated as new and appended. For previously ingested files, only lines rejected under a
    different dialect are retried, and those that now parse are removed from quarantine. No line is
    loaded twice, so reruns are idempotent.

    Unexpected line endings fail the run before any of the new lines are committed. Raw lines are
    persisted before parsing, so a run interrupted after that can resume without the original files.
    """
    _route_parsed_lines(lake)
    _ingest_raw_lines(lake, deliveries)
    _parse_pending_lines(lake, deliveries)
    return _route_parsed_lines(lake)


def parse_headers(files: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Parse each file's header and add its validation results and column positions.

    A file is ``loadable`` if its header contains each required sale column exactly once and each
    optional one at most once. ``positions`` gives their indexes among the ``field_count`` fields.
    """

    def normalize_names(names: Column) -> Column:
        if not dialect.loose_names:
            return names
        return transform(names, lambda name: lower_ascii(replace(name, lit("_"))))

    def count_occurrences(name: Column) -> Column:
        return size(fields) - size(array_remove(fields, name))

    fields = col("_header")
    expected = normalize_names(lit([dialect.names[column] for column in SALE_COLUMNS]))
    required = [
        dialect.names[column]
        for column in SALE_COLUMNS
        if column not in dialect.optional
    ]
    missing = array_except(normalize_names(lit(required)), fields)
    duplicates = F.filter(expected, lambda name: count_occurrences(name) > 1)
    extra_fields = F.filter(fields, lambda name: ~array_contains(expected, name))
    header = coalesce(normalize_names(split_fields(col("header_line"))), array())
    return files.withColumn("_header", header).select(
        *files.columns,
        array_join(sort_array(missing), ",").alias("missing_columns"),
        array_join(sort_array(duplicates), ",").alias("repeated_columns"),
        size(extra_fields).alias("extra_fields"),
        (size(missing) + size(duplicates) == 0).alias("loadable"),
        size(fields).alias("field_count"),
        transform(
            expected, lambda name: array_position(fields, name).cast("int") - 1
        ).alias("positions"),
    )


def parse_lines(
    files: DataFrame, lines: DataFrame, dialect: Dialect = Dialect()
) -> DataFrame:
    """Parse each line into typed sale columns, setting a rejection ``reason`` if it is invalid.

    The reason is the first failed check: ``header`` (unknown file or invalid header), ``quoting``,
    ``field_count`` or ``number``. For ``number``, ``bad_column`` names the first unparseable column.
    Empty fields become null, long strings are truncated, and fractional digits are dropped.
    """
    layouts = parse_headers(files, dialect).filter("loadable")
    layouts = layouts.select(
        "file_id", "source_system", "fetched_at", "field_count", "positions"
    )
    joined = lookup_join(
        repartition_small_input(lines), layouts, ["file_id"], keys_from=lines
    )
    tokenized = with_columns_computed_once(
        joined, {"fields": split_fields(col("line_text"))}
    )

    format_error = (
        when(isnull("positions"), "header")
        .when(isnull("fields"), "quoting")
        .when(size("fields") != col("field_count"), "field_count")
    )
    fields = {
        f"raw_{name}": get("fields", get("positions", index))
        for index, name in enumerate(SALE_COLUMNS)
    }
    extracted = with_columns_computed_once(
        tokenized, fields | {"misshapen": format_error}
    )

    raw_cols = {name: col(f"raw_{name}") for name in SALE_COLUMNS}
    numeric_cols = {
        name: parse_integer(
            raw_cols[name], SALE_SCHEMA[name].dataType, dialect.number_commas
        )
        for name in SALE_NUMERIC_COLUMNS
    }
    string_cols = {
        name: substring(field_text(raw_cols[name]), 1, MAX_TEXT_LENGTH)
        for name in SALE_STRING_COLUMNS
    }
    cast_failures = [
        when((raw_cols[name] != "") & isnull(name), name)
        for name in SALE_NUMERIC_COLUMNS
    ]
    bad_column = when(isnull("misshapen"), coalesce(*cast_failures))
    reason = coalesce("misshapen", when(bad_column.isNotNull(), "number"))
    return (
        with_columns_computed_once(extracted, numeric_cols)
        .withColumns(string_cols | {"reason": reason, "bad_column": bad_column})
        .withColumnRenamed("fetched_at", "inserted_at")
        .select(*REJECTED_LINES_SCHEMA.names, *SOURCE_SCHEMA.names)
    )


def get_valid_sales(parsed: DataFrame) -> DataFrame:
    """Return valid parsed lines as source rows, with their file id and line number."""
    return parsed.filter(isnull("reason")).select(
        *SOURCE_SCHEMA.names, "file_id", "line_no"
    )


def rejected_lines(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return rejected lines with their original text, rejection reason and any ``extra_cols``."""
    return parsed.filter(isnotnull("reason")).select(
        *REJECTED_LINES_SCHEMA.names, *extra_cols
    )


def _ingest_raw_lines(lake: Lake, deliveries: Deliveries) -> None:
    """Persist the raw lines of new files, failing if a header has unexpected line endings."""
    landing_table = lake.landed_lines
    is_first_block = col("block_start") == 0
    ingested_file_ids = (
        landing_table.read().filter(is_first_block).select("file_id").distinct()
    )
    lines = read_raw_lines(
        lake.spark, deliveries, ingested_file_ids if landing_table.exists else None
    )
    staged = landing_table.stage(
        lines, {"with_breaks": count_if(col("line_text").rlike(LINE_BREAK_PATTERN))}
    )
    if staged.figures["with_breaks"]:
        files, _ = split_headers_and_lines(staged.rows.filter(is_first_block))
        has_unquoted_break = regexp_replace("header_line", '"[^"]*+"', "").rlike(
            LINE_BREAK_PATTERN
        )
        if (
            invalid_files := files.filter(has_unquoted_break)
            .select("file_name")
            .take(MAX_REPORTED_FILES)
        ):
            names = ", ".join(name for (name,) in invalid_files)
            raise CheckFailed(
                f"the line ends of {names} are not {deliveries.line_end!r}"
            )
    if staged.count or not landing_table.exists:
        landing_table.append(staged)


def _parse_pending_lines(lake: Lake, deliveries: Deliveries) -> None:
    """Parse new and retryable lines once, storing the result for the source and quarantine tables."""
    table = lake.parsed_lines
    dialect = deliveries.dialect
    pending = {}
    if backlog := find_backlog(lake.landed_lines, table, "landing_version"):
        pending[False] = split_headers_and_lines(backlog.rows)
    dialects = {*table.notes.get("dialects", []), dialect.digest}
    if len(dialects) > 1 and (retry_batch := _find_lines_to_retry(lake, deliveries)):
        pending[True] = retry_batch
    if not pending:
        return

    parsed = union_all(
        parse_lines(files, lines, dialect).withColumn("is_retry", lit(is_retry))
        for is_retry, (files, lines) in pending.items()
    )
    rejected_text = when(isnotnull("reason"), col("line_text"))
    parsed = parsed.withColumns(
        {"line_text": rejected_text, "tried_with": lit(dialect.digest)}
    )
    metrics = {"rejected": count("reason"), "retried": count_if("is_retry")}
    staged, expected_count = run_in_parallel(
        lake.spark,
        lambda: table.stage(parsed, metrics),
        union_all(lines for _, lines in pending.values()).count,
    )
    require_equal("accepted plus rejected lines", staged.count, expected_count)
    table.replace(
        staged, landing_version=lake.landed_lines.commits, dialects=sorted(dialects)
    )


def _find_lines_to_retry(
    lake: Lake, deliveries: Deliveries
) -> tuple[DataFrame, DataFrame] | None:
    """Return the deliveries' file headers and lines rejected under a different dialect, or None."""
    is_retryable = col("tried_with") != deliveries.dialect.digest
    rejected = lake.rejected_lines.read(
        extra=ATTEMPTED_DIALECT_SCHEMA, where=is_retryable
    ).select(*LANDING_LINES_SCHEMA.names)
    delivered_files = materialize(list_deliveries(lake.spark, deliveries))
    lines, metrics = materialize_with_metrics(
        lookup_join(rejected, delivered_files, ["file_id"], "left_semi")
    )
    if not metrics["rows"]:
        return None
    has_header = (col("block_start") == 0) & pruning_filter(lines, "file_id")
    return split_headers_and_lines(lake.landed_lines.read(where=has_header))[0], lines


def _route_parsed_lines(lake: Lake) -> DataFrame:
    """Route pending parsed lines to the source or quarantine table and return the new source rows."""
    source = lake.source
    quarantine = lake.rejected_lines
    parsed = lake.parsed_lines
    notes = {"parsed_version": parsed.commits}
    metrics = parsed.notes.get("figures")

    def is_stale(table: Table) -> bool:
        return table.notes.get("parsed_version", 0) != parsed.commits

    def append_valid_sales() -> DataFrame:
        if not is_stale(source):
            return source.read([])
        staged = source.stage(get_valid_sales(parsed.read()))
        require_equal(
            "loaded lines", staged.count, metrics["rows"] - metrics["rejected"]
        )
        return source.append(
            staged, **notes, figures={"rejected_lines": metrics["rejected"]}
        )

    def update_quarantine() -> None:
        if not is_stale(quarantine):
            return
        staged = quarantine.stage(rejected_lines(parsed.read(), "tried_with"))
        require_equal("quarantined lines", staged.count, metrics["rejected"])
        retried = parsed.read().filter("is_retry").select("file_id", "line_no")
        affected_parts = (
            quarantine.parts_sharing(retried, "file_id") if metrics["retried"] else []
        )
        replace_matching(quarantine, affected_parts, retried, staged, **notes)

    return run_in_parallel(lake.spark, append_valid_sales, update_quarantine)[0]
