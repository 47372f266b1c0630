"""Read delivered text files into two tables: file metadata with headers, and numbered lines."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    substr,
    substring_index,
    timestamp_micros,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)

from starload import files
from starload.functions.sales import row_count
from starload.operators.frames import empty_frame
from starload.operators.lookup import lookup_join
from starload.operators.scratch import materialize
from starload.schemas import (
    LANDING_FILES_SCHEMA,
    LANDING_LINES_SCHEMA,
    LONG,
    CANONICAL_NAMES,
    RAW_LINES_SCHEMA,
    TIMESTAMP,
    schema,
)

_MODIFIED_AT = "_metadata.file_modification_time"


@dataclass(frozen=True)
class Dialect:
    """A source system's file format. ``names`` maps each sale column to its header name.

    ``loose_names`` ignores ASCII case and underscores when matching headers. ``optional`` columns
    may be missing and default to null. ``number_commas`` allows commas in numeric values.
    """

    names: Mapping[str, str] = field(default_factory=CANONICAL_NAMES.copy)
    loose_names: bool = False
    optional: tuple[str, ...] = ()
    number_commas: bool = False

    @property
    def digest(self) -> str:
        """A short, deterministic hash of the dialect settings."""
        names = sorted(self.names.items())
        optional = sorted(self.optional)
        settings = repr((names, self.loose_names, optional, self.number_commas))
        return sha256(settings.encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Deliveries:
    """The deliveries in ``folder`` whose names match ``pattern``.

    A delivery is a file or a directory of files, each with a header. ``receipts`` (delivery,
    source_system, fetched_at) provides each delivery's source system and fetch time. Without it,
    these default to the delivery's directory name, if any, and the file modification time.
    """

    folder: str
    pattern: str = "*"
    receipts: DataFrame | None = None
    dialect: Dialect = Dialect()
    line_end: str = "\r\n"


def read_raw_lines(
    spark: SparkSession, deliveries: Deliveries, known_files_df: DataFrame | None = None
) -> DataFrame:
    """Read the lines of the delivered files, skipping any file_id in ``known_files_df``.

    Large files are split into blocks that are read by separate tasks.
    """
    root = files.qualify_path(spark, deliveries.folder)
    if _is_empty_dir(spark, deliveries):
        return empty_frame(spark, RAW_LINES_SCHEMA)

    path_glob = f"{root}/{deliveries.pattern}"
    text_df = spark.read.text(
        path_glob, lineSep=deliveries.line_end, recursiveFileLookup=True
    )
    if known_files_df is not None:
        text_df = text_df.filter(
            _is_recent(list_deliveries(spark, deliveries), known_files_df)
        )
    lines_df = text_df.select(
        _file_id(),
        substr(_file_path(), lit(len(root) + 2)).alias("file_name"),
        col(_MODIFIED_AT).cast(TIMESTAMP).alias("fetched_at"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    new_df = (
        lines_df
        if known_files_df is None
        else lookup_join(lines_df, known_files_df, ["file_id"], "left_anti")
    )
    return _with_source_system(new_df, deliveries.receipts).select(
        *RAW_LINES_SCHEMA.names
    )


def list_deliveries(spark: SparkSession, deliveries: Deliveries) -> DataFrame:
    """List each file's file_id and modification time (``micros``) without opening it."""
    if _is_empty_dir(spark, deliveries):
        return empty_frame(spark, schema(file_id=LONG, micros=LONG))
    path_glob = f"{files.qualify_path(spark, deliveries.folder)}/{deliveries.pattern}"
    files_df = spark.read.load(path_glob, "binaryFile", recursiveFileLookup=True)
    return files_df.select(_file_id(), unix_micros(_MODIFIED_AT).alias("micros"))


def split_headers_and_lines(raw_lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number persisted raw lines within each file, then split headers from data lines.

    Only the per-block line counts are shuffled, not the lines themselves.
    """
    block_keys = ["file_id", "block_start"]
    blocks_df = raw_lines_df.groupBy(*block_keys).agg(
        F.min("position").alias("first"), row_count("lines")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    offsets_df = blocks_df.select(
        *block_keys, (running_total - col("lines") - col("first") + 1).alias("shift")
    )
    numbered_df = lookup_join(
        raw_lines_df, materialize(offsets_df), block_keys
    ).withColumn("line_no", col("position") + col("shift"))
    headers_df = numbered_df.filter((col("block_start") == 0) & (col("line_no") == 1))
    files_df = headers_df.withColumnRenamed("line_text", "header_line").select(
        *LANDING_FILES_SCHEMA.names
    )
    return materialize(files_df), numbered_df.filter(col("line_no") > 1).select(
        *LANDING_LINES_SCHEMA.names
    )


def _is_empty_dir(spark: SparkSession, deliveries: Deliveries) -> bool:
    """Check for an empty directory, which is allowed unless specific files were requested."""
    reads_entire_dir = deliveries.pattern == "*" and files.exists(
        spark, deliveries.folder
    )
    return reads_entire_dir and not files.glob_exists(spark, f"{deliveries.folder}/*")


def _file_path() -> Column:
    """Decode the file URI reported by Spark, preserving literal plus signs."""
    uri = col("_metadata.file_path")
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)


def _file_id() -> Column:
    """Hash path, size and modification time, so a changed or redelivered file gets a new ID."""
    return xxhash64("_metadata.file_path", "_metadata.file_size", _MODIFIED_AT).alias(
        "file_id"
    )


def _is_recent(files_df: DataFrame, known_files_df: DataFrame) -> Column:
    """Build a predicate that prunes files older than the oldest unknown file from the scan."""
    (min_micros,) = (
        files_df.join(known_files_df, "file_id", "left_anti")
        .agg(F.min("micros"))
        .first()
    )
    return col(_MODIFIED_AT) >= timestamp_micros(lit(min_micros).cast(LONG))


def _with_source_system(
    lines_df: DataFrame, receipts_df: DataFrame | None
) -> DataFrame:
    with_delivery_df = lines_df.withColumn(
        "delivery", substring_index("file_name", "/", 1)
    )
    if receipts_df is None:
        return with_delivery_df.withColumn(
            "source_system", nullif("delivery", "file_name")
        )
    return lookup_join(with_delivery_df.drop("fetched_at"), receipts_df, ["delivery"])
