"""Landing file checks: header drift and duplicate deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    conv,
    count,
    first,
    row_number,
    sha2,
    shiftright,
    substring,
    unhex,
)

from starload.functions.sales import row_count
from starload.operators.lookup import lookup_join
from starload.operators.scratch import materialize
from starload.plans.landing import parse_headers

LINE_BUCKET_BITS = 16
DIGEST_WORDS = 4


def build_header_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each file's missing, duplicate and extra header columns, and its line count."""
    report_columns = ["missing_columns", "repeated_columns", "extra_fields", "loadable"]
    return _with_line_count(
        parse_headers(files).select("file_id", *report_columns), lines
    )


def find_redeliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Map each file to the earliest fetched file with the same header and sequence of lines.

    Only files that share a header and line count with another file can be duplicates, so only
    those are hashed. The windows operate on one row per file.
    """
    match_keys = ["header_line", "line_count"]
    files_with_counts = materialize(_with_line_count(files, lines))
    candidates = files_with_counts.withColumn(
        "alike", count("*").over(Window.partitionBy(*match_keys))
    )
    candidates = candidates.filter(col("alike") > 1).select("file_id")
    digests = _compute_content_digests(
        lookup_join(lines, candidates, ["file_id"], "left_semi")
    )

    content_window = Window.partitionBy(*match_keys, "digest").orderBy(
        "fetched_at", "file_id"
    )
    first_file_id = first("file_id").over(content_window)
    return (
        files_with_counts.join(digests, "file_id", "left")
        .select("file_id", "line_count", first_file_id.alias("first_file_id"))
        .withColumn("is_repeat", col("file_id") != col("first_file_id"))
    )


def _with_line_count(files: DataFrame, lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("file_id").agg(row_count("line_count"))
    return files.join(counts, "file_id", "left").fillna({"line_count": 0})


def _compute_content_digests(lines: DataFrame) -> DataFrame:
    """Compute each file's digest by XORing the SHA-256 hashes of its (line, position) pairs.

    Line numbers may have gaps, so a position is the row number within a bucket of line numbers plus
    the line count of all preceding buckets. No task has to hold or sort a whole file.
    """
    bucket_keys = ["file_id", "stretch"]
    hashed = lines.select(
        "file_id",
        shiftright("line_no", LINE_BUCKET_BITS).alias("stretch"),
        "line_no",
        unhex(sha2("line_text", 256)).alias("text_hash"),
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("stretch")
    )
    bucket_sizes = hashed.groupBy(*bucket_keys).agg(row_count("lines"))
    offsets = bucket_sizes.select(
        *bucket_keys, (running_total - col("lines")).alias("start")
    )

    position = col("start") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("line_no")
    )
    hash_input = concat("text_hash", position.cast("string").cast("binary"))
    line_hashes = hashed.join(offsets, bucket_keys).select(
        "file_id", sha2(hash_input, 256).alias("hash")
    )

    def extract_hash_word(index: int) -> Column:
        # Fifteen hexadecimal digits always fit in a signed 64-bit integer.
        return conv(substring("hash", 15 * index + 1, 15), 16, 10).cast("long")

    digest_words = [bit_xor(extract_hash_word(index)) for index in range(DIGEST_WORDS)]
    return line_hashes.groupBy("file_id").agg(array(*digest_words).alias("digest"))
