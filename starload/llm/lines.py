"""Cross-document line deduplication, using only built-in DataFrame functions.

A shared line is kept only in the first document that contains it. Only hashes are sorted, and the
result is a compressed bitmap per document. It is far smaller than the text, so it can be stored,
inspected, and applied whenever the text is next rewritten.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    isnotnull,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starload.llm.documents import WHITESPACE, ascii_lower, deduplicate_by_id
from starload.operators.frames import with_columns_computed_once, literal_frame
from starload.operators.lookup import hot_keys, lookup_join
from starload.operators.scratch import materialize
from starload.schemas import LONG, schema

# Two halves of a 128-bit hash; 64 bits would collide among the lines of a large crawl.
LINE_HASH_COLUMNS = ["high", "low"]


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Compute which lines to keep per document, returning doc_id, n_lines, n_dropped and ``keep``.

    ``keep`` is a run-length encoded bitmap of the lines, with a (start, length) per run of ones.

    Texts are split on line feeds; a null or empty text counts as one empty line. Lines are compared
    after trimming whitespace and lowercasing A-Z. A normalized line of at least ``min_chars``
    characters is kept only in the smallest doc_id that contains it, including any repeats within
    that document. Null and duplicate ids are handled by ``deduplicate_by_id``.
    """
    lines = materialize(
        _hash_lines(deduplicate_by_id(docs.select("doc_id", "text")), min_chars)
    )
    duplicates = _find_duplicate_lines(lines.filter(isnotnull("high")).drop("n_lines"))
    line_counts = lines.filter(col("position") == 0).select("doc_id", "n_lines")
    drop_positions = sort_array(collect_list("position"))
    by_document = (
        line_counts.unionByName(duplicates, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("n_lines").alias("n_lines"), drop_positions.alias("zeros"))
    )
    return by_document.select(
        "doc_id",
        col("n_lines").cast("long"),
        F.size("zeros").cast("long").alias("n_dropped"),
        _runs_between(col("zeros"), col("n_lines")).alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct whose text has only the kept lines.

    n_lines and n_dropped are outside the struct to avoid collisions with the document's columns.
    A text with no dropped lines or no bitmap is left unchanged, even if it is null.
    """
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("document"))
    has_dropped_lines = col("n_dropped") > 0
    lines = when(has_dropped_lines, _split_lines(col("document.text")))
    kept_lines = flatten(
        transform("keep", lambda run: F.slice("lines", run.start + 1, run.length))
    )
    text = when(has_dropped_lines, array_join(kept_lines, "\n")).otherwise(
        col("document.text")
    )
    return with_columns_computed_once(
        rows.join(bitmaps, "doc_id", "left"), {"lines": lines}
    ).select(
        col("document").withField("text", text).alias("document"),
        "n_lines",
        "n_dropped",
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash lines of at least ``min_chars`` characters. Shorter first lines get a row with a null hash."""
    split_docs = docs.select("doc_id", _split_lines(col("text")).alias("lines"))
    lines = split_docs.withColumn("n_lines", F.size("lines")).select(
        "doc_id", "n_lines", posexplode("lines").alias("position", "line")
    )
    normalized = with_columns_computed_once(
        lines, {"line": ascii_lower(btrim("line", lit(WHITESPACE)))}
    )
    is_long = length("line") >= min_chars
    hash_cols = [
        when(is_long, xxhash64(lit(half), "line")).alias(half)
        for half in LINE_HASH_COLUMNS
    ]
    return normalized.filter(is_long | (col("position") == 0)).select(
        "doc_id", "n_lines", "position", *hash_cols
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the doc_id and position of each line that also occurs in an earlier document.

    Rows are range-partitioned by hash and sorted by document and position, so the first row for a
    hash identifies its first document. To avoid skew, a hot line that would fill a partition by
    itself is salted by doc_id, and its first document is precomputed with an aggregation.
    """
    salted = lookup_join(
        lines, _first_docs_of_hot_lines(lines), LINE_HASH_COLUMNS
    ).withColumn("slice", when(isnotnull("first_holder"), col("doc_id")))
    key_cols = [*LINE_HASH_COLUMNS, "slice"]
    sort_cols = ["doc_id", "position"]
    window = (
        Window.partitionBy(*key_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted.repartitionByRange(*key_cols)
        .sortWithinPartitions(*key_cols, *sort_cols)
        .withColumn(
            "first_holder", coalesce("first_holder", first("doc_id").over(window))
        )
        .filter(col("doc_id") != col("first_holder"))
        .select(*sort_cols)
    )


def _first_docs_of_hot_lines(lines: DataFrame) -> DataFrame:
    # There are only a few hot keys per shuffle partition, regardless of input size.
    keys = hot_keys(lines, LINE_HASH_COLUMNS)
    keys_df = broadcast(
        literal_frame(lines.sparkSession, keys, schema(key=LONG, pieces=LONG))
    )
    hot_lines = lines.join(
        keys_df, xxhash64(*LINE_HASH_COLUMNS) == col("key"), "left_semi"
    )
    return materialize(
        hot_lines.groupBy(*LINE_HASH_COLUMNS).agg(F.min("doc_id").alias("first_holder"))
    )


def _runs_between(drop_positions: Column, size: Column) -> Column:
    def build_run(before: Column, after: Column) -> Column:
        return struct((before + 1).alias("start"), (after - before - 1).alias("length"))

    runs = zip_with(
        array_prepend(drop_positions, -1), array_append(drop_positions, size), build_run
    )
    return F.filter(runs, lambda run: run.length > 0)
