"""Shared helpers for document tables, which have a long ``doc_id`` and a ``text`` column."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    length,
    lower,
    max_by,
    octet_length,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from starload.schemas import LONG

# The characters that separate words.
WHITESPACE = " \t\n\v\f\r"


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row whose text
    sorts last is kept. If all ids are unique, only the id column is scanned and no text is
    shuffled.
    """
    docs = docs.filter(isnotnull("doc_id"))
    # Even a no-op cast would prevent two joins from reusing the same shuffle of the texts.
    if docs.schema["doc_id"].dataType != LONG:
        docs = docs.withColumn("doc_id", col("doc_id").cast(LONG))
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    row = struct("*")
    sort_key = struct("text", xxhash64(to_json(row)))
    return (
        docs.groupBy("doc_id").agg(max_by(row, sort_key).alias("row")).select("row.*")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using Spark's much faster ``lower`` when the text is pure ASCII."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
