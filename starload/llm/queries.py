"""Named queries that run each corpus operator with production settings on a directory of tables.

The directory holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Queries return digests in place of texts or token ids, so results can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    crc32,
    isnotnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    try_element_at,
    when,
    zeroifnull,
)

from starload.llm import bpe
from starload.llm.contamination import find_items
from starload.llm.divergence import fit_language_profiles, evaluate_documents
from starload.llm.jaccard import jaccard_join
from starload.llm.lines import apply_bitmaps, build_keep_bitmaps
from starload.llm.substrings import remove_duplicate_substrings
from starload.llm.tables import read_corpus_table, read_toxicity_labels
from starload.llm.token_counts import token_count
from starload.llm.token_store import read_tokens, write_tokens
from starload.llm.toxicity import fit_severity
from starload.llm.urls import ALLOW, BLOCK, classify_pages
from starload.llm.vocabulary import BYTE_BPE, BYTE_BPE_RANKS, Vocabulary
from starload.operators.frames import literal_frame
from starload.operators.scratch import scratch_path
from starload.schemas import STRING, schema

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
CONTEXT_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by the rule for its URL, falling back to the rules for its aliases."""
    rules = literal_frame(
        spark, URL_RULES, schema(action=STRING, host=STRING, path=STRING)
    )
    return classify_pages(read_corpus_table(spark, tables_dir, "pages"), rules)


def toxicity_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a toxicity severity model trained on the labelled documents."""
    docs = _read_documents(spark, tables_dir)
    model = fit_severity(docs, read_toxicity_labels(spark, tables_dir))
    return docs.select("doc_id", model.rate("text").alias("rating")).select(
        "doc_id", "rating.*"
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 90% Jaccard threshold on three-word shingles."""
    return jaccard_join(
        _read_documents(spark, tables_dir), shingle_words=3, min_percent=90
    ).components()


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each line of ten or more characters only in the first document that contains it."""
    docs = _read_documents(spark, tables_dir).select("doc_id", "text")
    deduped_text = coalesce("document.text", lit(""))
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars=10)).select(
        "document.doc_id", "n_lines", "n_dropped", _sha256(deduped_text, "kept")
    )


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = _read_documents(spark, tables_dir).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        token_count("text", Vocabulary(spark, BYTE_BPE)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a scratch token store, then read back and checksum the token ids."""
    path = scratch_path(spark, "tokens")
    docs = _read_documents(spark, tables_dir)
    write_tokens(docs, path, Vocabulary(spark, BYTE_BPE), END_OF_DOCUMENT_ID)
    stored = read_tokens(spark, path, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 35 or more words that occurs more than once in the corpus."""
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "repeats", zero, lambda acc, span: acc + span.end - span.start
    )
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_duplicate_substrings(
        _read_documents(spark, tables_dir), min_words=35
    ).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        _sha256(normalized_text, "kept"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide which documents to keep, based on length and similarity to their language's profile."""
    docs = _read_documents(spark, tables_dir)
    return evaluate_documents(docs, fit_language_profiles(docs))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing an edit distance of up to 10%.

    Items of only a word or two do not count as contamination and are listed in ``trivial_items``.
    """
    docs = _read_documents(spark, tables_dir)
    matches = find_items(docs, read_corpus_table(spark, tables_dir, "benchmark"))
    item_id = col("item_id")
    is_trivial = col("trivial")
    by_document = matches.groupBy("doc_id").agg(
        collect_set(when(~is_trivial, item_id)).alias("ids"),
        collect_set(when(is_trivial, item_id)).alias("trivial_ids"),
        F.min(when(~is_trivial, col("edits"))).alias("least_edits"),
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(by_document, "doc_id", "left").select(
        "doc_id",
        isnotnull("least_edits").alias("contaminated"),
        zeroifnull(array_size("ids")).alias("n_items"),
        "least_edits",
        _format_ids("ids").alias("items"),
        _format_ids("trivial_ids").alias("trivial_items"),
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document using a BPE ranks file, then decode the ids back to bytes."""
    tokens = bpe.encode(
        "text", Vocabulary(spark, BYTE_BPE_RANKS), ("packed_ids", "ends", "bytes")
    )
    encoded = _read_documents(spark, tables_dir).select(
        "doc_id", tokens.alias("tokens")
    )
    return encoded.select(
        "doc_id",
        size("tokens.ends").cast("long").alias("n_tokens"),
        _sha256(col("tokens.packed_ids"), "ids"),
        _sha256(col("tokens.bytes"), "decoded"),
        zeroifnull(try_element_at("tokens.ends", lit(-1))).alias("last_offset"),
    )


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "documents")


def _format_ids(ids: str) -> Column:
    return when(
        array_size(ids) > 0, array_join(sort_array(ids).cast("array<string>"), " ")
    )


def _sha256(content: Column, name: str) -> Column:
    return sha2(content, 256).alias(f"{name}_sha256")
