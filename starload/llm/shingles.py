"""Build shingle sets for documents that are near-duplicate candidates.

Most shingles in a corpus occur in only one document, and most documents consist mainly of these
unshared shingles. Counting them first prunes those documents before any set is stored. The count
covers every shingle of every text, but shuffles only four bytes of each hash, packed many per row.
"""

from collections.abc import Callable
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id

from starload.llm.ragged import Batches, Ragged, gather, row_blocks, run_bounds
from starload.llm.words import (
    combine_hashes,
    ngram_hashes,
    lowercase_ascii,
    split_words,
)
from starload.operators.scratch import materialize
from starload.operators.sizes import get_shuffle_partitions

# Bytes of input text whose shingles a task counts at a time.
TEXT_BYTES_PER_BUCKET = 12 * 2**20
# Partitioning a block into more buckets than this would leave too few shingles per packed row.
MAX_FAN_OUT = 4096
# With more buckets than this, each task processes several buckets sequentially.
MAX_TASKS = 2**17
PARITY_WORDS = 8
SHINGLE_PACKET_SCHEMA = "bucket int, shingles binary, holders binary"
COUNT_PACKET_SCHEMA = "bucket int, holders binary, counts binary"
SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, shingles array<long>, parities array<long>"
)


def build_candidate_sets(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return each document's doc_id and shingle set ``size``, plus the shingles of candidates.

    ``shingles`` holds the sorted hashes if at least ``min_percent`` of the set may occur in other
    documents, and is empty otherwise. ``parities`` is a bitmap with one bit per hash residue, set
    if an odd number of hashes have that residue. The Hamming distance between two bitmaps is a
    lower bound on the size of the sets' symmetric difference.
    """
    docs = docs.select("doc_id", "text")
    docs_with_counts = docs.join(
        materialize(_count_unshared_shingles(docs, shingle_words)), "doc_id", "left"
    )
    build_sets = partial(
        _build_candidate_batches, shingle_words=shingle_words, min_percent=min_percent
    )
    return docs_with_counts.mapInArrow(build_sets, SHINGLE_SET_SCHEMA)


def shingle_sets(texts: Ragged, shingle_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text.

    If a text has fewer than ``shingle_words`` words, any words it has form a single shingle.
    """
    words = split_words(lowercase_ascii(texts))
    hashes = words.hashes()
    word_counts = words.counts
    text_starts = words.bounds[:-1]
    ngrams = ngram_hashes(hashes, shingle_words)
    for count in range(1, shingle_words):
        short_starts = text_starts[word_counts == count]
        short_hashes = gather(
            hashes, short_starts, np.full(len(short_starts), count)
        ).values
        ngrams[short_starts] = ngram_hashes(short_hashes, count)[::count]
    shingles = gather(
        ngrams,
        text_starts,
        np.maximum(word_counts - shingle_words + 1, word_counts > 0),
    )
    return shingles.distinct_within_rows()


def _count_unshared_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles unique to each document. Hash collisions can only lower the count.

    Shingles are grouped by hash, then the unshared ones are grouped by document. With very many
    buckets, both aggregations run in two stages, like a salted aggregate: an intermediate stage
    combines the output of a subset of tasks for a range of buckets. This keeps packed rows large
    and caps hot shingles a second time.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_buckets = max(
        get_shuffle_partitions(docs.sparkSession), text_bytes // TEXT_BYTES_PER_BUCKET
    )
    num_salts = isqrt(min_buckets) if min_buckets > MAX_FAN_OUT else 1
    fan_out = -(-min_buckets // num_salts)
    buckets = fan_out * num_salts

    def apply_per_bucket(packets: DataFrame, func: Callable, schema: str) -> DataFrame:
        grouped = packets.repartitionById(min(buckets, MAX_TASKS), "bucket").groupBy(
            "bucket"
        )
        return grouped.applyInArrow(lambda group: pa.table(func(group)), schema)

    def pre_aggregate(packets: DataFrame, combiner: Callable, schema: str) -> DataFrame:
        if num_salts == 1:
            return packets
        salted_key = col("bucket") * num_salts + spark_partition_id() % num_salts
        return apply_per_bucket(
            packets.withColumn("bucket", salted_key), partial(combiner, buckets), schema
        )

    # Repartitioning needs the full hash to pick a bucket. Within a bucket, the low 32 bits suffice.
    hash_dtype = np.uint32 if num_salts == 1 else np.uint64
    partition = partial(_partition_shingles, shingle_words, fan_out, hash_dtype)
    shingles = pre_aggregate(
        docs.mapInArrow(partition, SHINGLE_PACKET_SCHEMA),
        _repartition_shingles,
        SHINGLE_PACKET_SCHEMA,
    )
    counts = apply_per_bucket(
        shingles, partial(_count_unshared_in_bucket, fan_out), COUNT_PACKET_SCHEMA
    )
    counts = pre_aggregate(counts, _repartition_counts, COUNT_PACKET_SCHEMA)
    return apply_per_bucket(counts, _sum_counts_by_doc, "doc_id long, private long")


def _partition_shingles(
    shingle_words: int, buckets: int, sent_as: type, batches: Batches
) -> Batches:
    for rows, texts in row_blocks(batches):
        sets = shingle_sets(texts, shingle_words)
        doc_ids = np.repeat(rows["doc_id"].to_numpy(), sets.lengths)
        yield _pack_shingles(sets.values, doc_ids, buckets, sent_as)


def _repartition_shingles(buckets: int, packets: pa.Table) -> pa.RecordBatch:
    shingles = _unpack_column(packets["shingles"], np.uint64)
    return _pack_shingles(
        shingles, _unpack_column(packets["holders"], np.int64), buckets, np.uint32
    )


def _count_unshared_in_bucket(buckets: int, packets: pa.Table) -> pa.RecordBatch:
    shingles = _unpack_column(packets["shingles"], np.uint32)
    order = np.argsort(shingles)
    bounds = run_bounds(shingles[order])
    doc_ids = _unpack_column(packets["holders"], np.int64)[
        order[bounds[:-1][np.diff(bounds) == 1]]
    ]
    return _pack_counts(*np.unique(doc_ids, return_counts=True), buckets)


def _repartition_counts(buckets: int, packets: pa.Table) -> pa.RecordBatch:
    totals = _sum_counts_by_doc(packets)
    return _pack_counts(totals["doc_id"], totals["private"], buckets)


def _sum_counts_by_doc(packets: pa.Table) -> dict[str, np.ndarray]:
    doc_ids, doc_indices = np.unique(
        _unpack_column(packets["holders"], np.int64), return_inverse=True
    )
    totals = np.bincount(doc_indices, _unpack_column(packets["counts"], np.int32))
    return {"doc_id": doc_ids, "private": totals.astype(np.int64)}


def _pack_shingles(
    shingles: np.ndarray, doc_ids: np.ndarray, buckets: int, sent_as: type
) -> pa.RecordBatch:
    """Pack shingles and their doc ids by bucket, keeping at most two occurrences of each shingle.

    Two are enough to show that a shingle is shared, and the cap limits skew from hot shingles.
    """
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    keep_mask = np.ones(len(order), bool)
    keep_mask[order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]] = False
    capped = shingles[keep_mask]
    return _pack_by_bucket(
        capped, buckets, shingles=capped.astype(sent_as), holders=doc_ids[keep_mask]
    )


def _pack_counts(
    doc_ids: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.RecordBatch:
    id_hashes = combine_hashes(doc_ids.view(np.uint64), np.uint64(0))
    return _pack_by_bucket(
        id_hashes, buckets, holders=doc_ids, counts=counts.astype(np.int32)
    )


def _pack_by_bucket(
    hashes: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Bucket values by the high 32 bits of their hash, packing one row of binaries per bucket."""
    bucket_ids = ((hashes >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    packed = {
        name: Ragged(values[order], bounds).to_binary()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32), **packed}
    )


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return Ragged.of_texts(column.combine_chunks()).values.view(dtype)


def _build_candidate_batches(
    batches: Batches, shingle_words: int, min_percent: int
) -> Batches:
    for rows, texts in row_blocks(batches):
        sets = shingle_sets(texts, shingle_words)
        sizes = sets.lengths
        shared_counts = sizes - rows["private"].fill_null(0).to_numpy()
        is_candidate = 100 * shared_counts >= min_percent * sizes
        candidates = gather(
            sets.values.view(np.int64), sets.bounds[:-1], sizes * is_candidate
        )

        num_bits = 64 * PARITY_WORDS
        bit_indices = candidates.row_numbers() * num_bits + candidates.values % num_bits
        parities = np.packbits(
            np.bincount(bit_indices, minlength=len(candidates) * num_bits) & 1
        ).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "size": sizes,
                "shingles": candidates.to_lists(),
                "parities": Ragged(
                    parities, PARITY_WORDS * np.arange(len(candidates) + 1)
                ).to_lists(),
            }
        )
