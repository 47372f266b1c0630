"""Exact substring deduplication across a corpus, using seed-and-extend.

Seeds are selected by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003): each window of the
threshold length is anchored at its short n-gram with the minimum hash. Equal windows have equal
anchors, so a join on the anchors finds every duplicate while shuffling only one row per dozen or
more words.

All occurrences of an anchor are extended together rather than pairwise, since a licence or footer
may occur a billion times. Each occurrence is first extended in both directions over all the windows
it anchors, which gives its context. An anchor with a single distinct context needs no further work.
Where contexts differ, at the edges of a duplicate, every alignment of the window around the anchor
is compared. Matching windows are merged into maximal repeats.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, isnull, min_by, struct

from starload.llm.documents import deduplicate_by_id
from starload.llm.ragged import (
    Batches,
    Ragged,
    span_mask,
    ranges,
    row_blocks,
    run_bounds,
    struct_array,
)
from starload.llm.words import Words, combine_hashes, ngram_hashes, split_words
from starload.operators.lookup import lookup_join
from starload.operators.scratch import freeing_shuffles, materialize

# A seed represents the windows starting at word offsets ``first`` through ``last`` of its document.
SEED_SCHEMA = "anchor long, context long, doc_id long, first int, last int"
EXTENSION_SCHEMA = "anchor long, extension long, doc_id long, first int, copies long"
RESULT_SCHEMA = "doc_id long, n_words long, repeats array<struct<start: long, end: long>>, text string"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 8
) -> DataFrame:
    """Remove every substring of at least ``min_words`` words that also starts at another position.

    All occurrences are removed, both within and across documents. Words are compared without
    normalization. Returns doc_id, n_words, the maximal ``repeats`` as half-open ranges of word
    offsets, and the ``text`` with the repeats and their trailing whitespace removed. Null text is
    treated as empty. Null and duplicate ids are handled by ``deduplicate_by_id``.

    ``anchor_words`` affects performance but not the result.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("a passage and an anchor need at least one word")
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    generate_seeds = partial(
        _generate_seeds, size=min_words, anchor_size=min(anchor_words, min_words)
    )
    with freeing_shuffles(docs.sparkSession):
        contexts = _deduplicate_contexts(docs.mapInArrow(generate_seeds, SEED_SCHEMA))

    unique_seeds = contexts.filter(isnull("is_disputed") & (col("copies") == 1))
    ambiguous_seeds = _group_by_document(
        contexts.filter("is_disputed"), "anchor", "copies"
    )
    location_aggs = [F.min(name).alias(name) for name in ("doc_id", "first")]
    unique_extensions = (
        docs.join(ambiguous_seeds, "doc_id")
        .mapInArrow(partial(_extend_seeds, size=min_words), EXTENSION_SCHEMA)
        .groupBy("anchor", "extension")
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .filter(col("copies") == 1)
        .select("doc_id", "first", col("first").alias("last"))
    )

    # Each unique window belongs to one document, so joining these avoids skew from hot substrings.
    unique_windows = _group_by_document(
        unique_seeds.select(*unique_extensions.columns).union(unique_extensions)
    )
    return docs.join(unique_windows, "doc_id", "left").mapInArrow(
        partial(_remove_repeats_in_batches, size=min_words), RESULT_SCHEMA
    )


def _deduplicate_contexts(seeds: DataFrame) -> DataFrame:
    """Keep one seed per context, count its ``copies``, and flag anchors with multiple contexts."""
    first = min_by("first", "doc_id")
    contexts = materialize(
        seeds.groupBy("anchor", "context")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            first.alias("first"),
            (first + F.min(col("last") - col("first"))).alias("last"),
        )
        .drop("context")
    )
    anchors = contexts.groupBy("anchor").agg((count("*") > 1).alias("is_disputed"))
    return materialize(
        lookup_join(contexts, materialize(anchors.filter("is_disputed")), ["anchor"])
    )


def _group_by_document(seeds: DataFrame, *extra_cols: str) -> DataFrame:
    # A document's seeds now span many partitions, so partial aggregation won't shrink the shuffle.
    seed_list = collect_list(struct("first", "last", *extra_cols)).alias("seeds")
    return seeds.repartition("doc_id").groupBy("doc_id").agg(seed_list)


def _generate_seeds(batches: Batches, size: int, anchor_size: int) -> Batches:
    for rows, texts in row_blocks(batches):
        words = split_words(texts)
        anchors = ngram_hashes(words.hashes(), anchor_size)
        window_hashes = ngram_hashes(anchors, size, anchor_size)
        window_starts = words.gram_starts(size).values
        anchor_positions = _sliding_argmin(anchors, size - anchor_size + 1)[
            window_starts
        ]

        bounds = run_bounds(anchor_positions)
        first = window_starts[bounds[:-1]]
        last = window_starts[bounds[1:] - 1]
        # The first and last windows both contain the anchor, so they cover all windows in between.
        context = combine_hashes(
            combine_hashes(window_hashes[first], window_hashes[last]),
            (last - first).view(np.uint64),
        )
        doc_indices = np.searchsorted(words.bounds, first, "right") - 1
        yield pa.record_batch(
            {
                "anchor": anchors[anchor_positions[bounds[:-1]]].view(np.int64),
                "context": context.view(np.int64),
                "doc_id": rows["doc_id"].take(doc_indices),
                "first": (first - words.bounds[doc_indices]).astype(np.int32),
                "last": (last - words.bounds[doc_indices]).astype(np.int32),
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, leftmost on ties."""
    min_keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        min_keys = np.minimum(min_keys, np.roll(min_keys, -step))
        current_width += step
    return (min_keys & (2**32 - 1)).view(np.int64)


def _extend_seeds(batches: Batches, size: int) -> Batches:
    """Yield a hash of the words in every threshold-length extension of each ambiguous seed."""
    for rows, texts in row_blocks(batches):
        words = split_words(texts)
        seeds, doc_indices, windows = _get_seed_windows(rows["seeds"], words)
        seed_indices = windows.row_numbers()
        yield pa.record_batch(
            {
                "anchor": seeds.field("anchor").take(seed_indices),
                "extension": ngram_hashes(words.hashes(), size)[windows.values].view(
                    np.int64
                ),
                "doc_id": rows["doc_id"].take(doc_indices[seed_indices]),
                "first": (
                    windows.values - words.bounds[doc_indices[seed_indices]]
                ).astype(np.int32),
                "copies": seeds.field("copies").take(seed_indices),
            }
        )


def _get_seed_windows(
    seed_lists: pa.Array, words: Words
) -> tuple[pa.StructArray, np.ndarray, Ragged]:
    """Return a block's flattened seeds, their document indices and their windows' word offsets."""
    seeds = seed_lists.flatten()
    doc_indices = np.repeat(
        np.arange(len(seed_lists)), seed_lists.value_lengths().fill_null(0)
    )
    first, last = (seeds.field(name).to_numpy() for name in ("first", "last"))
    return (
        seeds,
        doc_indices,
        ranges(words.bounds[doc_indices] + first, last - first + 1),
    )


def _remove_repeats_in_batches(batches: Batches, size: int) -> Batches:
    """Merge all non-unique windows into maximal repeats and remove them from the text."""
    for rows, texts in row_blocks(batches):
        words = split_words(texts)
        _, _, unique_windows = _get_seed_windows(rows["seeds"], words)
        is_duplicate = np.zeros(len(words.starts), bool)
        is_duplicate[words.gram_starts(size).values] = True
        is_duplicate[unique_windows.values] = False
        duplicate_starts = np.flatnonzero(is_duplicate)

        # Reuse split_words to find runs of removed words, just as it finds runs of word bytes.
        is_removed = span_mask(
            len(is_duplicate), duplicate_starts, duplicate_starts + size
        )
        repeats = split_words(Ragged(is_removed, words.bounds), is_removed)
        doc_offsets = np.repeat(words.bounds[:-1], repeats.counts)
        spans = struct_array(
            start=repeats.starts - doc_offsets, end=repeats.ends - doc_offsets
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_words": words.counts,
                "repeats": pa.ListArray.from_arrays(
                    repeats.bounds.astype(np.int32), spans
                ),
                "text": _remove_spans(texts, words, repeats).to_texts(),
            }
        )


def _remove_spans(texts: Ragged, words: Words, repeats: Words) -> Ragged:
    """Remove each repeat from its text, up to the next word or the end of the text."""
    starts = words.starts[repeats.starts]
    word_offsets = np.append(words.starts, len(texts.values))
    ends = np.minimum(
        word_offsets[repeats.ends], np.repeat(texts.bounds[1:], repeats.counts)
    )
    run_lengths = np.diff(
        np.stack([starts, ends], 1).ravel(), prepend=0, append=len(texts.values)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    removed_bytes = Ragged(ends - starts, repeats.bounds).sums()
    return Ragged.of_lengths(texts.values[keep_mask], texts.lengths - removed_bytes)
