"""Tests for the helpers shared by all corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.documents import deduplicate_by_id
from starload.llm.ragged import Ragged, text_blocks
from starload.llm.words import find_hashes, ngram_hashes, split_words
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents, words_of
from tests.support import values

TEXTS = st.lists(st.none() | st.text("ab\0é😀 \n\v", max_size=70), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6))
def test_ngram_hashes_match_iff_words_match(texts, size):
    words = split_words(Ragged.of_texts(pa.array(["cut off", *texts], pa.string())[1:]))
    expected_words = [words_of(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected_words))

    ngrams = [
        tuple(row[i : i + size])
        for row in expected_words
        for i in range(len(row) - size + 1)
    ]
    hashes = ngram_hashes(words.hashes(), size)[words.gram_starts(size).values].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_long_word_hashes_depend_on_every_byte():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(60)
        for suffix_len in range(60)
    ]
    hashes = split_words(Ragged.of_texts(pa.array(words * 2))).hashes().reshape(2, -1)
    assert (hashes[0] == hashes[1]).all() and len(set(hashes[0])) == len(words)


def test_text_blocks_batch_by_byte_size_without_splitting_texts():
    texts = EDGE_CASE_TEXTS * 3
    blocks = [block for _, block in text_blocks(pa.array(texts), limit=100)]
    actual = [text for block in blocks for text in block.to_texts().to_pylist()]
    assert actual == [text or "" for text in texts]
    assert all(block.lengths[:-1].sum() < 100 for block in blocks)


def test_find_hashes_handles_populated_and_empty_lookups():
    hashes = np.array([5, 2**63 + 5, 7, 2**64 - 1], np.uint64)
    assert [indices.tolist() for indices in find_hashes(hashes, hashes[[0, 2]])] == [
        [0, 2],
        [0, 1],
    ]
    assert [indices.tolist() for indices in find_hashes(hashes, hashes[:0])] == [[], []]


def test_deduplicate_by_id_keeps_max_text(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c"), (3, "d")]
    deduplicated_df = deduplicate_by_id(documents(spark, rows))
    assert values(deduplicated_df, "doc_id", "text") == [(1, "b"), (2, None), (3, "d")]
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
