"""Test token store round trips, random access and orphan files from failed tasks."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from starload.llm.dac import Segment, encode_segment
from starload.llm.ragged import Ragged
from starload.llm.token_store import read_tokens, tokens_at, write_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_random_ids,
    generate_words,
)
from tests.support import make_df, values

END_ID = 2


def make_segment(ids: np.ndarray) -> bytes:
    return encode_segment(np.array([7]), Ragged.of_lengths(ids, [len(ids)]))


@settings(deadline=None, max_examples=40)
@given(
    st.sampled_from([0, 1, 63, 64, 512, 513, 200_000]),
    st.sampled_from([1, 256, 257, 90_000]),
)
def test_segment_supports_random_access_with_any_level_count(length, vocab_size):
    rng = np.random.default_rng(length)
    ids = rng.integers(vocab_size, size=length, dtype=np.int32)
    segment = Segment(make_segment(ids))
    positions = rng.permutation(length)
    assert np.array_equal(segment.documents().values, ids)
    assert np.array_equal(segment.tokens_at(positions), ids[positions])


def test_frequent_tokens_compress_to_about_one_byte():
    ids = 50_000 - np.minimum(np.random.default_rng(0).zipf(1.5, 500_000), 50_000)
    assert len(make_segment(ids)) < 1.3 * len(ids)
    with pytest.raises(ValueError, match="not a segment"):
        Segment(bytes(100))


def test_store_round_trips_in_order_and_supports_random_access(
    spark, vocabulary, library, tmp_path, many_partitions
):
    rng = random.Random(0)
    path = str(tmp_path / "token store 100%")
    texts = [" ".join(generate_words(rng, rng.randrange(300))) for _ in range(100)]
    texts = assign_random_ids([*texts, *EDGE_CASE_TEXTS])
    rows = [*texts.items(), *texts.items(), (None, "no id")]
    write_tokens(documents(spark, rows), path, vocabulary, END_ID, segment_bytes=4_000)

    doc_ids = sorted(texts)
    ids = [library.encode(texts[doc_id] or "").ids + [END_ID] for doc_id in doc_ids]
    starts = accumulate(map(len, ids), initial=0)
    assert values(read_tokens(spark, path)) == list(
        zip(doc_ids, starts, map(len, ids), ids)
    )

    stream = [
        (token, doc_id) for doc_id, tokens in zip(doc_ids, ids) for token in tokens
    ]
    positions = sorted([0, 0, len(stream) - 1, *rng.sample(range(len(stream)), 500)])
    positions_df = make_df(
        spark, zip([*positions, None, -1, len(stream)]), "position long"
    )
    assert values(tokens_at(positions_df, path)) == [
        (pos, *stream[pos]) for pos in positions
    ]
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), path, vocabulary, END_ID)


def test_manifest_excludes_orphan_file_from_failed_task(spark, vocabulary, tmp_path):
    class FlakyVocabulary:
        segments = 0

        def encoder(self):
            self.segments += 1
            if self.segments == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost for the test")
            return vocabulary.encoder()

    docs_df = documents(spark, enumerate(["the cat"] * 40))
    write_tokens(docs_df, str(tmp_path), FlakyVocabulary(), END_ID, segment_bytes=1)
    listed_files = set(values(spark.read.parquet(str(tmp_path / "segments")), "file"))
    assert listed_files < {file.name for file in tmp_path.glob("*.dac")}
    assert values(read_tokens(spark, str(tmp_path)), "start") == list(range(0, 120, 3))
