"""Test token counts and byte-level BPE against the tokenizer libraries run on unsplit texts."""

import random
import struct
from collections.abc import Callable
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from starload.llm import bpe, encoders
from starload.llm.byte_table import to_bytes, to_characters
from starload.llm.ragged import Ragged
from starload.llm.token_counts import token_count
from starload.llm.vocabulary import (
    BYTE_BPE,
    BYTE_BPE_RANKS,
    Vocabulary,
    tokenizer_from_ranks,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import make_df, values

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    ". ".join(generate_words(random.Random(0), 20_000)),
]
# Characters and sequences that affect token boundaries.
FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0\u1680\u2003\u2028\u3000,.!?'|aZ7éà漢😀",
    *'"%&()+/={}、。，！？ぁゖァヺ一龥',
    *("7f", "0A1"),
    *(
        "'s",
        "'ll",
        "the",
        "\n\n",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "a b",
        "7 ",
        ". ",
        " x",
    ),
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5
)


def encode_texts(vocabulary: Vocabulary, texts: list) -> list[list[int]]:
    block = Ragged.of_texts(pa.array(texts, pa.string()))
    return [ids.tolist() for ids in vocabulary.encoder().encode(block)]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "piece_bpe_32k.model"])
def of_words(
    request, spark, tokenizer_dir
) -> tuple[Vocabulary, Callable[[str], list[int]]]:
    """Return a non-byte-level vocabulary and its library's encoder for unsplit text."""
    path = str(tokenizer_dir / request.param)
    if path.endswith(".model"):
        return Vocabulary(spark, path), SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return (
        Vocabulary(spark, path),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@settings(deadline=None, max_examples=800)
@given(TRICKY_TEXTS, st.sampled_from([1, encoders.LIBRARY_TEXT_BYTES]))
def test_chunking_preserves_token_ids(
    vocabulary, library, ranks, by_ranks, texts, chunk_bytes
):
    with patch.object(encoders, "LIBRARY_TEXT_BYTES", chunk_bytes):
        assert encode_texts(vocabulary, texts) == [
            library.encode(text).ids for text in texts
        ]
        assert encode_texts(ranks, texts) == [
            by_ranks.encode_ordinary(text) for text in texts
        ]


@settings(deadline=None, max_examples=300)
@given(texts=TRICKY_TEXTS)
def test_chunking_at_word_boundaries_preserves_token_ids(of_words, texts):
    vocabulary, reference_encode = of_words
    with patch.object(encoders, "LIBRARY_TEXT_BYTES", 1):
        assert encode_texts(vocabulary, texts) == list(map(reference_encode, texts))


def get_max_tokenizer_input_bytes(
    vocabulary: Vocabulary, text: str, expected: list[int]
) -> int:
    encoder = vocabulary.encoder()
    with patch.object(
        encoder, "_encode_batch", wraps=encoder._encode_batch
    ) as encode_spy:
        assert encode_texts(vocabulary, [text]) == [expected]
    return max(
        len(chunk.encode())
        for call in encode_spy.call_args_list
        for chunk in call.args[0]
    )


@pytest.mark.parametrize("clause", ["第{}条の漢字、", "f{0}(x{0})", "QUJD{}+/", "{:x}"])
def test_long_text_without_spaces_is_chunked(ranks, by_ranks, clause):
    text = "".join(map(clause.format, range(5_000)))
    max_input_bytes = get_max_tokenizer_input_bytes(
        ranks, text, by_ranks.encode_ordinary(text)
    )
    assert max_input_bytes < 2 * encoders.LIBRARY_TEXT_BYTES


def test_long_text_is_chunked_for_non_byte_level_tokenizers(of_words):
    vocabulary, reference_encode = of_words
    max_input_bytes = get_max_tokenizer_input_bytes(
        vocabulary, TEXTS[-1], reference_encode(TEXTS[-1])
    )
    assert max_input_bytes < 2 * encoders.LIBRARY_TEXT_BYTES


def test_encodes_text_larger_than_block_and_cache(ranks, by_ranks, monkeypatch):
    monkeypatch.setattr(encoders, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(encoders, "REMEMBERED_BYTES", 9_000)
    assert encode_texts(ranks, TEXTS) == [
        by_ranks.encode_ordinary(text or "") for text in TEXTS
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_match_library(spark, tokenizer_dir, name):
    path = str(tokenizer_dir / name)
    texts = [text or "" for text in TEXTS]
    if name.endswith(".model"):
        expected = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        expected = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    count_col = token_count("text", Vocabulary(spark, name), block_bytes=100)
    actual = values(documents(spark, enumerate(TEXTS)).select("doc_id", count_col))
    assert actual == list(enumerate(map(len, expected)))


def test_byte_table_matches_library_and_round_trips():
    alphabet = to_characters(bytes(range(256)))
    assert set(alphabet) == set(pre_tokenizers.ByteLevel.alphabet())
    assert to_bytes(alphabet) == bytes(range(256))


def test_ids_offsets_and_decoded_texts_match_libraries(
    spark, ranks, by_ranks, tokenizer_dir
):
    tokenizer = tokenizer_from_ranks((tokenizer_dir / BYTE_BPE_RANKS).read_bytes())
    tokens_col = bpe.encode("text", ranks, list(bpe.FIELD_TYPES)).alias("tokens")
    actual = values(documents(spark, enumerate(TEXTS)).select("doc_id", tokens_col))
    for (_, row), text in zip(actual, (text or "" for text in TEXTS), strict=True):
        assert row.ids == by_ranks.encode_ordinary(text)
        assert row.packed_ids == struct.pack(f"<{len(row.ids)}I", *row.ids)
        assert list(zip(row.starts, row.ends)) == tokenizer.encode(text).offsets
        assert (row.bytes, row.text, "".join(row.token_texts)) == (
            text.encode(),
            text,
            text,
        )


def test_multilingual_vocabulary_round_trips(spark):
    tokens_col = bpe.encode(
        "text", Vocabulary(spark, "byte_bpe_multi_50k.tiktoken"), ["text"]
    )
    actual = values(
        documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
            "doc_id", tokens_col["text"]
        )
    )
    assert actual == list(enumerate(text or "" for text in EDGE_CASE_TEXTS))


def test_decode_handles_split_characters_and_unknown_ids(spark, ranks, by_ranks):
    first, second = by_ranks.encode_ordinary("😀")
    sequences = [[first, second], [first], [second], [-1, None, 2**40], [], None]
    decoded_col = bpe.decode("ids", ranks, ["text", "token_texts", "bytes"])
    ids_df = make_df(spark, enumerate(sequences), "number int, ids array<long>")
    actual = [row for _, row in values(ids_df.select("number", decoded_col))]

    replacement = "\N{REPLACEMENT CHARACTER}"
    assert [row.text for row in actual] == [
        "😀",
        replacement,
        replacement,
        3 * replacement,
        "",
        "",
    ]
    assert [row.token_texts for row in actual[:3]] == [
        ["", "😀"],
        [replacement],
        [replacement],
    ]
    assert actual[1].bytes + actual[2].bytes == "😀".encode()
