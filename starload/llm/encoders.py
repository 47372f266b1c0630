"""Batch text encoders that wrap tokenizer libraries, without special tokens, truncation or padding."""

import os
import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from starload.llm.byte_table import to_bytes
from starload.llm.documents import WHITESPACE
from starload.llm.ragged import (
    BLOCK_BYTES,
    Ragged,
    balanced_slices,
    run_bounds,
    prefix_sums,
)
from starload.llm.words import is_alphanumeric, is_whitespace

# The tokenizer libraries use over 100x their input size in memory, so keep batches small.
LIBRARY_BATCH_BYTES = 2**14
LIBRARY_TEXT_BYTES = 2**11
REMEMBERED_BYTES = 16 * 2**20

CLOSING_PUNCTUATION = ",.;:!?"
# Split points for long runs without spaces: between a letter or digit (ASCII, kana or a common
# ideograph) and a symbol, as in Chinese and Japanese prose, minified code and base64; and between
# the letters and the digits of a hexadecimal number.
WORD_END = re.compile(
    r'(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥])(?=["%&()+/={}、。，！？])|(?<=[0-9][A-Fa-f])(?=[0-9])'
)
# Non-ASCII whitespace characters, each as the integer value of its two or three UTF-8 bytes.
MULTIBYTE_SPACES = [
    int.from_bytes(chr(code).encode())
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
# SentencePiece's space marker, and a sample text for probing how a tokenizer handles spaces.
PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
PROBE_TEXT = "A text of 12 34 words, in New York. 5; a: b! C? d"


class Encoder:
    """Passes whole texts to a tokenizer library in batches of roughly equal byte size."""

    def __init__(self, encode_batch: Callable[[list[str]], list[list[int]]]) -> None:
        self._encode_batch = encode_batch

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        batches = (
            texts[rows] for rows in balanced_slices(texts.lengths, LIBRARY_BATCH_BYTES)
        )
        ids = (self._encode_batch(batch.to_texts().to_pylist()) for batch in batches)
        return _empty_ragged(np.int32).followed_by(
            *(Ragged.of_rows(rows, np.int32) for rows in ids)
        )

    def count(self, texts: Ragged) -> np.ndarray:
        """Return the number of tokens in each text."""
        return self.encode(texts).lengths


class WordEncoder(Encoder):
    """Encoder for tokenizers that treat a word the same at the start of a text and after a space.

    Long texts are split at single spaces between ASCII words, and those spaces are dropped.
    """

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        data = texts.values
        in_word = is_alphanumeric(texts.values)
        is_split = np.zeros(len(data) + 1, bool)
        ends_word = in_word | _is_closing_punctuation(data)
        is_split[1:-2] = ends_word[:-2] & (data[1:-1] == ord(" ")) & in_word[2:]
        is_split[texts.bounds] = is_split[texts.bounds - 1] = False
        splits = np.flatnonzero(is_split)
        splits = splits[run_bounds(splits // LIBRARY_TEXT_BYTES)[:-1]]

        bounds = np.sort(np.concatenate([texts.bounds, splits]))
        ids = super().encode(
            Ragged(np.delete(data, splits), bounds - np.searchsorted(splits, bounds))
        )
        piece_offsets = np.arange(len(texts) + 1) + np.searchsorted(
            splits, texts.bounds
        )
        return Ragged(ids.values, ids.bounds[piece_offsets])


class ByteLevelEncoder(Encoder):
    """Splits texts at guaranteed token boundaries and caches the ids of each distinct piece.

    The ids match those from encoding whole texts, but text length no longer matters. Most pieces
    are repeated words that hit the cache, so only a small fraction of the bytes is tokenized.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(_make_batch_encoder(tokenizer))
        self.token_bytes = _build_token_bytes(tokenizer)
        self._forget()

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        pieces, piece_offsets = _split_texts(texts)
        parts = (self._known_ids.take(slots) for slots in self._slots(pieces))
        ids = _empty_ragged(np.int32).followed_by(*parts)
        return Ragged(ids.values, ids.bounds[piece_offsets])

    def count(self, texts: Ragged) -> np.ndarray:
        """Return the number of tokens in each text without materializing the ids."""
        pieces, piece_offsets = _split_texts(texts)
        parts = (self._known_ids.lengths[slots] for slots in self._slots(pieces))
        return Ragged(
            np.concatenate([np.zeros(0, np.int64), *parts]), piece_offsets
        ).sums()

    def _forget(self) -> None:
        self._known, self._known_ids = _empty_ragged(np.uint8), _empty_ragged(np.int32)

    def _slots(self, pieces: Ragged) -> Iterator[np.ndarray]:
        """Yield the cache slots for each block of pieces, encoding and caching any misses."""
        for rows in balanced_slices(pieces.lengths, 2 * BLOCK_BYTES):
            if len(self._known.values) > REMEMBERED_BYTES:
                self._forget()
            block = pieces[rows].to_binary().dictionary_encode()
            dict_indices = pc.index_in(self._known.to_binary(), block.dictionary)
            slots = np.full(len(block.dictionary), -1)
            slots[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
                dict_indices.is_valid()
            )

            misses = np.flatnonzero(slots < 0)
            slots[misses] = len(self._known) + np.arange(len(misses))
            new_pieces = Ragged.of_texts(block.dictionary.take(misses))
            self._known, self._known_ids = (
                self._known.followed_by(new_pieces),
                self._known_ids.followed_by(self._encode_pieces(new_pieces)),
            )
            yield slots[block.indices.to_numpy()]

    def _encode_pieces(self, pieces: Ragged) -> Ragged:
        """Encode pieces, concatenating those that meet at a safe split to reduce tokenizer calls."""
        is_break = ~find_safe_splits(pieces.values)[pieces.bounds]
        is_break[run_bounds(pieces.bounds[:-1] // LIBRARY_TEXT_BYTES)] = True
        ids = super().encode(Ragged(pieces.values, pieces.bounds[is_break])).values
        token_starts = prefix_sums(self.token_bytes.lengths[ids])
        return Ragged(ids, np.searchsorted(token_starts, pieces.bounds))


def json_encoder(definition: bytes) -> Encoder:
    """Build an encoder from a Hugging Face ``tokenizers`` JSON definition."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level(tokenizer):
        return ByteLevelEncoder(tokenizer)
    encoder_cls = WordEncoder if _splits_at_spaces(tokenizer) else Encoder
    return encoder_cls(_make_batch_encoder(tokenizer))


def sentencepiece_encoder(definition: bytes) -> Encoder:
    """Build an encoder from a serialized SentencePiece model."""
    processor = SentencePieceProcessor(model_proto=definition, num_threads=1)
    encoder_cls = WordEncoder if _merges_within_words(processor) else Encoder
    return encoder_cls(processor.encode)


def find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level regex splits in any context.

    Splits fall before a run of whitespace and before punctuation that ends a word. The mask has
    one entry per byte, plus one for the end of the input.
    """
    is_space = is_whitespace(data)
    is_punct = _is_closing_punctuation(data)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punct[1:] & is_alphanumeric(data[:-1])
    )

    ambiguous = np.flatnonzero(is_split[1:] & (data >= 0x80)) + 1
    prev = data.take(ambiguous[:, None] - [3, 2, 1], mode="clip") @ [2**16, 2**8, 1]
    is_split[ambiguous] = ~(
        np.isin(prev, MULTIBYTE_SPACES) | np.isin(prev % 2**16, MULTIBYTE_SPACES)
    )
    return is_split


def _is_closing_punctuation(data: np.ndarray) -> np.ndarray:
    return reduce(
        np.logical_or, (data == byte for byte in CLOSING_PUNCTUATION.encode())
    )


def _split_texts(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split texts at safe boundaries, returning the pieces and each text's offsets into them."""
    is_split = find_safe_splits(texts.values)
    is_split[texts.bounds] = True
    pieces = _split_long_pieces(Ragged(texts.values, np.flatnonzero(is_split)))
    return pieces, np.searchsorted(pieces.bounds, texts.bounds)


def _split_long_pieces(pieces: Ragged) -> Ragged:
    splits = []
    for row in np.flatnonzero(pieces.lengths > LIBRARY_TEXT_BYTES):
        start, end = pieces.bounds[row : row + 2]
        parts = WORD_END.split(pieces.values[start:end].tobytes().decode())
        splits.append(start + np.cumsum([len(part.encode()) for part in parts]))
    if not splits:
        return pieces
    return Ragged(pieces.values, np.union1d(pieces.bounds, np.concatenate(splits)))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce every input byte and never span a split point."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(character) is not None
            for character in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
        and all(
            set(token.content).isdisjoint(WHITESPACE + CLOSING_PUNCTUATION)
            for token in added
        )
        and not any(map(_may_contain_word_end, added))
    )


def _may_contain_word_end(token: AddedToken) -> bool:
    """Return whether ``WORD_END`` could split inside the token, allowing for a preceding digit."""
    return WORD_END.search(f"0{token.content}", pos=2) is not None


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether each word is tokenized independently, regardless of its position."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    return (
        tokenizer.pre_tokenizer is not None
        and _is_word_by_word(pre_tokenize)
        and _is_word_by_word(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        )
        and not any(
            map(_may_overlap_separator, tokenizer.get_added_tokens_decoder().values())
        )
    )


def _may_overlap_separator(token: AddedToken) -> bool:
    first = token.content[:1]
    last = token.content[-1:]
    return (
        " " in token.content
        or first.isalnum()
        or last.isalnum()
        or last in CLOSING_PUNCTUATION
    )


def _merges_within_words(processor: SentencePieceProcessor) -> bool:
    """Return whether the model is BPE (its scores are ranks) and no piece spans a space.

    A unigram model accumulates rounded scores, so its segmentation depends on all preceding text.
    """
    ids = list(range(processor.get_piece_size()))
    return (
        all(score.is_integer() for score in processor.get_score(ids))
        and not any(
            PIECE_SPACE in piece.lstrip(PIECE_SPACE)
            for piece in processor.id_to_piece(ids)
        )
        and _is_word_by_word(processor.encode)
    )


def _is_word_by_word(tokenize: Callable[[str], list]) -> bool:
    return tokenize(PROBE_TEXT) == [
        token for word in PROBE_TEXT.split() for token in tokenize(word)
    ]


def _build_token_bytes(tokenizer: Tokenizer) -> Ragged:
    """Map each token id to its bytes. Unused ids, and one past the last id, map to U+FFFD."""
    added = tokenizer.get_added_tokens_decoder()
    by_id = {
        token_id: token.encode() if token_id in added else to_bytes(token)
        for token, token_id in tokenizer.get_vocab().items()
    }
    fallback = "\N{REPLACEMENT CHARACTER}".encode()
    return Ragged.of_rows(
        [by_id.get(token_id, fallback) for token_id in range(max(by_id) + 2)], np.uint8
    )


def _make_batch_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[list[int]]]:
    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return encode_batch


def _empty_ragged(dtype: type) -> Ragged:
    return Ragged.of_rows([], dtype)
