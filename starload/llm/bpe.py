"""Byte-level BPE as column functions: from text to ids with offsets, and back.

A token is a run of bytes, which may begin or end in the middle of a character. Decoding therefore
joins the bytes of all tokens first, and only then reads them as UTF-8.
"""

import codecs
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starload.llm.encoders import ByteLevelEncoder
from starload.llm.ragged import (
    Ragged,
    balanced_slices,
    column_blocks,
    prefix_sums,
    struct_array,
)
from starload.llm.vocabulary import Vocabulary

TOKENS_PER_BLOCK = 2**17

# What can be asked for about a sequence of tokens, and its type.
FIELD_TYPES = {
    "ids": "array<int>",
    "packed_ids": "binary",
    "starts": "array<int>",
    "ends": "array<int>",
    "bytes": "binary",
    "text": "string",
    "token_texts": "array<string>",
}


def encode(
    text: Column | str,
    vocabulary: Vocabulary,
    fields: Sequence[str] = ("ids", "starts", "ends"),
) -> Column:
    """A struct with these ``fields`` about the tokens of each whole text. Null is the empty text.

    - ``ids``, or ``packed_ids`` as little-endian unsigned 32-bit integers.
    - ``starts`` and ``ends``: each token's half-open range of characters. Tokens that share a
      character both cover it.
    - ``bytes`` and ``text``, decoded from the ids.
    - ``token_texts``: what each token adds to the text. A split character comes with its last byte.
    """

    @arrow_udf(_struct_type(fields))
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column_blocks(batches):
            yield from _build_token_structs(
                vocabulary.encoder().encode(texts), vocabulary, fields
            )

    return encode_texts(text)


def decode(
    ids: Column | str, vocabulary: Vocabulary, fields: Sequence[str] = ("text",)
) -> Column:
    """A struct with these ``fields`` (see ``encode``) about each array of ids. Null is no ids.

    A null or unknown id decodes to U+FFFD. So does, in ``text`` but not in ``bytes``, a character
    of which the ids hold only a part, as happens at the ends of a slice of tokens.
    """

    @arrow_udf(_struct_type(fields))
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.flatten().fill_null(-1).to_numpy()
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            yield from _build_token_structs(
                Ragged.of_lengths(values, lengths), vocabulary, fields
            )

    return decode_ids(ids)


class _TokenBlock:
    """A block of token sequences. Each public method gives the field of its name."""

    def __init__(self, ids: Ragged, token_bytes: Ragged) -> None:
        self._ids = Ragged(ids.values.astype("<i4"), ids.bounds)
        unknown = len(token_bytes) - 1
        is_known = (ids.values >= 0) & (ids.values < unknown)
        self._spelt = token_bytes.take(
            np.where(is_known, ids.values, np.int64(unknown))
        )
        self._decoded = Ragged(self._spelt.values, self._spelt.bounds[ids.bounds])

    def ids(self) -> pa.Array:
        return self._ids.to_lists()

    def packed_ids(self) -> pa.Array:
        return self._ids.to_binary()

    def starts(self) -> pa.Array:
        return self._characters_begun(self._spelt.bounds[:-1] + 1, less=1)

    def ends(self) -> pa.Array:
        return self._characters_begun(self._spelt.bounds[1:], less=0)

    def bytes(self) -> pa.Array:
        return self._decoded.to_binary()

    def text(self) -> pa.Array:
        return pa.array(
            [row.tobytes().decode(errors="replace") for row in self._decoded]
        )

    def token_texts(self) -> pa.Array:
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        lasts = set((self._ids.bounds - 1).tolist())
        tokens = enumerate(self._spelt.to_binary().to_pylist())
        texts = [decoder.decode(data, final=number in lasts) for number, data in tokens]
        bounds = self._ids.bounds.astype(np.int32)
        return pa.ListArray.from_arrays(bounds, pa.array(texts, pa.string()))

    def _characters_begun(self, places: np.ndarray, less: int) -> pa.Array:
        """For one place in the bytes per token, how many characters of its text begin before it."""
        begun = prefix_sums(self._decoded.values & 0xC0 != 0x80)
        in_earlier_texts = np.repeat(
            begun[self._decoded.bounds[:-1]], self._ids.lengths
        )
        counts = np.maximum(
            begun.take(places, mode="clip") - in_earlier_texts - less, 0
        )
        return Ragged(counts.astype(np.int32), self._ids.bounds).to_lists()


def _build_token_structs(
    ids: Ragged, vocabulary: Vocabulary, fields: Sequence[str]
) -> Iterator[pa.Array]:
    encoder = vocabulary.encoder()
    if not isinstance(encoder, ByteLevelEncoder):
        raise ValueError("the vocabulary is not a byte-level BPE")
    for rows in balanced_slices(ids.lengths, TOKENS_PER_BLOCK):
        tokens = _TokenBlock(ids[rows], encoder.token_bytes)
        yield struct_array(**{name: getattr(tokens, name)() for name in fields})


def _struct_type(fields: Sequence[str]) -> str:
    if not fields or not set(fields) <= FIELD_TYPES.keys():
        raise ValueError(f"fields must be among {', '.join(FIELD_TYPES)}")
    return ", ".join(f"{name} {FIELD_TYPES[name]}" for name in fields)
