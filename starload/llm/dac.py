"""Store token ids as directly addressable codes (Brisaboa, Ladra and Navarro, IPM 2013).

Ids are replaced by their frequency rank, and each rank is split into one-byte chunks. Level 0
stores the least significant chunk of every token, level 1 the next chunk of the tokens that have
one, and so on. Each level has a continuation bitmap, and the number of set bits before a token is
its position in the next level. A rank directory of these counts makes the lookup constant time.

A segment is little-endian, and each of its parts is padded to a multiple of eight bytes:

    magic      8 bytes
    header     uint64: document count, symbol count, and the chunk count of each of the four levels
    doc_ids    int64 per document, ascending
    bounds     int64 per document: its start offset in tokens, followed by a final end offset
    symbols    uint32 per rank: the token id
    per level  uint8 chunks; the continuation bitmap, in groups of 512 bits;
               uint32 per group: the number of set bits before it
"""

from typing import NamedTuple

import numpy as np

from starload.llm.ragged import Ragged, prefix_sums

MAGIC = b"TOKDAC01"
LEVELS = 4
GROUP_WORDS = 8
GROUP_BITS = 64 * GROUP_WORDS


class Level(NamedTuple):
    """One DAC level: its chunks, continuation bitmap and rank directory."""

    chunks: np.ndarray
    continues: np.ndarray
    directory: np.ndarray

    def has_more(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the continuation bit is set at each position."""
        return (
            self.continues[positions // 64] >> (positions % 64).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        groups = positions // GROUP_BITS
        bits_before = np.clip(
            positions[:, None] % GROUP_BITS - 64 * np.arange(GROUP_WORDS), 0, 64
        )
        masks = (np.uint64(1) << bits_before.astype(np.uint64)) - np.uint64(1)
        words = self.continues.reshape(-1, GROUP_WORDS)[groups]
        return self.directory[groups] + np.bitwise_count(words & masks).sum(1, np.int64)


class Segment:
    """A zero-copy view of a serialized segment. Tokens are decoded on demand."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        self._buffer, self._read = buffer, 0
        if self._next("u1", len(MAGIC)).tobytes() != MAGIC:
            raise ValueError("not a segment of token ids")
        num_docs, num_symbols, *level_sizes = self._next("<u8", 2 + LEVELS).tolist()
        self.doc_ids = self._next("<i8", num_docs)
        self.bounds = self._next("<i8", num_docs + 1)
        self.symbols = self._next("<u4", num_symbols)
        self.levels = [self._next_level(size) for size in level_sizes]

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``, reading only a few bytes per level for each."""
        ranks = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        for level_idx, level in enumerate(self.levels):
            ranks[pending] |= level.chunks[positions].astype(np.int64) << 8 * level_idx
            has_more = level.has_more(positions)
            pending = pending[has_more]
            positions = level.rank(positions[has_more])
        return self.symbols[ranks]

    def documents(self) -> Ragged:
        """Decode the token ids of all documents. A sequential scan needs no rank directory."""
        high_bits = np.zeros(0, np.uint32)
        for level in reversed(self.levels):
            has_more = np.unpackbits(
                level.continues.view(np.uint8), bitorder="little"
            ).view(bool)
            ranks = level.chunks.astype(np.uint32)
            ranks[np.flatnonzero(has_more)] |= high_bits << 8
            high_bits = ranks
        return Ragged(self.symbols.take(high_bits), self.bounds)

    def _next_level(self, size: int) -> Level:
        chunks = self._next("u1", size)
        num_groups = -(-size // GROUP_BITS)
        return Level(
            chunks,
            self._next("<u8", num_groups * GROUP_WORDS),
            self._next("<u4", num_groups),
        )

    def _next(self, dtype: str, count: int) -> np.ndarray:
        part = np.frombuffer(self._buffer, dtype, count, self._read)
        self._read += part.nbytes + -part.nbytes % 8
        return part


def encode_segment(doc_ids: np.ndarray, ids: Ragged) -> bytes:
    """Serialize the token ids of the given documents into a segment."""
    counts = np.bincount(ids.values)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_by_id = np.zeros(len(counts), np.uint32)
    rank_by_id[symbols] = np.arange(len(symbols))

    levels = []
    remaining_bits = rank_by_id.take(ids.values)
    for _ in range(LEVELS):
        has_more = remaining_bits > 0xFF
        padded = np.pad(has_more, (0, -len(remaining_bits) % GROUP_BITS))
        bitmap = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(bitmap).reshape(-1, GROUP_WORDS).sum(1, np.int64)
        levels.append(
            Level(
                remaining_bits.astype(np.uint8),
                bitmap,
                prefix_sums(popcounts)[:-1].astype("<u4"),
            )
        )
        remaining_bits = remaining_bits.compress(has_more) >> 8

    header = np.array(
        [len(ids), len(symbols), *(len(level.chunks) for level in levels)], "<u8"
    )
    parts = [
        header,
        doc_ids.astype("<i8"),
        ids.bounds.astype("<i8"),
        symbols.astype("<u4"),
    ]
    parts += [part for level in levels for part in level]
    return MAGIC + b"".join(part.tobytes() + bytes(-part.nbytes % 8) for part in parts)
