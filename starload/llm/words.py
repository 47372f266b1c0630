"""Vectorized word splitting and 64-bit word and n-gram hashing for batches of texts.

No Python object is allocated per word. Hashes depend only on the bytes, so they match across tasks.
"""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from starload.llm.ragged import Ragged, gather, ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Words up to this length use vectorized hashing, eight bytes at a time.
SHORT_WORD_BYTES = 48
LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Byte offsets of words in ``data``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spelling(self, indices: np.ndarray) -> Ragged:
        """Return the bytes of the words at the given indices."""
        return gather(
            self.data, self.starts[indices], self.ends[indices] - self.starts[indices]
        )

    def gram_starts(self, size: int) -> Ragged:
        """Return, per text, the starting word index of every n-gram of ``size`` words."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_chunk = (
            uint64_windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = combine_hashes(lengths.view(np.uint64), first_chunk)

        pending = np.flatnonzero((lengths > 8) & (lengths <= SHORT_WORD_BYTES))
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_windows[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], chunk)
            pending = pending[remaining > 8]
        for index in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            hashes[index] = xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters or digits."""
    return is_between(data | 0x20, "a", "z") | is_between(data, "0", "9")


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of bytes within an inclusive character range."""
    return (data >= ord(first)) & (data <= ord(last))


def lowercase_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return Ragged(
        texts.values | is_between(texts.values, "A", "Z") * np.uint8(0x20), texts.bounds
    )


def split_words(texts: Ragged, word_mask: np.ndarray | None = None) -> Words:
    """Split texts into runs of bytes selected by ``word_mask`` (non-whitespace by default)."""
    word_mask = ~is_whitespace(texts.values) if word_mask is None else word_mask
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Words(texts.values, starts, ends, np.searchsorted(starts, texts.bounds))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two uint64 arrays element-wise into order-sensitive hashes."""
    mixed = first * GOLDEN_GAMMA + second
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(hashes: np.ndarray, size: int, input_size: int = 1) -> np.ndarray:
    """Hash the ``size``-gram starting at each word, given hashes of ``input_size``-grams.

    The n-gram length doubles each iteration, up to ``size``. Results are valid only at the indices
    returned by ``Words.gram_starts``.
    """
    while input_size < size:
        step = min(input_size, size - input_size)
        hashes = combine_hashes(hashes, np.roll(hashes, -step))
        input_size += step
    return hashes


def find_hashes(
    hashes: np.ndarray, known_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``hashes`` in sorted ``known_hashes`` and return the matching indices in both."""
    # Prefiltering on the low bits rejects most hashes far more cheaply than a binary search.
    low_bits_mask = np.uint64(2**20 - 1)
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[known_hashes & low_bits_mask] = True
    candidate_indices = np.flatnonzero(
        prefilter[(hashes & low_bits_mask).view(np.int64)]
    )
    known_indices = np.minimum(
        np.searchsorted(known_hashes, hashes[candidate_indices]), len(known_hashes) - 1
    )
    is_match = known_hashes[known_indices] == hashes[candidate_indices]
    return candidate_indices[is_match], known_indices[is_match]
