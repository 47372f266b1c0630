"""Character, word and repetition counts used to score the quality of a block of texts."""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from starload.llm.documents import WHITESPACE
from starload.llm.ragged import Ragged, span_mask, run_bounds
from starload.llm.words import (
    Words,
    combine_hashes,
    find_hashes,
    ngram_hashes,
    split_words,
)

LISTED_CLASSES = {"space": WHITESPACE, "markup": "#*$%&|<>", "emphasis": "!?"}
# All other characters are classified by their Unicode category or its first letter.
CATEGORY_CLASSES = {
    "Lu": "upper",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
}
CHARACTER_CLASSES = (
    *LISTED_CLASSES,
    *dict.fromkeys(CATEGORY_CLASSES.values()),
    "other",
)
REPEAT_WINDOW = 3


def character_counts(texts: Ragged) -> np.ndarray:
    """Count the characters in each of the ``CHARACTER_CLASSES``, per text."""
    codes = np.frombuffer(texts.values.tobytes().decode().encode("utf-32-le"), "<u4")
    class_lookup = np.zeros(codes.max(initial=127) + 1, np.uint8)
    for code in (*range(128), *np.unique(codes[codes >= 128]).tolist()):
        class_lookup[code] = CHARACTER_CLASSES.index(_character_class(chr(code)))
    continuations = np.flatnonzero(texts.values & 0xC0 == 0x80)
    classes = Ragged(
        class_lookup.take(codes),
        texts.bounds - continuations.searchsorted(texts.bounds),
    )
    return np.array(
        [np.bincount(row, minlength=len(CHARACTER_CLASSES)) for row in classes]
    )


def word_counts(hashes: Ragged, vocabulary: Sequence[str]) -> np.ndarray:
    """Count each vocabulary word per text. The last column counts out-of-vocabulary words."""
    vocab_hashes = split_words(
        Ragged.of_texts(pa.array(vocabulary, pa.string()))
    ).hashes()
    order = np.argsort(vocab_hashes)
    n_bins = len(vocab_hashes) + 1
    positions, vocab_indices = find_hashes(hashes.values, vocab_hashes[order])
    flat_indices = hashes.row_numbers()[positions] * n_bins + order[vocab_indices]
    counts = np.bincount(flat_indices, minlength=len(hashes) * n_bins).reshape(
        -1, n_bins
    )
    counts[:, -1] = hashes.lengths - counts.sum(1)
    return counts


def group_equal_within_rows(hashes: Ragged) -> Ragged:
    """Group the indices of ``hashes.values``, with one output row per distinct (row, value) pair."""
    keys = combine_hashes(hashes.values, hashes.row_numbers().view(np.uint64))
    order = np.argsort(keys)
    return Ragged(order, run_bounds(keys[order]))


def count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    windows = words.gram_starts(REPEAT_WINDOW)
    window_hashes = ngram_hashes(hashes, REPEAT_WINDOW)[windows.values]
    groups = group_equal_within_rows(Ragged(window_hashes, windows.bounds))
    starts = windows.values[groups.take(np.flatnonzero(groups.lengths > 1)).values]
    return Ragged(
        span_mask(len(hashes), starts, starts + REPEAT_WINDOW), words.bounds
    ).sums()


def count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _character_class(character: str) -> str:
    for name, class_chars in LISTED_CLASSES.items():
        if character in class_chars:
            return name
    category = unicodedata.category(character)
    return CATEGORY_CLASSES.get(category) or CATEGORY_CLASSES.get(category[0], "other")
