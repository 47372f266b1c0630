"""Test substring deduplication against a brute-force count of sliding windows."""

import random
from collections import Counter
from itertools import groupby

import pytest

from starload.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    Texts,
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_words,
    words_of,
)
from tests.support import values


def reference_substring_dedup(texts: Texts, size: int) -> list[tuple]:
    def get_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]

    counts = Counter(
        window for text in texts.values() for window in get_windows(words_of(text))
    )
    results = []
    for doc_id, text in sorted(texts.items()):
        words = words_of(text)
        starts = [
            start
            for start, window in enumerate(get_windows(words))
            if counts[window] > 1
        ]
        removed = {pos for start in starts for pos in range(start, start + size)}
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        kept_words = [word for pos, word in enumerate(words) if pos not in removed]
        results.append(
            (doc_id, len(words), [(run[0], run[-1] + 1) for run in runs], kept_words)
        )
    return results


@pytest.mark.parametrize(("min_words", "anchor_words"), [(35, 8), (12, 1), (3, 8)])
def test_removes_exactly_the_duplicate_windows(spark, min_words, anchor_words):
    rng = random.Random(min_words)
    passage = generate_words(rng, 80)
    repeated_phrase = generate_words(rng, min_words)
    texts = [
        generate_words(rng, 30) + passage[: rng.randrange(81)] + generate_words(rng, 9)
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, passage, 2, ["x"]) for _ in range(20)]
    for length in (min_words - 1, min_words, min_words + 1) * 10:
        shared = generate_words(rng, length)
        texts += [
            generate_words(rng, rng.randrange(4)) + shared + generate_words(rng, 40)
            for _ in range(2)
        ]
    texts += [
        repeated_phrase + ["and"] + repeated_phrase,
        ["a"] * min_words,
        ["b"] * (min_words + 1),
        ["c", "d"] * 90,
    ]
    texts += [
        generate_words(rng, 3_000, vocabulary=2),
        generate_words(rng, 30_000) + passage,
    ]
    texts = assign_random_ids(
        [*(rng.choice(" \n").join(words) for words in texts), *EDGE_CASE_TEXTS * 2]
    )

    actual = values(
        remove_duplicate_substrings(documents(spark, texts), min_words, anchor_words)
    )
    assert [
        (*row[:3], words_of(row[3])) for row in actual
    ] == reference_substring_dedup(texts, min_words)


def test_preserves_whitespace_and_treats_duplicate_rows_as_one_document(
    spark, no_broadcast
):
    unique_doc = (3, "p q r s")
    rows = [
        (1, " Title\n\na b c\td  e\n"),
        (2, "A b c\na b\nc "),
        unique_doc,
        unique_doc,
        (None, "p q r"),
    ]
    actual = values(
        remove_duplicate_substrings(documents(spark, rows), min_words=3),
        "doc_id",
        "text",
    )
    assert actual == [(1, " Title\n\nd  e\n"), (2, "A b c\n"), unique_doc]
