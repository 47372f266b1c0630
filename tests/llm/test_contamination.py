"""Test fuzzy matching of benchmark items against a dynamic-programming edit distance reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.contamination import MatchConfig, drop_leaks, find_leaks
from starload.llm.edit_distance import PatternMatcher, min_edit_distance
from starload.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
)
from tests.support import make_df, get_physical_plan, values


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=80), st.text("abé", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("percent", [0, 1, 10, 30])
def test_matcher_returns_exactly_the_matches_within_edit_budget(percent):
    rng = random.Random(percent)
    alphabet = list("abcá😀 ")
    patterns = [
        "".join(rng.choices(alphabet, k=length)) for length in (1, 20, 20, 64, 65, 150)
    ]
    budgets = [len(pattern) * percent // 100 for pattern in patterns]
    texts = [""]
    for pattern, budget in list(zip(patterns, budgets)) * 8:
        prefix, suffix = (
            rng.choices(alphabet, k=rng.choice([0, 0, 15])) for _ in range(2)
        )
        edited = apply_random_edits(
            rng, pattern, rng.randint(budget, 3 * budget // 2 + 1), alphabet
        )
        texts.append("".join(prefix + edited + suffix))

    distances = [
        [reference_edit_distance(pattern, text) for pattern in patterns]
        for text in texts
    ]
    expected = [
        {n: d for n, d in enumerate(row) if d <= budgets[n]} for row in distances
    ]
    assert PatternMatcher(patterns, budgets).find(texts) == expected


def test_passage_matches_use_per_passage_budget_and_report_item_id(spark):
    rng = random.Random(0)
    words = generate_words(rng, 30)
    item = " ".join(words)
    passages = [" ".join(words[n : n + 13]) for n in range(18)]
    quotes = [*passages, " ".join(words[5:15]), item.replace("w", "v", 12)]
    quotes += [
        "".join(apply_random_edits(rng, text, n, list("xyz")))
        for n, text in enumerate(passages)
    ]
    texts = {n: f"before {quote} after" for n, quote in enumerate(quotes)}

    def get_match_distances(patterns: list[str], text: str) -> list[int]:
        return [
            d
            for pattern in patterns
            if (d := reference_edit_distance(pattern, text)) <= len(pattern) // 10
        ]

    expected = [
        (doc_id, 7, min(distances))
        for doc_id, text in texts.items()
        if (
            distances := get_match_distances([item], text)
            or get_match_distances(passages, text)
        )
    ]
    items = make_df(
        spark,
        [(7, item), (8, " ".join(generate_words(rng, 30)))],
        "item_id long, text string",
    )
    assert values(find_leaks(documents(spark, texts), items)) == expected
    assert len(passages) + 5 < len(expected) < len(texts) - 5


@pytest.mark.parametrize(("first_letter", "length"), [("一", 27), ("ก", 69)])
def test_matches_passages_in_scripts_without_spaces(spark, first_letter, length):
    # The benchmark item is synthetic, built from random characters.
    item = "".join(
        chr(ord(first_letter) + n) for n in random.Random(0).choices(range(40), k=150)
    )
    texts = {n: item[n : n + length] for n in range(len(item) - length + 1)}
    items = make_df(spark, [(1, item)], "item_id long, text string")
    assert values(
        drop_leaks(documents(spark, texts | {-1: item[:19]}), items), "doc_id"
    ) == [-1]


@pytest.mark.parametrize("block_chars", [60, 10_000])
def test_leak_detection_is_independent_of_block_size(spark, block_chars):
    # The questions are synthetic.
    river_question = "Which river flows through the town of Aldmoor?"
    math_question = "What is seventeen times twelve?"
    rows = [
        (1, river_question),
        (1, river_question),
        (2, math_question),
        (None, math_question),
        (3, "the"),
        (4, None),
        (5, " " * 30),
    ]
    items = make_df(spark, rows, "item_id long, text string")
    filler = " ".join(generate_words(random.Random(0), 50_000))
    candidate_rows = [
        (1, f"{filler} WHICH river\n flows through the town of Aldmoor?"),
        (2, "Which rivver flow through a town of Aldmoor?"),
        (3, f"Which rivver flow through the town of Aldmor? {math_question}"),
        (None, river_question),
    ]
    docs = documents(spark, [*candidate_rows, *enumerate(EDGE_CASE_TEXTS, start=10)])

    leaks_df = find_leaks(docs, items, MatchConfig(block_chars=block_chars))
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert values(leaks_df) == [
        (None, 1, 0),
        (1, 1, 0),
        (3, None, 0),
        (3, 1, 3),
        (3, 2, 0),
    ]
    clean_df = drop_leaks(docs, items, MatchConfig(block_chars=block_chars))
    assert values(clean_df, "doc_id") == [2, *range(10, 10 + len(EDGE_CASE_TEXTS))]
    assert clean_df.columns[2:] == list(CONFLICTING_COLUMNS)


def test_short_items_require_exact_match_and_trivial_items_are_reported_separately(
    spark, tmp_path, caplog
):
    # The questions are synthetic.
    river_question = "哪一条河流经过奥德穆尔这个镇？"
    math_question = "What is 17 x 12?"
    items = make_df(
        spark,
        [(1, river_question), (2, math_question), (3, "the"), (4, " ")],
        "item_id long, text string",
    )
    texts = [
        f"请问{river_question}谢谢",
        "The quiz: WHAT is\n17 x 12?",
        "What is 17 x 13?",
        "the end",
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))

    assert values(drop_leaks(docs, items), "doc_id") == [2, 3, 4]
    assert "the items [3] are too short" in caplog.text
    assert values(drop_leaks(docs, items, MatchConfig(min_words=1)), "doc_id") == [2, 4]
    assert values(benchmark_leaks(spark, str(tmp_path))) == [
        (0, True, 1, 0, "1", None),
        (1, True, 1, 0, "2", "3"),
        (2, False, 0, None, None, None),
        (3, False, 0, None, None, "3"),
        (4, False, 0, None, None, None),
    ]
