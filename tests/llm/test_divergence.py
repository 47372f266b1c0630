"""Test quality metrics against reference counts, and filter decisions against held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starload.llm.divergence import (
    fit_language_profiles,
    jensen_shannon,
    evaluate_documents,
)
from starload.llm.queries import quality_verdicts
from starload.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_table,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df, values


def reference_quality_metrics(text: str | None) -> tuple:
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    num_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    num_symbols, num_duplicate_lines = sum(map(text.count, "#*$%&|<>")), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        num_repeated_words,
        failed,
        not failed,
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon(
        np.array([[3, 3, 0], [0, 0, 9], [5, 0, 0]]), np.array([1, 1, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_metrics_match_reference_and_determine_verdict_without_profiles(spark):
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, length, 9))
        for length in (49, 50, 100, 150, 200, 40_000)
    ]
    texts += ["a b\n \n \na b\na b \n<#>\n<#>\n", "a b", "c a b c", *EDGE_CASE_TEXTS]
    rows = [(None, texts[0]), *sorted([*enumerate(texts)] * 2, key=lambda row: row[0])]
    actual = values(
        evaluate_documents(documents(spark, rows).withColumn("lang", lit(None)), {})
    )
    assert actual == [
        (doc_id, *reference_quality_metrics(text), None, None, None)
        for doc_id, text in rows
    ]


def test_filters_by_language_profile_with_one_third_noisy_training_data(spark):
    rng = random.Random(0)
    common_words = {
        "north": ["the", "of", "and", "to"],
        "south": ["le", "de", "et", "à"],
    }

    def generate_text(language: str) -> str:
        rare_words = ("".join(rng.choices("abcdefgh", k=6)) for _ in range(100))
        return " ".join(
            f"{rng.choice(common_words[language])} {word}" for word in rare_words
        )

    uppercase_text = generate_text("north").upper()
    cases = [
        ("north", generate_text("north"), "north", True),
        ("north", generate_text("south"), "north", False),
        ("north", uppercase_text, "north", False),
        ("south", generate_text("south").replace(" ", " ### ", 90), "south", False),
        (None, generate_text("south"), "south", True),
        ("rare", generate_text("north"), "north", True),
        (None, uppercase_text, "south", False),
        ("north", None, None, False),
    ]
    clean_samples = [
        (language, generate_text(language)) for language in list(common_words) * 30
    ]
    corpus = (
        [case[:2] for case in cases] + clean_samples + [("north", uppercase_text)] * 15
    )
    rows = [(doc_id, *row) for doc_id, row in enumerate(corpus)]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, lang string, text string")
    )

    profiles = fit_language_profiles(docs, common_words=4)
    assert {
        language: set(profile.common_words) for language, profile in profiles.items()
    } == {language: set(words) for language, words in common_words.items()}
    actual = values(
        evaluate_documents(docs, profiles), "doc_id", "reference_lang", "kept"
    )
    assert [row[2] for row in actual[: len(cases)]] == [case[3] for case in cases]
    assert [row[1] for row in actual[:6]] == [case[2] for case in cases[:6]]


def test_drops_gibberish_and_wrong_language_at_typical_lengths(spark, medium_dir):
    profiles = fit_language_profiles(read_corpus_table(spark, medium_dir, "documents"))
    high_quality_df = read_sample_table(medium_dir, "documents").merge(
        read_sample_table(medium_dir, "labels")
    )
    high_quality_df = high_quality_df[high_quality_df.quality == 1].sort_values(
        "doc_id"
    )
    english, german = (
        words_of(max(high_quality_df.text[high_quality_df.lang == language], key=len))
        for language in ("en", "de")
    )
    # Generate synthetic gibberish by inserting a letter into each English word.
    gibberish = [f"{word[0]}q{word[1:]}" for word in english]
    cases = [("en", english, True), ("de", german, True)]
    cases += [("en", gibberish, False), ("en", german, False), ("fr", english, False)]
    rows = [
        (1000 * i + length, language, " ".join(words[:length]), should_keep)
        for i, (language, words, should_keep) in enumerate(cases)
        for length in (60, 100, 150, 200)
    ]
    docs = make_df(spark, rows, "doc_id long, lang string, text string, kept boolean")
    evaluated_df = evaluate_documents(docs, profiles)
    assert values(evaluated_df, "doc_id", "kept") == values(docs, "doc_id", "kept")


def test_fits_profile_for_every_language_with_enough_documents(spark):
    rows = [(i, f"w{i} w{i} other") for i in range(600)] * 2
    docs = make_df(
        spark, [*rows, (600, "too few"), (None, "unknown")], "lang int, text string"
    )
    fit_kwargs = {"min_words": 1, "min_documents": 2}

    profiles = fit_language_profiles(docs, **fit_kwargs)
    assert {
        language: profile.common_words for language, profile in profiles.items()
    } == {str(i): (f"w{i}",) for i in range(600)}
    with pytest.raises(ValueError, match="more than 599 languages"):
        fit_language_profiles(docs, max_languages=599, **fit_kwargs)


def test_verdicts_match_quality_labels(spark, medium_dir):
    labels = read_sample_table(medium_dir, "labels")
    evaluated_df = quality_verdicts(spark, medium_dir).toPandas().merge(labels)
    retention_rate = (
        evaluated_df[~evaluated_df.base_failed].groupby("quality").kept.mean()
    )
    assert retention_rate[1] >= 0.99 and retention_rate[0] <= 0.05
