"""Test the ordinal model's parameter recovery and its accuracy on held-out grades.

The offensive words in these texts are made up for the tests.
"""

import random

import numpy as np
import pytest

from starload.llm.ordinal import SparseRows, fit_ordinal
from starload.llm.tables import read_corpus_table, read_toxicity_labels
from starload.llm.toxicity import fit_severity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import make_df, values

GRADES_SCHEMA = "doc_id long, grade int"
WORDS_BY_GRADE = {0: [], 1: ["blorp", "snarf"], 2: ["grümble", "zonk"], 5: ["vexwort"]}


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0, 1, 2.5])
    thresholds = np.array([0.5, 1.5, 3])
    rows, columns = np.nonzero(rng.random((20_000, 3)) < 0.4)
    examples = SparseRows(20_000, rows, columns, np.ones(len(rows)))
    ranks = np.searchsorted(
        thresholds, examples.times(weights) + rng.logistic(size=20_000)
    )
    fitted_params = np.concatenate(fit_ordinal(examples, ranks, features=3, penalty=0))
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.1)


def test_predicts_grades_for_held_out_texts(spark):
    rng = random.Random(0)

    def make_text(grade: int) -> str:
        format_word = rng.choice([str, str.upper, "“{}”!".format])
        offensive_words = [
            format_word(rng.choice(WORDS_BY_GRADE[grade]))
            for _ in range(2 * bool(grade))
        ]
        return " ".join(
            generate_words(rng, rng.randrange(5, 80), 300) + offensive_words
        )

    grades = rng.choices([0, 0, 0, 1, 2, 5], k=900)
    padded_texts = [
        " ".join(["harmless"] * 100_000 + ["vexwort"] * count) for count in (2, 2_000)
    ]
    texts = [*map(make_text, grades), *padded_texts]
    docs_df = documents(spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0])])
    train_labels = [*enumerate(grades[:600]), (0, None), (None, 5), (-1, 5), (1, 0)]
    model = fit_severity(
        docs_df, make_df(spark, train_labels, GRADES_SCHEMA), max_examples=500
    )
    predictions = dict(values(docs_df.select("doc_id", model.rate("text"))))

    held_out_ids = range(600, 900)
    assert np.mean([predictions[n].grade == grades[n] for n in held_out_ids]) >= 0.97
    assert (
        np.mean(
            [abs(predictions[n].expected_severity - grades[n]) for n in held_out_ids]
        )
        < 0.15
    )
    assert all(predictions[n].toxic == (grades[n] > 0) for n in held_out_ids)
    assert (
        predictions[900].toxic
        and predictions[901].grade == 5
        and predictions[902] == (False, 0, 0, 0)
    )
    assert not any(predictions[902 + n].toxic for n in range(len(EDGE_CASE_TEXTS)))


def test_detects_unseen_form_of_offensive_word_by_stem(spark):
    rng = random.Random(0)

    def make_text(*words: str) -> str:
        return " ".join([*generate_words(rng, 60, 300), *words])

    texts = [make_text(f"snarfle{n}") if n < 30 else make_text() for n in range(200)]
    grades_df = make_df(spark, [(n, int(n < 30)) for n in range(200)], GRADES_SCHEMA)
    model = fit_severity(documents(spark, enumerate(texts)), grades_df)

    unseen_texts = [
        make_text("Snarflings"),
        make_text("snarling"),
        None,
        "snarflers",
        make_text(),
    ]
    predictions_df = documents(spark, enumerate(unseen_texts)).select(
        "doc_id", model.rate("text")["toxic"]
    )
    assert values(predictions_df) == list(enumerate([True, False, False, True, False]))


@pytest.mark.parametrize(
    ("known", "grade"), [([], 0), ([(1, 0)], 0), ([(1, 3), (2, 3)], 3)]
)
def test_fewer_than_two_grades_give_a_constant_model(spark, known, grade):
    docs_df = documents(spark, {1: "one text", 2: "another"})
    model = fit_severity(docs_df, make_df(spark, known, GRADES_SCHEMA))
    assert values(docs_df.select(model.rate("text")["expected_severity"])) == [
        grade,
        grade,
    ]


def test_predicts_held_out_labels_of_sample_corpus(spark, large_dir):
    docs_df = read_corpus_table(spark, large_dir, "documents")
    grades_df = read_toxicity_labels(spark, large_dir)
    model = fit_severity(docs_df, grades_df.where("doc_id % 4 > 0"))
    held_out_df = docs_df.join(grades_df.where("doc_id % 4 = 0"), "doc_id")
    predictions = held_out_df.select(
        "grade", model.rate("text")["toxic"].alias("flagged")
    ).toPandas()
    flag_rates = predictions.groupby(predictions.grade > 0).flagged.mean()
    assert flag_rates[True] >= 0.92 and flag_rates[False] <= 0.01
