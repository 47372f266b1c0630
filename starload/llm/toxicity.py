"""Score the severity of abusive language with ordinal regression on bag-of-words features.

The model is trained on labeled examples in any language and uses no predefined word list.
Its features, the *terms*, are words and their stems, so it generalizes to unseen word forms.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    log,
    xxhash64,
)

from starload.llm.documents import deduplicate_by_id
from starload.llm.ordinal import SparseRows, fit_ordinal, probabilities_above
from starload.llm.ragged import (
    Batches,
    Ragged,
    column_blocks,
    row_blocks,
    run_bounds,
    struct_array,
)
from starload.llm.words import Words, find_hashes, is_alphanumeric, split_words
from starload.operators.scratch import materialize, materialize_with_metrics

RATING_SCHEMA = "toxic boolean, p_toxic double, expected_severity double, grade int"
FEATURE_SCHEMA = "digest long, grade int, columns array<long>, values array<double>"
# Minimum ratio of a term's frequency in toxic versus clean examples to be a candidate feature.
MIN_LIFT = 3
# Longer words are stemmed by truncating them to this many bytes.
STEM_BYTES = 6
SHORT_TEXT_WORDS = 50
USUAL_TEXT_WORDS = 200
LONG_TEXT_WORDS = 2_000


@dataclass(frozen=True)
class SeverityModel:
    """Term weights, sorted by term hash, and the thresholds between the ascending ``grades``."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def rate(self, text: Column | str, min_probability: float = 0.2) -> Column:
        """Score each full text for toxicity and return a struct column.

        Its fields are the ``expected_severity``, the median ``grade``, the probability ``p_toxic``
        of a grade above 0, and a ``toxic`` flag set when that reaches ``min_probability``. Texts
        that are null or have no words get grade 0 with probability 1. The default threshold favors
        recall: dropping a clean text harms a corpus less than keeping a toxic one.
        """

        @arrow_udf(RATING_SCHEMA)
        def rate_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in column_blocks(batches):
                yield self._rating(texts, min_probability)

        return rate_texts(text)

    def _rating(self, texts: Ragged, min_probability: float) -> pa.StructArray:
        words = _tokenize(texts)
        scores = _build_features(words, self.terms).times(self.weights)
        has_words = words.counts > 0
        p_above = probabilities_above(scores, self.thresholds)
        p_grade = (p_above[:, :-1] - p_above[:, 1:]) * has_words[:, None]
        p_toxic = p_grade[:, self.grades > 0].sum(1)
        return struct_array(
            toxic=has_words & (p_toxic >= min_probability),
            p_toxic=p_toxic,
            expected_severity=(p_grade * self.grades).sum(1),
            grade=self.grades[(p_above >= 0.5).sum(1) - 1] * has_words,
        )


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    penalty: float = 0.25,
    toxic_grades: int = 3,
) -> SeverityModel:
    """Fit a model to ``grades`` (doc_id, grade): integer labels, 0 for clean and higher for worse.

    Up to ``max_examples`` labeled documents are sampled by id hash. Spark counts their terms and
    selects up to ``max_terms`` that are associated with toxic examples. The weights are then fitted
    on the driver, at a cost bounded by these two limits. ``penalty`` drives most weights to zero.

    Binary 0/1 labels carry no severity information. In that case, toxic examples are split into
    ``toxic_grades`` quantile bins by their score under an initial binary model.

    Null grades, ids and texts are ignored. Ids and texts are deduplicated, keeping the highest
    grade. If all examples have the same grade, the model always predicts it. With no examples, it
    predicts grade 0.
    """
    examples, counts = materialize_with_metrics(
        _sample_examples(docs, grades, max_examples), toxic=count_if(col("grade") > 0)
    )
    terms = _select_predictive_terms(
        examples, counts["toxic"], counts["rows"] - counts["toxic"], max_terms
    )
    # Sort the examples so that floating-point sums, and thus the model, match across clusters.
    table = (
        examples.mapInArrow(partial(_featurize_batches, terms), FEATURE_SCHEMA)
        .toArrow()
        .sort_by("digest")
    )
    features = SparseRows(
        len(table),
        np.repeat(
            np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
        ),
        *(pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")),
    )
    labels = table["grade"].to_numpy()
    if set(labels) == {0, 1} and toxic_grades > 1:
        scores = features.times(fit_ordinal(features, labels, len(terms), penalty)[0])
        bin_edges = np.quantile(
            scores[labels > 0], np.arange(1, toxic_grades) / toxic_grades
        )
        labels = labels * (1 + np.searchsorted(bin_edges, scores)).astype(np.int32)
    classes, ranks = np.unique(labels, return_inverse=True)
    weights, thresholds = fit_ordinal(features, ranks, len(terms), penalty)
    classes = classes if len(classes) else np.zeros(1, np.int32)
    return SeverityModel(terms[weights > 0], weights[weights > 0], thresholds, classes)


def _sample_examples(
    docs: DataFrame, grades: DataFrame, max_examples: int
) -> DataFrame:
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    sampled_grades = materialize(
        grades.select("doc_id", col("grade").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs.dropna()
        .join(broadcast(sampled_grades), "doc_id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
        .withColumn("digest", xxhash64("text"))
    )


def _select_predictive_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> np.ndarray:
    """Return the sorted hashes of the terms most predictive of a grade above 0."""
    doc_freqs = examples.mapInArrow(
        _count_doc_frequencies, "term long, in_toxic long, in_clean long"
    )
    totals = doc_freqs.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in doc_freqs.columns[1:])
    )
    lift = (col("in_toxic") / (num_toxic + 1)) / (
        (col("in_clean") + 0.5) / (num_clean + 1)
    )
    ranked = totals.filter(lift >= MIN_LIFT).orderBy(
        desc(col("in_toxic") * log(lift)), "term"
    )
    top_terms = [row.term for row in ranked.take(max_terms)]
    return np.sort(np.array(top_terms, np.int64).view(np.uint64))


def _count_doc_frequencies(batches: Batches) -> Batches:
    """Count the toxic and clean examples that contain each term, per block."""
    for rows, texts in row_blocks(batches):
        doc_terms = _hash_terms(_tokenize(texts)).distinct_within_rows()
        is_toxic = np.repeat(rows["grade"].to_numpy() > 0, doc_terms.lengths)
        order = np.argsort(doc_terms.values)
        labels_by_term = Ragged(is_toxic[order], run_bounds(doc_terms.values[order]))
        yield pa.record_batch(
            {
                "term": doc_terms.values[order[labels_by_term.bounds[:-1]]].view(
                    np.int64
                ),
                "in_toxic": labels_by_term.sums(),
                "in_clean": labels_by_term.lengths - labels_by_term.sums(),
            }
        )


def _featurize_batches(terms: np.ndarray, batches: Batches) -> Batches:
    for rows, texts in row_blocks(batches):
        features = _build_features(_tokenize(texts), terms)
        bounds = np.searchsorted(features.rows, np.arange(features.height + 1))
        yield pa.record_batch(
            {
                "digest": rows["digest"],
                "grade": rows["grade"],
                "columns": Ragged(features.columns, bounds).to_lists(),
                "values": Ragged(features.values, bounds).to_lists(),
            }
        )


def _tokenize(texts: Ragged) -> Words:
    """Split each text into lowercase runs of letters and digits."""
    lowercased = Ragged.of_texts(pc.utf8_lower(texts.to_texts()))
    data = lowercased.values
    is_word_byte = is_alphanumeric(data) | (data >= 0x80)
    # UTF-8 lead bytes: C2 for Latin-1 symbols, E2 for punctuation and symbols, F0 for emoji.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return split_words(lowercased, is_word_byte)


def _hash_terms(words: Words) -> Ragged:
    """Hash each text's words and stems. Stem hashes are inverted to distinguish them from words."""
    long_words = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    starts = words.starts[long_words]
    bounds = np.searchsorted(long_words, words.bounds)
    stems = replace(words, starts=starts, ends=starts + STEM_BYTES, bounds=bounds)
    return Ragged(
        np.insert(words.hashes(), long_words, ~stems.hashes()),
        words.bounds + stems.bounds,
    )


def _build_features(words: Words, terms: np.ndarray) -> SparseRows:
    """Compute each text's sublinear term frequencies for the sorted ``terms``.

    Values are normalized by the square root of the text length so that incidental matches do not
    accumulate in long texts. The length is clipped so that no amount of padding can hide abuse.
    """
    doc_terms = _hash_terms(words)
    positions, columns = find_hashes(doc_terms.values, terms)
    rows = np.searchsorted(doc_terms.bounds, positions, "right") - 1
    flat_indices, counts = np.unique(rows * len(terms) + columns, return_counts=True)
    rows, columns = np.divmod(flat_indices, max(len(terms), 1))
    scales = np.sqrt(
        USUAL_TEXT_WORDS / np.clip(words.counts, SHORT_TEXT_WORDS, LONG_TEXT_WORDS)
    )
    return SparseRows(
        len(doc_terms), rows, columns, (1 + np.log(counts)) * scales[rows]
    )
