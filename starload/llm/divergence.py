"""Score document quality by divergence from a per-language reference profile.

Each document has two histograms: character classes, and its language's common words versus all
other words. Symbol-heavy text, all-caps text, menus and keyword lists diverge from the profile in
one or both, as measured by the Jensen-Shannon distance, which ranges from 0 to 1.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, percentile, posexplode, row_number

from starload.functions.literals import is_in_values
from starload.llm.histograms import (
    CHARACTER_CLASSES,
    character_counts,
    count_duplicate_lines,
    group_equal_within_rows,
    count_repeated_words,
    word_counts,
)
from starload.llm.ragged import Batches, Ragged, row_blocks
from starload.llm.words import split_words

Vocabularies = Mapping[str, tuple[str, ...]]

MAX_COMMON_WORD_BYTES = 32
# Relative frequencies are quantized to this many steps to bound the cost of exact medians.
SHARE_STEPS = 2000
# A common-word shortfall only counts if its distance exceeds this multiple of the sampling noise.
SAMPLING_NOISE_FACTOR = 4
VERDICT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, "
    "reference_lang string, character_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's relative frequencies of character classes, common words and all other words."""

    common_words: tuple[str, ...]
    character_shares: tuple[float, ...]
    word_shares: tuple[float, ...]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter.

    ``max_word_shortfall`` limits the shortfall in the combined frequency of common words. It is a
    fraction of the distance between the profile and a text with no common words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.3
    max_word_shortfall: float = 2 / 3


def fit_language_profiles(
    docs: DataFrame,
    common_words: int = 24,
    min_words: int = 50,
    min_documents: int = 10,
    max_languages: int = 10_000,
) -> dict[str, LanguageProfile]:
    """Fit a reference profile for each value of ``lang``, using all ``docs``.

    Common words are those repeated within the most documents. Each relative frequency is the median
    over documents with at least ``min_words`` words, so it is robust to low-quality and duplicate
    documents unless they are the majority. Languages with fewer than ``min_documents`` such
    documents get no profile.

    Every task holds all profiles in memory. Raises ValueError if there are more than
    ``max_languages`` languages. The default exceeds the number of real languages, so this
    indicates that ``lang`` contains some other data.
    """
    docs = docs.select(col("lang").cast("string"), "text")
    doc_counts = (
        docs.groupBy("lang").count().dropna().where(col("count") >= min_documents)
    )
    languages = sorted(row.lang for row in doc_counts.take(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(f"the column lang names more than {max_languages} languages")
    docs = docs.where(is_in_values("lang", languages))
    vocabularies = dict.fromkeys(languages, ()) | _find_common_words(docs, common_words)

    compute_frequencies = partial(
        _compute_frequencies, vocabularies=vocabularies, min_words=max(min_words, 1)
    )
    median = percentile("share", 0.5, col("count"))
    medians = (
        docs.mapInArrow(compute_frequencies, "lang string, shares array<long>")
        .select("lang", posexplode("shares").alias("bin", "share"))
        .groupBy("lang", "bin", "share")
        .count()
        .groupBy("lang", "bin")
        .agg(median.alias("median"), F.sum("count").alias("documents"))
        .where(col("documents") >= min_documents)
    )
    freqs_by_language = defaultdict(tuple)
    for row in sorted(medians.collect()):
        freqs_by_language[row.lang] += (row.median / SHARE_STEPS,)
    num_classes = len(CHARACTER_CLASSES)
    return {
        language: LanguageProfile(
            vocabularies[language], freqs[:num_classes], freqs[num_classes:]
        )
        for language, freqs in freqs_by_language.items()
    }


def evaluate_documents(
    docs: DataFrame,
    references: Mapping[str, LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute metrics and a verdict per row of ``docs`` (doc_id, lang, text), without a shuffle.

    The metrics are n_words, word_chars, n_symbols (markup characters), n_dup_lines (lines that
    contain a word and duplicate an earlier line) and n_repeat_words (words in a repeated word
    trigram). A text that is null, too short to evaluate or too repetitive is ``base_failed``. Any
    other is ``kept`` unless a distance exceeds its threshold by more than the sampling noise for
    its length, or it has too few common words.

    A document whose language is null or has no profile is compared with the nearest profile, which
    is reported in ``reference_lang``. Distances are null if there are no words or no profiles.
    """
    input_df = docs.select(
        col("doc_id").cast("long"), col("lang").cast("string"), "text"
    )
    return input_df.mapInArrow(
        partial(_evaluate_batches, references=dict(references), limits=limits),
        VERDICT_SCHEMA,
    )


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's Jensen-Shannon distance from ``reference``, normalizing both to sum 1."""
    tiny = np.finfo(float).tiny
    probs = [
        p / np.maximum(p.sum(-1, keepdims=True), tiny) for p in (counts, reference)
    ]
    mixture = np.maximum((probs[0] + probs[1]) / 2, tiny)
    kl_terms = sum(p * np.log2(np.maximum(p, tiny) / mixture) for p in probs)
    return np.sqrt(np.clip(kl_terms.sum(-1) / 2, 0, 1))


def _find_common_words(docs: DataFrame, top_k: int) -> Vocabularies:
    repeated_words = docs.mapInArrow(
        _extract_repeated_words, "lang string, word string, documents long"
    )
    doc_counts = repeated_words.groupBy("lang", "word").agg(
        F.sum("documents").alias("documents")
    )
    # Spark applies the per-language top-k limit within each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("documents"), "word")
    )
    top_words = doc_counts.select("lang", rank.alias("place"), "word").where(
        col("place") <= top_k
    )
    vocabularies = defaultdict(tuple)
    for row in sorted(top_words.collect()):
        vocabularies[row.lang] += (row.word,)
    return vocabularies


def _extract_repeated_words(batches: Batches) -> Batches:
    for batch, texts in row_blocks(batches):
        words = split_words(texts)
        hashes = Ragged(words.hashes(), words.bounds)
        word_groups = group_equal_within_rows(hashes)
        word_indices = word_groups.values[
            word_groups.bounds[:-1][word_groups.lengths > 1]
        ]
        word_indices = word_indices[
            (words.ends - words.starts)[word_indices] <= MAX_COMMON_WORD_BYTES
        ]
        languages = batch["lang"].take(hashes.row_numbers()[word_indices])
        repeated_words = pa.table(
            {"lang": languages, "word": words.spelling(word_indices).to_texts()}
        )
        doc_counts = repeated_words.group_by(
            ["lang", "word"], use_threads=False
        ).aggregate([([], "count_all")])
        yield from doc_counts.rename_columns({"count_all": "documents"}).to_batches()


def _compute_frequencies(
    batches: Batches, vocabularies: Vocabularies, min_words: int
) -> Batches:
    for batch, texts in row_blocks(batches):
        words = split_words(texts)
        char_hist = character_counts(texts)
        hashes = Ragged(words.hashes(), words.bounds)
        languages = batch["lang"].to_numpy(zero_copy_only=False)
        for language in set(languages):
            rows = np.flatnonzero((languages == language) & (words.counts >= min_words))
            histograms = char_hist[rows], word_counts(
                hashes.take(rows), vocabularies[language]
            )
            freqs = np.hstack(
                [hist / hist.sum(1, keepdims=True) for hist in histograms]
            )
            quantized = np.rint(freqs * SHARE_STEPS).astype(np.int64)
            freq_lists = Ragged(
                quantized.ravel(), quantized.shape[1] * np.arange(len(quantized) + 1)
            ).to_lists()
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(quantized)), "shares": freq_lists}
            )


def _evaluate_batches(
    batches: Batches, references: dict[str, LanguageProfile], limits: QualityThresholds
) -> Batches:
    for batch, texts in row_blocks(batches):
        words = split_words(texts)
        char_hist = character_counts(texts)
        hashes = Ragged(words.hashes(), words.bounds)
        repeat_counts = count_repeated_words(words, hashes.values)
        is_repetitive = 100 * repeat_counts > limits.max_repeat_percent * words.counts
        base_failed = (words.counts < limits.min_words) | is_repetitive
        languages = batch["lang"].to_numpy(zero_copy_only=False)
        reference_langs, distances, is_outlier = _compare_to_profiles(
            languages, char_hist, hashes, references, limits
        )
        counts_by_class = dict(zip(CHARACTER_CLASSES, char_hist.T))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "word_chars": char_hist.sum(1) - counts_by_class["space"],
                "n_symbols": counts_by_class["markup"],
                "n_dup_lines": [
                    count_duplicate_lines(text.tobytes()) for text in texts
                ],
                "n_repeat_words": repeat_counts,
                "base_failed": base_failed,
                "kept": ~(base_failed | is_outlier),
                "reference_lang": pa.array(reference_langs, pa.string()),
                "character_distance": pa.array(distances[0], from_pandas=True),
                "word_distance": pa.array(distances[1], from_pandas=True),
            }
        )


def _compare_to_profiles(
    languages: np.ndarray,
    char_hist: np.ndarray,
    hashes: Ragged,
    references: dict[str, LanguageProfile],
    limits: QualityThresholds,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's reference language, character and word distances, and outlier flag."""
    reference_langs = np.full(len(hashes), None)
    distances = np.full((2, len(hashes)), np.nan)
    is_outlier = np.zeros(len(hashes), bool)
    is_unknown = np.array([language not in references for language in languages])
    for language in sorted(references if is_unknown.any() else set(languages)):
        profile = references[language]
        rows = np.flatnonzero(
            ((languages == language) | is_unknown) & (hashes.lengths > 0)
        )
        if not len(rows):
            continue
        word_hist = word_counts(hashes.take(rows), profile.common_words)
        char_distances = jensen_shannon(
            char_hist[rows], np.array(profile.character_shares)
        )
        word_distances = jensen_shannon(word_hist, np.array(profile.word_shares))
        exceeds_limit = _exceeds_threshold(
            char_distances, char_hist[rows], limits.max_character_distance
        )
        exceeds_limit |= _exceeds_threshold(
            word_distances, word_hist, limits.max_word_distance
        )
        exceeds_limit |= _lacks_common_words(
            word_hist, profile, limits.max_word_shortfall
        )

        is_nearer = ~(distances[:, rows].sum(0) <= char_distances + word_distances)
        rows = rows[is_nearer]
        reference_langs[rows], is_outlier[rows] = language, exceeds_limit[is_nearer]
        distances[:, rows] = char_distances[is_nearer], word_distances[is_nearer]
    return reference_langs, distances, is_outlier


def _exceeds_threshold(
    distances: np.ndarray, counts: np.ndarray, threshold: float
) -> np.ndarray:
    return distances**2 - _sampling_noise(counts) > threshold**2


def _lacks_common_words(
    word_hist: np.ndarray, profile: LanguageProfile, max_shortfall: float
) -> np.ndarray:
    """Flag texts with too few common words.

    Common words are pooled into one bin, as per-word sampling noise masks a shortfall in short
    texts.
    """
    counts = np.stack([word_hist[:, :-1].sum(1), word_hist[:, -1]], 1)
    expected = np.array([sum(profile.word_shares[:-1]), profile.word_shares[-1]])
    has_shortfall = counts[:, 0] * expected[1] < counts[:, 1] * expected[0]
    max_distance = jensen_shannon(np.array([0, 1]), expected)
    threshold = np.maximum(
        max_shortfall * max_distance,
        SAMPLING_NOISE_FACTOR * np.sqrt(_sampling_noise(counts)),
    )
    return has_shortfall & (jensen_shannon(counts, expected) > threshold)


def _sampling_noise(counts: np.ndarray) -> np.ndarray:
    """Return the squared distance expected from sampling alone; it is larger for small samples."""
    return (counts.shape[1] - 1) / (8 * np.log(2) * counts.sum(1))
