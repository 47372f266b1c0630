"""Test the Jaccard join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm import jaccard
from starload.llm.jaccard import drop_near_duplicates, jaccard_join
from starload.llm.shingles import build_candidate_sets
from starload.llm.signatures import group_counts, min_overlap, prefix_signatures
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_words,
    words_of,
)
from tests.support import values


def shingles(text: str | None, size: int) -> frozenset:
    words = words_of(ascii_lower(text))
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def find_similar_pairs(
    sets: dict[int, frozenset], percent: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def find_connected_components(ids, edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicates(rng: random.Random) -> dict[int, str | None]:
    """Generate clusters with and without their original, an edit chain, and frequent-word texts."""
    edit_words, footer, texts = generate_words(rng, 50), generate_words(rng, 25), []
    for length in (4, 9, 17, 33, 66, 130, 900):
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(
                rng, original, rng.randrange(2 + length // 25), edit_words
            )
            for _ in range(9)
        ]
    omitted_original, chain_text = generate_words(rng, 110), generate_words(rng, 100)
    texts += [
        apply_random_edits(rng, omitted_original, rng.randint(1, 3), edit_words)
        for _ in range(70)
    ]
    texts += [
        chain_text := apply_random_edits(rng, chain_text, 1, edit_words)
        for _ in range(12)
    ]
    texts += [generate_words(rng, rng.randrange(12)) + footer for _ in range(30)]
    texts += [generate_words(rng, rng.randrange(90), vocabulary=2) for _ in range(30)]
    cased_texts = [
        rng.choice([str.upper, str.lower])(" ".join(words)) for words in texts
    ]
    return assign_random_ids([*cased_texts, *EDGE_CASE_TEXTS * 2])


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_pairs_and_components_match_brute_force(spark, size, percent):
    texts = generate_near_duplicates(random.Random(size))
    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    edges = find_similar_pairs(sets, percent)
    labels = find_connected_components(sets, edges)
    exact_duplicates = {b for a, b in edges if sets[a] == sets[b]}

    # Use small limits to exercise all three token classes, multiple tiles and multiple passes.
    with patch.multiple(jaccard, TILE_SIDE=8, PROBE_GROWTH=8):
        join = jaccard_join(
            documents(spark, texts), size, percent, class_limits=(3, 20)
        )
        components = values(join.components())
        pairs = values(join.pairs())
    assert components == [
        (doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sorted(sets)
    ]
    assert pairs == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in edges
        if not {a, b} & exact_duplicates
    ]


@pytest.mark.parametrize(
    ("fan_out", "tasks"), [(100, 100), (2, 3)], ids=["direct", "relayed"]
)
def test_candidates_are_exactly_the_sets_with_enough_shared_shingles(
    spark, fan_out, tasks
):
    texts = generate_near_duplicates(random.Random(0))
    sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    doc_freq = Counter(
        shingle for shingle_set in sets.values() for shingle in shingle_set
    )
    expected = [
        doc_id
        for doc_id, shingle_set in sorted(sets.items())
        if shingle_set
        and 100 * sum(doc_freq[shingle] > 1 for shingle in shingle_set)
        >= 95 * len(shingle_set)
    ]
    with patch.multiple("starload.llm.shingles", MAX_FAN_OUT=fan_out, MAX_TASKS=tasks):
        candidates_df = build_candidate_sets(
            documents(spark, texts).repartition(5, "doc_id"), 3, 95
        )
    assert values(candidates_df.filter("size(shingles) > 0"), "doc_id") == expected


def test_large_near_duplicate_cluster_generates_few_candidate_pairs(spark):
    rng = random.Random(0)
    original = generate_words(rng, 200)
    rows = [
        (n, " ".join(apply_random_edits(rng, original, 1, generate_words(rng, 9))))
        for n in range(1, 1_501)
    ]
    rows += [
        (0, "Another text"),
        (0, "Another text"),
        (None, "No id"),
        (-1, None),
        (-2, None),
    ]

    find_candidates = jaccard._candidates
    candidate_dfs = []

    def record_candidates(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[-1]

    with patch.object(jaccard, "_candidates", record_candidates):
        deduped_df = drop_near_duplicates(documents(spark, rows))
    assert values(deduped_df, "doc_id") == [-2, -1, 0, 1] and deduped_df.columns[
        2:
    ] == list(CONFLICTING_COLUMNS)
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 10 * len(rows)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 2**32), st.integers(1, 150), st.integers(0, 30), st.integers(0, 30)
)
def test_similar_sets_share_signature_with_sufficient_overlap_bound(
    seed, overlap, only_a, only_b
):
    rng = random.Random(seed)
    memberships = rng.sample(
        ["ab"] * overlap + ["a"] * only_a + ["b"] * only_b, overlap + only_a + only_b
    )
    classes = sorted(rng.choices(range(rng.randrange(3), 3), k=len(memberships)))
    tokens = list(zip(memberships, (rng.getrandbits(63) for _ in memberships), classes))
    percent = 100 * overlap // len(memberships)

    def get_signatures(side: str) -> set[int]:
        _, hashes, token_classes = zip(*(token for token in tokens if side in token[0]))
        required_overlap = min_overlap(len(hashes), percent)
        return {
            signature
            for num_groups in group_counts(len(hashes), percent, classes=2)
            for signature, overlap_bound in prefix_signatures(
                hashes, token_classes, num_groups, required_overlap
            )
            if overlap_bound >= overlap
        }

    assert get_signatures("a") & get_signatures("b")
