"""Approximate multi-pattern string matching with an edit budget per pattern.

A pattern that allows k edits is split into k + 1 pieces. Any match leaves at least one piece
intact, so an Aho-Corasick automaton over all pieces finds every candidate position. Most candidates
are false positives, so they are verified in two stages (Navarro and Baeza-Yates, IPL 1999) with
Myers' bit-parallel edit distance (JACM 1999): first vectorized over all hits on a section that fits
in one machine word, then on the full pattern for the few that remain. A shared-trigram prefilter
(Jokinen and Ukkonen, MFCS 1991) first discards hits that cannot pass. No stage produces false
negatives.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice, pairwise
from typing import TypeVar

import ahocorasick
import numpy as np

from starload.llm.ragged import Ragged, balanced_slices, prefix_sums

Bits = TypeVar("Bits", int, np.ndarray)

SECTION_CHARS = 64
# Sections compare code points modulo this value. Collisions only let more candidates through.
RESIDUES = 128
HITS_PER_STEP = 2**14


class PatternMatcher:
    """Matches each of ``patterns`` within its edit budget, which must be less than its length."""

    def __init__(self, patterns: Sequence[str], budgets: Sequence[int]) -> None:
        self._patterns, self._budgets = patterns, budgets
        postings = defaultdict(list)
        pieces = []
        sections = []
        for pattern_idx, (pattern, budget) in enumerate(
            zip(patterns, budgets, strict=True)
        ):
            for bounds in _sections(len(pattern), budget):
                for start, end in pairwise(bounds):
                    postings[pattern[start:end]].append(len(pieces))
                    pieces.append((len(sections), end))
                # Pigeonhole principle: in any match, some section has fewer edits than pieces.
                length = min(bounds[-1] - bounds[0], SECTION_CHARS)
                section_budget = len(bounds) - 2
                sections.append((pattern_idx, bounds[0], length, section_budget))

        self._uses = Ragged.of_rows(list(postings.values()), np.int64)
        self._pieces = np.array(pieces)
        self._sections = np.array(sections)
        self._section_masks = np.zeros((len(sections), RESIDUES), np.uint64)
        self._section_trigrams = np.zeros((len(sections), 256), bool)
        for section_idx, (pattern_idx, start, length, _) in enumerate(sections):
            section = patterns[pattern_idx][start : start + length]
            masks = self._section_masks[section_idx]
            for character, mask in _build_pattern_masks(section).items():
                masks[ord(character) % RESIDUES] |= np.uint64(mask)
            self._section_trigrams[
                section_idx, _hash_trigrams(_char_residues(section))
            ] = True

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_idx, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_idx)
        self._automaton.make_automaton()

    def find(self, texts: Sequence[str]) -> list[dict[int, int]]:
        """Return a mapping from matched pattern index to minimum edit distance for each text."""
        joined = "".join(texts)
        bounds = prefix_sums(np.array([len(text) for text in texts], int))
        candidates = defaultdict(set)
        for hit_ends, pattern_indices, starts in self._likely_places(joined):
            rows = np.searchsorted(bounds, hit_ends) - 1
            for row, pattern_idx, start in np.stack(
                [rows, pattern_indices, starts - bounds[rows]], 1
            ).tolist():
                candidates[row, pattern_idx].add(start)

        matches = [{} for _ in texts]
        for (row, pattern_idx), starts in sorted(candidates.items()):
            pattern, budget = self._patterns[pattern_idx], self._budgets[pattern_idx]
            spans = (
                (start - budget, start + len(pattern) + budget)
                for start in sorted(starts)
            )
            edits = min(
                min_edit_distance(pattern, texts[row][span])
                for span in _merge_spans(spans)
            )
            if edits <= budget:
                matches[row][pattern_idx] = edits
        return matches

    def _likely_places(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (hit ends, pattern indices, pattern starts) for hits whose section matches."""
        residues = _char_residues(text)
        trigrams = _hash_trigrams(np.pad(residues, (0, 2)))
        hits = chain.from_iterable(self._automaton.iter(text))
        while len(hit_batch := np.fromiter(islice(hits, 2 * HITS_PER_STEP), np.int64)):
            last_indices, hit_pieces = hit_batch.reshape(-1, 2).T
            for hit_slice in balanced_slices(
                self._uses.lengths[hit_pieces], HITS_PER_STEP
            ):
                postings = self._uses.take(hit_pieces[hit_slice])
                ends = np.repeat(last_indices[hit_slice] + 1, postings.lengths)
                sections, piece_ends = self._pieces[postings.values].T
                is_candidate = self._share_trigrams(
                    trigrams, sections, ends - piece_ends
                )
                if not is_candidate.any():
                    continue
                ends, sections, piece_ends = (
                    ends[is_candidate],
                    sections[is_candidate],
                    piece_ends[is_candidate],
                )
                pattern_indices, offsets, lengths, budgets = self._sections[sections].T

                window_starts = ends - piece_ends + offsets - budgets
                match_masks = (
                    self._section_masks[
                        sections, residues.take(window_starts + i, mode="clip")
                    ]
                    for i in range((lengths + 2 * budgets).max())
                )
                is_match = (
                    reduce(np.minimum, myers(match_masks, lengths.astype(np.uint64)))
                    <= budgets
                )
                yield ends[is_match], pattern_indices[is_match], (ends - piece_ends)[
                    is_match
                ]

    def _share_trigrams(
        self, trigrams: np.ndarray, sections: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Check that each candidate has its section's trigrams, allowing three missing per edit."""
        _, offsets, lengths, budgets = self._sections[sections].T
        window_starts = starts + offsets - budgets
        widths = lengths + 2 * budgets - 2
        row_offsets = sections * self._section_trigrams.shape[1]
        shared_counts = np.zeros(len(sections), np.uint8)
        for i in range(widths.max()):
            hashes = trigrams.take(window_starts + i, mode="clip")
            shared_counts += self._section_trigrams.take(row_offsets + hashes) & (
                i < widths
            )
        return shared_counts >= lengths - 2 - 3 * budgets


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance from a non-empty pattern to any substring of text."""
    if pattern in text:
        return 0
    masks = _build_pattern_masks(pattern)
    match_masks = (masks.get(character, 0) for character in text)
    return min(myers(match_masks, len(pattern)), default=len(pattern))


def myers(match_masks: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    Each match mask has a bit set wherever the pattern contains that text character. Python integers
    support a pattern of any ``length``; arrays of 64-bit words process many short patterns at once.
    """
    high_bit = 1 << (length - 1)
    v_pos = full_mask = high_bit | (high_bit - 1)
    v_neg, distance = 0, length
    for match_mask in match_masks:
        x_v = match_mask | v_neg
        x_h = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos, h_neg = v_neg | ~(x_h | v_pos), v_pos & x_h
        distance = distance + (h_pos & high_bit != 0) - (h_neg & high_bit != 0)
        h_pos = h_pos << 1
        v_pos = (h_neg << 1 | ~(x_v | h_pos)) & full_mask
        v_neg = h_pos & x_v
        yield distance


def _sections(length: int, budget: int) -> Iterator[list[int]]:
    """Return the boundaries of ``budget`` + 1 pieces, grouped by how many fit in a section."""
    num_pieces = budget + 1
    piece_bounds = [length * i // num_pieces for i in range(num_pieces + 1)]
    pieces_per_section = max(SECTION_CHARS // -(-length // num_pieces), 1)
    num_sections = -(-num_pieces // pieces_per_section)
    section_bounds = [num_pieces * i // num_sections for i in range(num_sections + 1)]
    return (piece_bounds[first : last + 1] for first, last in pairwise(section_bounds))


def _char_residues(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), "<u4") % RESIDUES).astype(np.uint8)


def _hash_trigrams(residues: np.ndarray) -> np.ndarray:
    """Return a one-byte hash of each character trigram."""
    return residues[:-2] * 169 + residues[1:-1] * 29 + residues[2:]


def _build_pattern_masks(pattern: str) -> dict[str, int]:
    masks = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    return masks


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[slice]:
    """Merge sorted, equal-length spans where they overlap, so no character is scanned twice."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1].stop:
            start = merged.pop().start
        merged.append(slice(max(start, 0), max(end, 0)))
    return merged
