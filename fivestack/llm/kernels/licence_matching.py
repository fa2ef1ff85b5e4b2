"""Licence text matching with a single word-level generalised suffix automaton.

Streaming a text through the automaton gives the longest indexed word sequence ending at each word.
Phrases must match in full. Template matches are chained, in template order, into spans that
tolerate filled-in placeholders, deletions and substitutions.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fivestack.llm.kernels.suffix_automaton import ROOT, SuffixAutomaton
from fivestack.llm.kernels.words import NOT_ALPHANUMERIC, split_words

MIN_MATCH = 3
MAX_GAP = 30

_FINDINGS = pa.list_(
    pa.struct(
        [
            ("first_word", pa.int64()),
            ("end_word", pa.int64()),
            ("label", pa.string()),
            ("is_phrase", pa.bool_()),
            ("covered_words", pa.int64()),
            ("coverage", pa.float64()),
        ]
    )
)


@dataclass(frozen=True, order=True)
class Finding:
    """A word span ``[first_word, end_word)`` that matches a phrase or template."""

    first_word: int
    end_word: int
    label: str
    is_phrase: bool
    covered_words: int
    coverage: float


def find_best_chains(
    matches: Sequence[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Return ``(covered_words, first_word, end)`` for the best chain ending at each match.

    Matches are ``(text_end, template_end, length)`` tuples in text order. A chain advances in both
    the text and the template, skips at most ``MAX_GAP`` text words between matches, and counts
    overlapping words once.
    """
    best_chains: list[tuple[int, int, int]] = []
    for end, template_end, length in matches:
        chain = (length, end - length, end)
        for prev_index in reversed(range(len(best_chains))):
            prev_end, prev_template_end, _ = matches[prev_index]
            if prev_end < end - length - MAX_GAP:
                break
            gain = min(length, end - prev_end, template_end - prev_template_end)
            if gain > 0:
                covered, first_word, _ = best_chains[prev_index]
                chain = max(chain, (covered + gain, first_word, end))
        best_chains.append(chain)
    return best_chains


def _resolve_overlaps(spans: list[Finding]) -> list[Finding]:
    """Greedily select spans by score, skipping any that are already at least half covered."""
    selected, used_words = [], set()
    for span in sorted(
        spans, key=lambda span: (-span.covered_words * span.coverage, span)
    ):
        words = range(span.first_word, span.end_word)
        if 2 * len(used_words.intersection(words)) < len(words):
            selected.append(span)
            used_words.update(words)
    return selected


class LicenceIndex:
    """The automaton of some ``(label, wording)`` phrases and templates."""

    def __init__(
        self, phrases: Sequence[tuple[str, str]], templates: Sequence[tuple[str, str]]
    ):
        entries = [*phrases, *templates]
        words = split_words(
            pa.array([text for _, text in entries], pa.string()), NOT_ALPHANUMERIC
        )
        self._vocabulary = words.distinct
        self._phrase_count = len(phrases)
        self._labels = [label for label, _ in entries]
        self._lengths = np.diff(words.offsets).tolist()
        min_lengths = [2] * len(phrases) + [MIN_MATCH] * len(templates)
        if any(
            length < min_length
            for length, min_length in zip(self._lengths, min_lengths)
        ):
            raise ValueError(f"a phrase needs 2 words and a template {MIN_MATCH}")

        sequences = [
            codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])
        ]
        self._automaton = SuffixAutomaton()
        for sequence in sequences:
            self._automaton.add(sequence)
        # Map each state to the (entry, end) of every occurrence of its word sequences.
        self._places = defaultdict(list)
        for entry, sequence in enumerate(sequences):
            for state, end in self._automaton.matching_statistics(sequence):
                for suffix in self._automaton.suffixes(state):
                    if suffix != ROOT:
                        self._places[suffix].append((entry, end))
        self._pairs = pa.array(np.unique(self._pair_codes(words.codes, words.offsets)))

    def _pair_codes(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode each bigram as an integer, negative for unknown words and at text boundaries."""
        codes = np.full(len(symbols) + 1, -1)
        codes[: len(symbols[1:])] = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
        codes[offsets - 1] = -1
        return codes

    def _stretches(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ``(start, end)`` for each run of indexed bigrams.

        Matches outside these ranges are at most one word long.
        """
        codes = self._pair_codes(symbols, offsets)
        is_known = codes >= 0
        is_known[is_known] = pc.is_in(codes[is_known], self._pairs).to_numpy(
            zero_copy_only=False
        )
        return np.flatnonzero(np.diff(is_known, prepend=False)).reshape(-1, 2) + (0, 1)

    def _matches(
        self, symbols: list[int], first_word: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(entry, end, entry_end, length)`` for each maximal match.

        Phrases must match in full, and template matches need at least ``MIN_MATCH`` words.
        """
        statistics = self._automaton.matching_statistics(symbols)
        prev_runs: dict[tuple[int, int], int] = {}
        for end, (state, match_length) in enumerate(
            [*statistics, (ROOT, 0)], first_word + 1
        ):
            runs: dict[tuple[int, int], int] = {}
            for suffix in self._automaton.suffixes(state):
                length = min(match_length, self._automaton.lengths[suffix])
                if length < 2:
                    break
                for occurrence in self._places[suffix]:
                    runs.setdefault(occurrence, length)
            for (entry, entry_end), length in prev_runs.items():
                min_length = (
                    self._lengths[entry] if entry < self._phrase_count else MIN_MATCH
                )
                if length >= min_length and (entry, entry_end + 1) not in runs:
                    yield entry, end - 1, entry_end, length
            prev_runs = runs

    def _findings(
        self, matches_by_entry: dict[int, list], min_coverage: float
    ) -> list[Finding]:
        phrases, spans = [], []
        for entry, matches in matches_by_entry.items():
            label, length = self._labels[entry], self._lengths[entry]
            if entry < self._phrase_count:
                phrases += [
                    Finding(end - n, end, label, True, n, 1.0) for end, _, n in matches
                ]
                continue
            for covered, start, end in find_best_chains(matches):
                if covered / length >= min_coverage:
                    spans.append(
                        Finding(start, end, label, False, covered, covered / length)
                    )
        return sorted(phrases + _resolve_overlaps(spans))

    def scan(self, texts: pa.Array, min_coverage: float) -> list:
        """Return the word count and sorted findings for each text."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        code_to_symbol = (
            pc.index_in(words.distinct, self._vocabulary).fill_null(-1).to_numpy()
        )
        symbols = code_to_symbol[words.codes]
        ranges = self._stretches(symbols, words.offsets)
        rows = np.searchsorted(words.offsets, ranges[:, 0], side="right") - 1
        first_words = ranges[:, 0] - words.offsets[rows]
        matches = [defaultdict(list) for _ in range(len(texts))]
        for row, first_word, start, end in np.column_stack(
            [rows, first_words, ranges]
        ).tolist():
            for entry, *match in self._matches(symbols[start:end].tolist(), first_word):
                matches[row][entry].append(match)
        findings = [
            list(map(asdict, self._findings(hits, min_coverage))) for hits in matches
        ]
        return [np.diff(words.offsets), pa.array(findings, _FINDINGS)]
