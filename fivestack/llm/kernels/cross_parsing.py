"""Cross-entropy estimation by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases found in a language's reference text. Encoding a
phrase costs about log2(reference length) bits, which makes references of unequal size comparable.

Texts are split into windows of ``WINDOW`` bytes, so each vectorised step processes thousands of
windows. Phrases can span windows, so the counts match a single sequential parse of the whole text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import xxhash

from fivestack.llm.kernels.suffix_automaton import ROOT, SuffixAutomaton

WINDOW = 256
UNDETERMINED = "und"

_PADDING = b"\0"
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_RAW_BITS = 8
_WARMUP_LENGTH = 64


def normalise_letters(text: str) -> bytes:
    """Return lowercase UTF-8 with each run of ASCII non-letters collapsed to a single space.

    The result starts and ends with a space, or is empty if the text contains no letters.
    """
    if not any(map(str.isalpha, text)):
        return b""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""]
    )


def build_reference_text(texts: Sequence[str], max_bytes: int) -> bytes:
    """Concatenate distinct windows sampled round-robin from the texts, up to ``max_bytes``."""

    def get_shuffled_windows(normalised_text: bytes) -> list[bytes]:
        windows = (
            normalised_text[start : start + WINDOW]
            for start in range(0, len(normalised_text), WINDOW)
        )
        return sorted(windows, key=xxhash.xxh3_64_intdigest)

    rounds = zip_longest(
        *(get_shuffled_windows(normalise_letters(text)) for text in texts),
        fillvalue=b""
    )
    return b"".join(
        dict.fromkeys(window for round_windows in rounds for window in round_windows)
    )[:max_bytes]


def build_transitions(reference: bytes) -> np.ndarray:
    """Return the reference's suffix automaton transitions as ``(state, byte, next state)`` rows."""
    automaton = SuffixAutomaton()
    automaton.add(reference)
    rows = [
        (state, *transition)
        for state, transitions in enumerate(automaton.moves)
        for transition in transitions.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


@dataclass(frozen=True)
class LanguageModel:
    """A language's name, reference text length and suffix automaton transitions."""

    name: str
    reference_bytes: int
    moves: np.ndarray

    def _parser(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a byte-to-column lookup and a dense transition table for every state and byte.

        Each entry is twice the offset of the next state's row, plus 1 if the byte starts a phrase.
        Only one language's dense table is built at a time, to keep memory usage low.
        """
        states, symbols, next_states = self.moves.T
        alphabet = symbols[states == ROOT]
        width = len(alphabet) + 2
        byte_to_column = np.ones(256, np.int32)
        byte_to_column[ord(_PADDING)], byte_to_column[alphabet] = 0, np.arange(2, width)
        restart_row = np.concatenate(
            [[0, 1], 2 * width * next_states[states == ROOT] + 1]
        )
        table = np.tile(restart_row.astype(np.int32), next_states.max() + 1)
        table[states * width + byte_to_column[symbols]] = 2 * width * next_states + (
            states == ROOT
        )
        return byte_to_column, table

    def count_phrases(
        self, windows: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the longest-match phrases that start in each column of ``windows``.

        A window flagged in ``is_continuation`` starts in the previous window's final state. Greedy
        parses from different positions converge quickly, so that state is predicted from a short
        warm-up. A window is reparsed only if the prediction was wrong.
        """
        byte_to_column, table = self._parser()

        def parse_windows(
            states: np.ndarray, rows: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            n_phrases = np.zeros_like(states)
            for symbols in rows:
                entries = table.take(states + byte_to_column.take(symbols))
                states = entries >> 1
                n_phrases = n_phrases + (entries & 1)
            return states, n_phrases

        def parse_window(state: int, window: np.ndarray) -> tuple[int, int]:
            entries, n_phrases = memoryview(table), 0
            for column in byte_to_column.take(window).tolist():
                entry = entries[state + column]
                state = entry >> 1
                n_phrases = n_phrases + (entry & 1)
            return state, n_phrases

        predicted_states, _ = parse_windows(
            np.zeros(len(is_continuation), np.int32), windows[-_WARMUP_LENGTH:]
        )
        start_states = np.roll(predicted_states, 1) * is_continuation
        end_states, counts = parse_windows(start_states, windows)
        for idx in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                idx < len(start_states)
                and is_continuation[idx]
                and start_states[idx] != end_states[idx - 1]
            ):
                start_states[idx] = end_states[idx - 1]
                end_states[idx], counts[idx] = parse_window(
                    int(start_states[idx]), windows[:, idx]
                )
                idx += 1
        return counts


def phrase_counts(
    languages: Sequence[LanguageModel], normalised_texts: Sequence[bytes]
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per language."""
    window_counts = [-(-len(text) // WINDOW) for text in normalised_texts]
    padded = b"".join(
        text.ljust(n * WINDOW, _PADDING)
        for text, n in zip(normalised_texts, window_counts)
    )
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW).T.copy()
    text_indices = np.repeat(np.arange(len(normalised_texts)), window_counts)
    is_continuation = np.diff(text_indices, prepend=-1) == 0
    phrases_per_window = (
        language.count_phrases(windows, is_continuation) for language in languages
    )
    return np.column_stack(
        [
            np.bincount(text_indices, counts, len(normalised_texts))
            for counts in phrases_per_window
        ]
    )


def predict_languages(languages: Sequence[LanguageModel], texts: Sequence[str]) -> list:
    """Return each text's most likely language, its probability and cross entropy in bits per byte.

    Probabilities are normalised over all languages plus a raw-byte baseline, so a text that matches
    no language gets a low probability.
    """
    if not languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))]
    normalised_texts = [normalise_letters(text) for text in texts]
    lengths = np.array([len(text) for text in normalised_texts])
    bits = phrase_counts(languages, normalised_texts) * np.log2(
        [language.reference_bytes for language in languages]
    )
    bits_with_baseline = np.column_stack([bits, _RAW_BITS * lengths])
    likelihoods = np.exp2(
        bits_with_baseline.min(axis=1, keepdims=True) - bits_with_baseline
    )
    scores = np.where(
        lengths > 0, likelihoods[:, :-1].max(axis=1) / likelihoods.sum(axis=1), 0.0
    )
    predictions = zip(bits.argmin(axis=1), normalised_texts)
    names = [
        languages[best_idx].name if text else UNDETERMINED
        for best_idx, text in predictions
    ]
    return [names, scores, bits.min(axis=1) / np.maximum(lengths, 1)]
