"""Shingle sets, b-bit MinHash signatures (Li and Koenig, 2010), and multi-index hashing keys.

A signature has ``CHUNKS`` chunks of ``CHUNK_LENGTH`` 8-bit symbols. If two signatures are within
Hamming distance ``RADIUS``, then by the pigeonhole principle some chunk differs in at most one
symbol (Norouzi, Punjani and Fleet, 2012). Masking each symbol of each chunk in turn covers every
position of that mismatch, so such signatures are guaranteed to share a key.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from fivestack.llm.kernels.ragged import (
    as_binary,
    flatten,
    dictionary_encode_rows,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from fivestack.llm.kernels.words import WHITE_SPACE, split_words

CHUNKS = 32
CHUNK_LENGTH = 6
SYMBOLS = CHUNKS * CHUNK_LENGTH
RADIUS = 2 * CHUNKS - 1

# Task-local status of a key: its only occurrence, the first of several, or a later duplicate.
ALONE, FIRST, AGAIN = range(3)

_SHINGLES_PER_BATCH = 1024


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so every output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, stored for text ``i`` in ``codes[offsets[i]:offsets[i + 1]]``.

    Codes are collision-free but local to these texts. ``hashes[code]`` is stable across tasks.
    """

    codes: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles. A shorter non-empty text is one shingle."""
    words = split_words(texts, WHITE_SPACE)
    word_counts = np.diff(words.offsets)
    offsets = lengths_to_offsets(np.maximum(word_counts - width + 1, word_counts > 0))
    row_indices = offsets_to_row_indices(offsets)
    starts = np.arange(offsets[-1]) + (words.offsets - offsets)[row_indices]
    word_codes = np.append(words.codes, np.zeros(width, np.int32))
    shingles = np.lib.stride_tricks.sliding_window_view(word_codes, width)[starts]
    for short_row in np.flatnonzero((word_counts > 0) & (word_counts < width)):
        shingles[offsets[short_row], word_counts[short_row] :] = len(words.distinct)
    codes, distinct = dictionary_encode_rows(
        shingles.ravel(), np.arange(len(shingles) + 1) * width
    )

    word_hashes = np.append(words.distinct_hashes(), np.uint64(0))
    hashes = np.zeros(len(distinct), np.uint64)
    for column in flatten(distinct)[0].view(np.int32).reshape(-1, width).T:
        hashes = _mix64(hashes + word_hashes[column])

    packed_keys = np.sort(row_indices << 32 | codes)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    set_offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32)
    return ShingleSets(packed_keys & 0xFFFFFFFF, set_offsets, hashes)


def sketch(texts: pa.Array, width: int) -> list:
    """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
    sets = build_shingle_sets(texts, width)
    multipliers = (
        _mix64(np.arange(1, SYMBOLS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.full((len(texts), SYMBOLS), 2**32 - 1, np.uint32)
    digests = []
    for row_min_hashes, (start, end) in zip(
        min_hashes, pairwise(sets.offsets.tolist())
    ):
        hashes = np.sort(sets.hashes[sets.codes[start:end]])
        digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
        for i in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = (
                hashes[i : i + _SHINGLES_PER_BATCH, None].astype(np.uint32)
                * multipliers
            )
            np.minimum(row_min_hashes, permuted.min(axis=0), out=row_min_hashes)
    symbols = _mix64(min_hashes.astype(np.uint64)).astype(np.uint8)
    signatures = as_binary(symbols.ravel(), np.arange(len(texts) + 1) * SYMBOLS)
    return [
        np.diff(sets.offsets),
        pa.array(digests, pa.binary()),
        signatures.cast(pa.binary()),
    ]


def _symbols(signatures: pa.Array) -> np.ndarray:
    return flatten(signatures)[0].reshape(-1, SYMBOLS)


def index_keys(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the index keys of all signatures, one array per symbol position.

    A key packs the position together with its chunk, with the symbol at that position masked out.
    """
    shifts = 8 * np.arange(CHUNK_LENGTH)
    for start in range(0, SYMBOLS, CHUNK_LENGTH):
        chunks = (
            symbols[:, start : start + CHUNK_LENGTH].astype(np.int64) << shifts
        ).sum(axis=1)
        for position, shift in enumerate(shifts, start):
            yield position << 8 * CHUNK_LENGTH | chunks & ~(0xFF << shift)


def postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a ``(group, node, company)`` posting for each key of each ``(node, signature)`` row.

    ``company`` is the key's duplicate status within the batch: ``ALONE``, ``FIRST`` or ``AGAIN``.
    """
    for batch in batches:
        for keys in index_keys(_symbols(batch["signature"])):
            series = pd.Series(keys)
            flags = (
                series.duplicated(keep=False).to_numpy(np.int8)
                + series.duplicated().to_numpy()
            )
            yield pa.record_batch(
                {"group": keys, "node": batch["node"], "company": flags}
            )


class HammingMatcher:
    """Match candidate signatures that differ from a given row's in at most ``RADIUS`` symbols."""

    def __init__(self, signatures: pa.Array):
        self._symbols = _symbols(signatures)

    def __call__(self, row: int, candidates: np.ndarray) -> np.ndarray:
        mismatches = self._symbols[candidates] != self._symbols[row]
        return np.bitwise_count(mismatches.view(np.uint64)).sum(axis=1) <= RADIUS


class JaccardMatcher:
    """Match candidate texts whose exact Jaccard similarity to a row is at least ``percent``."""

    def __init__(self, texts: pa.Array, width: int, percent: int):
        sets = build_shingle_sets(texts, width)
        self._sets = pa.LargeListArray.from_arrays(sets.offsets, sets.codes)
        self._is_own = np.zeros(len(sets.hashes), dtype=bool)
        self._percent = percent

    def __call__(self, row: int, candidates: np.ndarray) -> np.ndarray:
        query_set = self._sets[row].values.to_numpy()
        others = self._sets.take(candidates)
        offsets = others.offsets.to_numpy()
        self._is_own[query_set] = True
        overlap = np.diff(
            lengths_to_offsets(self._is_own.take(others.values.to_numpy()))[offsets]
        )
        self._is_own[query_set] = False
        return 100 * overlap >= self._percent * (
            len(query_set) + np.diff(offsets) - overlap
        )
