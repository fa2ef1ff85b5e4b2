"""Random indexing word vectors (Kanerva, Kristoferson and Holst, 2000) and pooled text features.

Every word has a sparse random index vector. Its context vector is the sum of the index vectors of
all co-occurring words, each rotated by its relative position to encode word order. Words are hashed
into a fixed number of slots, which bounds the table size regardless of vocabulary size.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fivestack.llm.kernels.ragged import offsets_to_row_indices, slices
from fivestack.llm.kernels.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words

SLOTS = 2**15
DIMENSIONS = 64
WINDOW = 2
STRIPES = 1024
STRIPE_COLUMNS = "stripe BIGINT, sums BINARY"
POOL_SIZES = (DIMENSIONS, DIMENSIONS, 1, 1, 1)

_WORDS_PER_BATCH = 4096
_PRIOR_WORDS = 16


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions of the +1 and -1 entries in each slot's index vector."""
    rng = np.random.RandomState(0)
    positive_dims = rng.randint(DIMENSIONS, size=SLOTS)
    negative_dims = (
        positive_dims + rng.randint(1, DIMENSIONS, size=SLOTS)
    ) % DIMENSIONS
    return positive_dims.astype(np.uint8), negative_dims.astype(np.uint8)


def _hash_words_to_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of each word and the offsets of each text.

    Case and punctuation are preserved because they are quality signals.
    """
    words = split_words(texts, WHITE_SPACE, symbols=NOT_ALPHANUMERIC, fold_case=False)
    return (words.distinct_hashes() % SLOTS).astype(np.intp)[words.codes], words.offsets


def _stripes_to_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    sums = pa.array([values.tobytes() for values in stripes.values()], pa.binary())
    return pa.record_batch(
        {"stripe": pa.array(list(stripes), pa.int64()), "sums": sums}
    )


def context_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one partition's context vectors, split into stripes for independent aggregation."""
    sums = np.zeros(SLOTS * DIMENSIONS, np.int64)
    signed_dimensions = list(zip((1, -1), index_vectors()))
    for texts in (texts for batch in batches for texts in slices(batch["text"])):
        slots, offsets = _hash_words_to_slots(texts)
        row_indices = offsets_to_row_indices(offsets)
        for distance in range(1, WINDOW + 1):
            is_same_text = row_indices[distance:] == row_indices[:-distance]
            left = slots[:-distance][is_same_text]
            right = slots[distance:][is_same_text]
            for word, ctx, shift in (
                (left, right, distance),
                (right, left, DIMENSIONS - distance),
            ):
                row_starts = word * DIMENSIONS
                for sign, dimensions in signed_dimensions:
                    np.add.at(
                        sums,
                        row_starts + ((dimensions + shift) % DIMENSIONS)[ctx],
                        sign,
                    )
    stripes = enumerate(sums.reshape(STRIPES, -1))
    yield _stripes_to_batch(
        {stripe: values for stripe, values in stripes if values.any()}
    )


def _sum_stripes(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, sums in zip(batch["stripe"].to_pylist(), batch["sums"]):
            totals[stripe] = totals.get(stripe, 0) + np.frombuffer(
                sums.as_buffer(), np.int64
            )
    return totals


def add_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial stripe sums from multiple tasks in one streaming pass."""
    yield _stripes_to_batch(_sum_stripes(batches))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def word_vectors(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Build a unit vector per slot from its equally weighted context and index vectors.

    The index vector distinguishes words that share the same contexts or were never observed.
    """
    contexts = np.zeros((STRIPES, SLOTS * DIMENSIONS // STRIPES), np.float32)
    for stripe, sums in _sum_stripes(batches).items():
        contexts[stripe] = sums
    vectors = _l2_normalise(contexts.reshape(SLOTS, DIMENSIONS))
    for sign, dimensions in zip((1, -1), index_vectors()):
        vectors[np.arange(SLOTS), dimensions] += sign * 0.5**0.5
    return _l2_normalise(vectors)


def pool(vectors: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated pooled features and word count of each text.

    The features are the mean and standard deviation of the word vectors, the norm of the mean, the
    mean cosine similarity of adjacent words, and the log word count. Means are shrunk towards zero
    with a pseudocount, so sampling noise does not give very short texts extreme values.
    """
    slots, offsets = _hash_words_to_slots(texts)
    sums, sum_squares = np.zeros((2, len(texts), DIMENSIONS))
    similarity_sums = np.zeros(len(texts))
    for row, (text_start, end) in enumerate(pairwise(offsets.tolist())):
        for start in range(text_start, end, _WORDS_PER_BATCH):
            window = vectors.take(
                slots[start : min(start + _WORDS_PER_BATCH + 1, end)], axis=0
            )
            batch = window[:_WORDS_PER_BATCH]
            sums[row] += np.einsum("ij->j", batch)
            sum_squares[row] += np.einsum("ij,ij->j", batch, batch)
            similarity_sums[row] += np.einsum("ij,ij->", window[1:], window[:-1])
    counts = np.diff(offsets)
    smoothed_counts = (counts + _PRIOR_WORDS)[:, None]
    means = sums / smoothed_counts
    mean_squares = (sum_squares + _PRIOR_WORDS / DIMENSIONS) / smoothed_counts
    features = [
        means,
        np.sqrt(np.maximum(mean_squares - means**2, 0)),
        np.linalg.norm(means, axis=1),
        similarity_sums[:, None] / smoothed_counts,
        np.log1p(counts),
    ]
    return np.column_stack(features).astype(np.float32), counts
