"""Ragged array utilities for variable-length rows stored as flat values and row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_LENGTH = 2**20


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def slices(rows: pa.Array) -> Iterator[pa.Array]:
    """Split a text or list array into slices of up to ``SLICE_LENGTH`` bytes or elements.

    A row over the limit is yielded intact as its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(rows.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(rows).fill_null(0).to_numpy())
    start = 0
    while start < len(rows):
        max_stop = (
            np.searchsorted(offsets, offsets[start] + SLICE_LENGTH, side="right") - 1
        )
        stop = max(start + 1, int(max_stop))
        yield rows[start:stop]
        start = stop


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of the texts, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View each row as one binary value, without copying contiguous input."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the rows, returning each row's code and the distinct rows as bytes."""
    encoded = as_binary(values, offsets).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary
