"""Vectorised word tokenization for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from fivestack.llm.kernels.ragged import (
    flatten,
    dictionary_encode_rows,
    lengths_to_offsets,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts.

    Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``, where each code indexes into ``distinct``.
    """

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct token, stable across tasks."""
        tokens = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
        )


def split_words(
    texts: pa.Array, separators: bytes, *, symbols: bytes = b"", fold_case: bool = True
) -> TokenizedTexts:
    """Tokenize on ASCII ``separators``. Each run of non-separator ``symbols`` is its own token.

    Case folding applies only to A-Z.
    """
    data, offsets = flatten(texts)
    raw = data.tobytes().lower() if fold_case else data.tobytes()
    class_table = bytes(
        0 if byte in separators else 1 + (byte in symbols) for byte in range(256)
    )
    byte_classes = np.frombuffer(raw.translate(class_table), np.uint8)
    is_boundary = np.ones(len(byte_classes) + 1, dtype=bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    token_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    codes, vocabulary = dictionary_encode_rows(
        token_bytes, lengths_to_offsets(ends - starts)
    )
    return TokenizedTexts(codes, np.searchsorted(starts, offsets), vocabulary)
