"""Byte-pair encoding by forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Words are split at
all such boundaries, each distinct fragment is merged once, and the ids are concatenated.
The ``tokenizers`` package supplies only the normaliser and pre-tokenizer named in the file, since
their Unicode tables are part of a tokenizer's definition.
"""

import heapq
import json
import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fivestack.llm.kernels.ragged import (
    as_binary,
    flatten,
    dictionary_encode_rows,
    lengths_to_offsets,
)

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(b): b for b in _PRINTABLE_BYTES} | {
    chr(256 + n): b for n, b in enumerate(_NON_PRINTABLE_BYTES)
}
_FIRST_PLACEHOLDER = 256 + len(_NON_PRINTABLE_BYTES)

# Preprocessing steps that need no context across chunk boundaries, as (type, pattern).
_WORD_BY_WORD_STEPS = {
    ("NFC", None),
    ("NFD", None),
    ("Lowercase", None),
    ("ByteLevel", None),
    ("Replace", r"\s+"),
    ("Split", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"),
}
_WORD_DELIMITERS = " \n.,:;!?"
_LAST_BYTES_OF_SPACE = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
# Latin, Greek and Cyrillic letters, which those steps handle the same way in any position.
_PLAIN_LETTERS = [chr(code) for code in range(0x500) if chr(code).isalpha()]
_MAX_VECTORISED_LENGTH = 40
_REMOVED_TOKEN = -1


def _flatten_steps(component: dict | None) -> list[dict]:
    if component is None or component["type"] != "Sequence":
        return [component] if component else []
    children = component.get("normalizers", component.get("pretokenizers"))
    return [step for child in children for step in _flatten_steps(child)]


def _validate_tokenizer(definition: dict) -> None:
    model = definition["model"]
    steps = _flatten_steps(definition["normalizer"]) + _flatten_steps(
        definition["pre_tokenizer"]
    )
    step_kinds = {
        (step["type"], step.get("pattern", {}).get("Regex")) for step in steps
    }
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    requirements = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, unsupported_options)),
        "byte-level words": ("ByteLevel", None) in step_kinds
        and step_kinds <= _WORD_BY_WORD_STEPS,
        "a pattern that finds words": any(
            s.get("use_regex") or s.get("invert") for s in steps
        ),
        "no added prefix space": not any(
            step.get("add_prefix_space") for step in steps
        ),
        "no decoder but a byte-level one": all(
            step["type"] == "ByteLevel"
            for step in _flatten_steps(definition["decoder"])
        ),
        "literal special tokens without spaces or stops": not any(
            set(_WORD_DELIMITERS) & set(token["content"])
            or any(map(token.get, unsupported_flags))
            for token in definition["added_tokens"]
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {' and '.join(unmet)}")


def _is_chunk_boundary(prev_byte: int, byte: int) -> bool:
    """Return whether there is always a word boundary between these two bytes."""
    if byte == ord(" "):
        return prev_byte not in _LAST_BYTES_OF_SPACE
    return chr(byte) in _WORD_DELIMITERS and bytes([prev_byte]).isalpha()


def _concatenate(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build each row ``i`` by concatenating the lists at ``indices[offsets[i]:offsets[i + 1]]``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


def pack_ids(ids: pa.ListArray) -> pa.Array:
    """Pack each list of token ids into a binary value of little-endian uint32s."""
    return as_binary(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()).cast(
        pa.binary()
    )


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Unpack the output of ``pack_ids`` into lists of token ids."""
    data, offsets = flatten(packed)
    if (offsets % 4).any():
        raise ValueError("packed token ids must be four bytes each")
    return pa.ListArray.from_arrays(offsets // 4, data.view("<u4").astype(np.int32))


class Merges:
    """Ranked BPE merge rules. The lowest rank applies first, with ties resolved left to right."""

    def __init__(self, rules: np.ndarray):
        left_ids, right_ids, self._results = rules.T
        self._pairs = pd.Index(left_ids << 32 | right_ids)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge the symbols of each fragment until no rule applies."""
        merged = np.full(len(symbols), _REMOVED_TOKEN, np.int32)
        lengths = np.diff(offsets)
        self._merge_short(symbols, offsets[:-1], lengths, merged)
        if (long_indices := np.flatnonzero(lengths > _MAX_VECTORISED_LENGTH)).size:
            pair_to_rank = dict(zip(self._pairs.tolist(), range(len(self._pairs))))
            for start, end in zip(offsets[long_indices], offsets[long_indices + 1]):
                merged[start:end] = self._merge_long(
                    symbols[start:end].tolist(), pair_to_rank
                )
        is_token = merged != _REMOVED_TOKEN
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets], merged[is_token]
        )

    def _merge_short(self, symbols, starts, lengths, merged) -> None:
        """Merge short fragments in batches of equal length, writing the results to ``merged``.

        After each merge, a fragment moves to the batch for the next shorter length.
        """
        rows = np.empty((0, _MAX_VECTORISED_LENGTH), np.int64)
        row_offsets = np.empty(0, np.int64)
        for length in range(_MAX_VECTORISED_LENGTH, 0, -1):
            columns = np.arange(length)
            new_offsets = starts[lengths == length]
            rows = np.concatenate([rows, symbols[new_offsets[:, None] + columns]])
            row_offsets = np.concatenate([row_offsets, new_offsets])
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            # A pair without a rule has rank -1, which is the maximum when viewed as unsigned.
            ranks = np.full(rows.shape, -1)
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), merge_pos]
            done = best_ranks < 0
            merged[row_offsets[done, None] + columns] = rows[done]
            rows = rows[~done]
            row_offsets = row_offsets[~done]
            merge_pos = merge_pos[~done]
            rows[np.arange(len(rows)), merge_pos] = self._results[best_ranks[~done]]
            rows = rows[columns != merge_pos[:, None] + 1].reshape(
                len(rows), length - 1
            )

    def _merge_long(
        self, symbols: list[int], pair_to_rank: dict[int, int]
    ) -> list[int]:
        """Merge one fragment in O(n log n), marking consumed symbols with ``_REMOVED_TOKEN``."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_rank(pos: int) -> int | None:
            has_pair = (
                pos >= 0 and symbols[pos] != _REMOVED_TOKEN and next_pos[pos] < end
            )
            return (
                pair_to_rank.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if has_pair
                else None
            )

        heap = sorted(
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                symbols[pos], symbols[next_pos[pos]] = (
                    int(self._results[rank]),
                    _REMOVED_TOKEN,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for affected_pos in (prev_pos[pos], pos):
                    if (new_rank := get_rank(affected_pos)) is not None:
                        heapq.heappush(heap, (new_rank, affected_pos))
        return symbols


class Vocabulary:
    """A byte-level BPE tokenizer with an optional end-of-word suffix, loaded from JSON."""

    def __init__(self, definition_json: str):
        definition = json.loads(definition_json)
        _validate_tokenizer(definition)
        tokenizer = Tokenizer.from_str(definition_json)
        self._normalizer = tokenizer.normalizer
        self._word_splitter = tokenizer.pre_tokenizer
        self._chunk_starts = np.array(
            [_is_chunk_boundary(*divmod(pair, 256)) for pair in range(2**16)]
        )

        # Fast path: most chunks are one word of plain letters, which can be mapped per character.
        plain_letters = [
            letter
            for letter in _PLAIN_LETTERS
            if len(self._prepare(f" a{letter}a")) == 1
        ]
        self._plain_word = re.compile(f" ?[{''.join(plain_letters)}]+")
        self._plain_spelling = {
            ord(char): "".join(self._prepare(char)) for char in (" ", *plain_letters)
        }

        model = definition["model"]
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = Merges(np.array(rules, np.int64).reshape(-1, 3))

        # Represent a special token as a one-character placeholder word outside the byte alphabet.
        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._stand_ins = {
            token: chr(_FIRST_PLACEHOLDER + n) for n, token in enumerate(special_tokens)
        }
        special_patterns = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._inner_ids, self._final_ids = np.zeros(
            (2, _FIRST_PLACEHOLDER + len(special_tokens)), np.int32
        )
        for table, suffix in ((self._inner_ids, ""), (self._final_ids, word_suffix)):
            table[[*map(ord, _CHAR_TO_BYTE)]] = [
                vocab[char + suffix] for char in _CHAR_TO_BYTE
            ]
            table[_FIRST_PLACEHOLDER:] = list(special_tokens.values())

        self._joinable = np.zeros((len(self._inner_ids),) * 2, dtype=bool)
        bigrams = {
            pair
            for token in vocab
            for pair in pairwise(token.removesuffix(word_suffix))
        }
        for left_char, right_char in bigrams:
            if left_char in _CHAR_TO_BYTE and right_char in _CHAR_TO_BYTE:
                self._joinable[ord(left_char), ord(right_char)] = True

        self._separator = b"" if definition["decoder"] else b" "
        id_to_bytes = [None] * (max((vocab | special_tokens).values()) + 2)
        for token, token_id in (vocab | special_tokens).items():
            is_byte_level = definition["decoder"] and all(
                char in _CHAR_TO_BYTE for char in token
            )
            id_to_bytes[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )
        self._spellings = pa.array(id_to_bytes, pa.binary())

    def _prepare(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [word for word, _ in self._word_splitter.pre_tokenize_str(normalized)]

    def _words(self, chunks: pa.Array) -> tuple[list[str], list[int]]:
        """Pre-tokenize the chunks, returning byte-level words and each chunk's offset into them."""
        words, offsets = [], [0]
        for chunk in chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            if self._plain_word.fullmatch(chunk):
                words.append(chunk.translate(self._plain_spelling))
            else:
                for part in self._special.split(chunk):
                    placeholder = self._stand_ins.get(part)
                    words += [placeholder] if placeholder else self._prepare(part)
            offsets.append(len(words))
        return words, offsets

    def fragments(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split words into fragments at boundaries that no merge can cross.

        Returns each byte's token id, each fragment's byte offset and each word's fragment offset.
        """
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        symbols = self._inner_ids[code_points]
        word_ends = word_offsets[1:] - 1
        symbols[word_ends] = self._final_ids[code_points[word_ends]]
        is_boundary = np.ones(len(code_points) + 1, dtype=bool)
        is_boundary[1:-1] = ~self._joinable[code_points[:-1], code_points[1:]]
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return symbols, boundaries, np.searchsorted(boundaries, word_offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words, chunk_offsets = self._words(chunks)
        symbols, boundaries, word_offsets = self.fragments(words)
        fragment_indices, unique_fragments = dictionary_encode_rows(symbols, boundaries)
        data, offsets = flatten(unique_fragments)
        merged = self._merges.apply(
            data.view(symbols.dtype), offsets // symbols.itemsize
        )
        return _concatenate(merged, fragment_indices, word_offsets[chunk_offsets])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Texts are chunked, and each distinct chunk is encoded once."""
        data, offsets = flatten(texts)
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = self._chunk_starts[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_indices, unique_chunks = dictionary_encode_rows(data, boundaries)
        return _concatenate(
            self._encode_chunks(unique_chunks),
            chunk_indices,
            np.searchsorted(boundaries, offsets),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        tokens = self._spellings.take(np.minimum(flat_ids, len(self._spellings) - 1))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())
