"""Encode and decode text with a pretrained BPE vocabulary. Neither operation needs a shuffle."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fivestack.llm.frames import sanitized_text, with_kernel_columns
from fivestack.llm.kernels.byte_pairs import Vocabulary, pack_ids, unpack_ids

DEFAULT_VOCABULARY = "word_bpe_49k.json"


def load_vocabulary(
    name: str = DEFAULT_VOCABULARY, folder: str | None = None
) -> Vocabulary:
    """Load a byte-level BPE definition from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Executors do not need the file: they receive its lookup tables, about 3 MB for 50,000 tokens.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    return Vocabulary(path.read_text(encoding="utf-8"))


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add the ``n_tokens`` and ``token_ids`` columns.

    No special tokens are inserted, and there is no truncation or padding. A special token that
    appears literally in the text is encoded as its id. The ids are an array or, if ``packed``,
    binary little-endian uint32 values suitable for memory mapping.

    Null and empty texts produce no tokens. Rows are encoded independently, so duplicates are kept
    and get identical ids, and empty input gives empty output. Existing columns with the output
    names are replaced; all others are preserved.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = vocabulary.encode(texts)
        return [ids.value_lengths().cast(pa.int64()), pack_ids(ids) if packed else ids]

    schema_ddl = f"n_tokens BIGINT, token_ids {'BINARY' if packed else 'ARRAY<INT>'}"
    return with_kernel_columns(docs_df, encode_batch, sanitized_text(), schema_ddl)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` (array or packed) into a ``decoded`` column, replacing any existing one.

    If the vocabulary defines no decoder, tokens are joined with spaces. A null list is treated as
    empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> list:
        return [
            vocabulary.decode(ids if pa.types.is_list(ids.type) else unpack_ids(ids))
        ]

    return with_kernel_columns(df, decode_batch, F.col("token_ids"), "decoded STRING")
