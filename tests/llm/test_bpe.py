"""Test that forced-boundary BPE encoding and decoding match the tokenizers package exactly."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fivestack.llm import bpe
from fivestack.llm.kernels.byte_pairs import Vocabulary
from tests.compare import collect_tuples
from tests.llm.corpus import TEXTS_SCHEMA, create_df, prose

EDGE_CASE_FRAGMENTS = [
    *"aZ é'É.,!?\n\t\x00\x1c\x85\xa0 　̸́İΣςßǅ½7漢한😀<|=",
    *(
        "  ",
        "'s",
        "'LL",
        " the",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.load_vocabulary(request.param), Tokenizer.from_file(str(path))


def expected_ids(tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_tokenizers_match(tokenizer_pair, texts) -> None:
    vocabulary, tokenizer = tokenizer_pair
    actual = vocabulary.encode(pa.array(texts, pa.string()))
    expected = expected_ids(tokenizer, texts)
    assert actual.to_pylist() == expected
    assert vocabulary.decode(actual).to_pylist() == [
        tokenizer.decode(ids, False) for ids in expected
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(), max_size=30).map(
            "".join
        ),
        max_size=5,
    )
)
def test_matches_reference_on_arbitrary_text(both, texts):
    assert_tokenizers_match(both, texts)


def test_matches_reference_on_random_characters_and_long_words(both):
    rng = random.Random(1)
    chars = [chr(code) for code in range(0x20, 0x600)]
    texts = [" ".join("".join(rng.choices(chars, k=4)) for _ in range(10_000))]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=20_000)),
        "".join(rng.choices("etaoin", k=20_000)),
    ]
    assert_tokenizers_match(
        both, [*texts, "a" * 30_001, "!" * 40, "!" * 41, " " * 500 + "x"]
    )


def test_splits_words_at_byte_pairs_absent_from_vocabulary(both):
    vocabulary, tokenizer = both
    assert not any("q~" in token or "~q" in token for token in tokenizer.get_vocab())
    _, fragment_offsets, word_offsets = vocabulary.fragments(["iraq~quiz", "the"])
    assert fragment_offsets.tolist() == [0, 4, 5, 9, 12] and word_offsets.tolist() == [
        0,
        3,
        4,
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_handles_edge_case_rows_and_column_name_collisions(spark, both, packed):
    vocabulary, tokenizer = both
    texts = [
        None,
        "",
        " ",
        "Twice.",
        "Twice.",
        prose(random.Random(2), 2000, "bb") * 20,
    ]
    docs_df = create_df(
        spark,
        f"{TEXTS_SCHEMA}, token_ids INT, decoded INT",
        [(*r, 1, 2) for r in enumerate(texts)],
    )
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary, packed), vocabulary).drop(
        "text"
    )
    for row, ids in zip(
        sorted(collect_tuples(result_df)), expected_ids(tokenizer, texts), strict=True
    ):
        stored_ids = struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        assert row[1:] == (len(ids), stored_ids, tokenizer.decode(ids, False))
    assert bpe.encode(docs_df.limit(0), vocabulary, packed).count() == 0


def test_decode_handles_null_unknown_and_incomplete_ids(spark, both):
    vocabulary, tokenizer = both
    tokens_df = create_df(
        spark,
        "n INT, token_ids ARRAY<INT>",
        [(0, None), (1, [64, None, -1, 10**6, 127])],
    )
    actual = sorted(
        collect_tuples(bpe.decode(tokens_df, vocabulary).select("n", "decoded"))
    )
    assert actual == [(0, ""), (1, tokenizer.decode([64, 127], False))]


def test_rejects_unsupported_tokenizer_definition():
    definition = Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY).read_text()
    with pytest.raises(ValueError, match="byte-level words"):
        Vocabulary(definition.replace('"NFC"', '"NFKC"'))
