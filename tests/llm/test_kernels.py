"""Test shared kernel helpers against pure Python reference implementations."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fivestack.llm.kernels import ragged
from fivestack.llm.kernels.suffix_automaton import SuffixAutomaton
from fivestack.llm.kernels.words import WHITE_SPACE, split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB É\t\x00\xa0!")))
def test_split_words_matches_regex(texts):
    words = split_words(
        pa.array(["sliced off", *texts], pa.string())[1:], WHITE_SPACE, symbols=b"!"
    )
    decoded_words = words.distinct.take(words.codes).to_pylist()
    expected = [
        re.findall(rb"!+|[^\s!]+", (text or "").encode().lower()) for text in texts
    ]
    assert [
        decoded_words[start:end] for start, end in pairwise(words.offsets)
    ] == expected


def test_slices_are_bounded_without_splitting_long_texts():
    half_slice = "x" * (ragged.SLICE_LENGTH // 2)
    texts = pa.array([half_slice, None, half_slice, "y", half_slice * 3, "z"])
    assert [len(text_slice) for text_slice in ragged.slices(texts)] == [3, 1, 1, 1]


@given(st.lists(st.text("abc"), max_size=4), st.text("abcd"))
def test_matching_statistics_return_longest_matching_suffixes(references, text):
    automaton = SuffixAutomaton()
    for sequence in references:
        automaton.add(sequence.encode())
    expected = [
        max(
            (
                n
                for n in range(end + 1)
                if any(text[end - n : end] in ref for ref in references)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.matching_statistics(text.encode())
    ] == expected
