"""Test language identification on held-out data and against a reference greedy parser."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fivestack.llm import language
from fivestack.llm.kernels import cross_parsing
from tests.compare import collect_tuples
from tests.llm.corpus import SYLLABLES, create_df, prose

EXAMPLES_SCHEMA = "lang STRING, text STRING"


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(1)
    rows = [
        (lang, prose(rng, 60, lang)) for lang in ["aa"] * 200 + ["bb"] * 30 + ["cc"] * 4
    ]
    edge_cases = [(None, "unlabelled"), ("dd", None), ("dd", "123")] + [rows[-1]] * 50
    return language.fit_languages(create_df(spark, EXAMPLES_SCHEMA, rows + edge_cases))


def test_identifies_held_out_texts_despite_class_imbalance(spark, languages):
    rng = random.Random(2)
    docs_df = create_df(
        spark,
        EXAMPLES_SCHEMA,
        [(lang, prose(rng, 8, lang)) for lang in [*SYLLABLES] * 50],
    )
    assert [model.name for model in languages] == ["aa", "bb", "cc"]
    predictions_df = language.identify_languages(docs_df, languages)
    assert predictions_df.filter("lang = lang_pred AND score > 0.9").count() == 150


def test_handles_edge_case_rows_and_column_name_collisions(spark, languages):
    rng = random.Random(3)
    mixed_language_text = prose(rng, 2000, "aa") + prose(rng, 500, "bb") * 600
    texts = [
        None,
        "",
        "12 + 3 ½ €",
        "漢字だけの文章" * 9,
        mixed_language_text,
        "einung",
        "einung",
    ]
    docs_df = create_df(
        spark,
        "n INT, text STRING, score STRING",
        [(*row, "x") for row in enumerate(texts)],
    )
    rows = sorted(
        collect_tuples(
            language.identify_languages(docs_df, languages).select(
                "n", "lang_pred", "score"
            )
        )
    )
    assert [row[1:] for row in rows[:3]] == [("und", 0.0)] * 3
    assert rows[3][1] in SYLLABLES and rows[3][2] < 0.01
    assert rows[4][1:] == ("bb", 1.0) and rows[5][1:] == rows[6][1:]


def test_breaks_ties_by_language_order_and_caps_sample_size(spark):
    rng = random.Random(4)
    texts = [prose(rng) for _ in range(9)]
    docs_df = create_df(
        spark,
        EXAMPLES_SCHEMA,
        [(lang, text) for lang in ("yy", "xx") for text in texts],
    )
    tied_models = language.fit_languages(
        docs_df, rows_per_language=3, reference_bytes=1000
    )
    assert [model.reference_bytes for model in tied_models] == [1000, 1000]
    predictions_df = language.identify_languages(docs_df, tied_models).select(
        "lang_pred", "score"
    )
    assert set(collect_tuples(predictions_df)) == {("xx", 0.5)}


def test_predicts_undetermined_without_training_data(spark, languages):
    empty_df = create_df(spark, EXAMPLES_SCHEMA, [])
    assert language.fit_languages(empty_df) == []
    docs_df = create_df(spark, EXAMPLES_SCHEMA, [("aa", "ta")])
    assert language.identify_languages(docs_df, []).first().lang_pred == "und"
    assert language.identify_languages(empty_df, languages).count() == 0


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, max_examples=60)
@given(st.text("ab é", min_size=1), st.lists(st.text("abc é"), min_size=1, max_size=4))
def test_phrase_counts_match_greedy_parser(reference, texts):
    reference, texts = reference.encode(), [text.encode() * 30 for text in texts]
    model = cross_parsing.LanguageModel(
        "aa", len(reference), cross_parsing.build_transitions(reference)
    )
    counts = cross_parsing.phrase_counts([model], texts)[:, 0]
    assert counts.tolist() == [count_greedy_phrases(text, reference) for text in texts]


@pytest.mark.parametrize(
    "reference", [b"a" * 7, b"a" * 1000, b"ab" * 50 + b"c"], ids=len
)
def test_phrases_span_windows_when_parses_never_synchronise(reference):
    texts = [b"a" * 5000, b"", b"a" * 2 * cross_parsing.WINDOW, b"ab" * 2000, b"a"]
    model = cross_parsing.LanguageModel(
        "aa", len(reference), cross_parsing.build_transitions(reference)
    )
    counts = cross_parsing.phrase_counts([model], texts)[:, 0]
    assert counts.tolist() == [count_greedy_phrases(text, reference) for text in texts]
