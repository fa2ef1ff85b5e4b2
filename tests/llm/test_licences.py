"""Test licence scanning against a naive search and on deliberately modified notices."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fivestack.llm import licences
from fivestack.llm.kernels.licence_matching import MAX_GAP, LicenceIndex
from fivestack.llm.licence_texts import PHRASES, TEMPLATES
from tests.compare import collect_tuples
from tests.llm.corpus import TEXTS_SCHEMA, create_df, prose

INDEX = LicenceIndex(PHRASES, TEMPLATES)
WORDS = "MIT mit Apache license LICENSE licenses General public GNU the under é lesser 2".split()


def words_of(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def findings(text: str, is_phrase: bool, index=INDEX) -> list[dict]:
    all_findings = index.scan(pa.array([text]), licences.MIN_COVERAGE)[1][0].as_py()
    return [finding for finding in all_findings if finding["is_phrase"] == is_phrase]


@settings(deadline=None, max_examples=50)
@given(st.randoms(use_true_random=True))
def test_phrase_findings_match_naive_search(rng):
    separators = [" ", " ", "-", "_\n", "\xa0"]
    sizes = [0, 1, 900, 2, 900]
    texts = [
        "".join(rng.choice(WORDS) + rng.choice(separators) for _ in range(n))
        for n in sizes
    ]
    word_counts, all_findings = INDEX.scan(pa.array(texts), licences.MIN_COVERAGE)
    for words, word_count, matches in zip(
        map(words_of, texts), word_counts, all_findings.to_pylist()
    ):
        expected = [
            (start, label)
            for start in range(len(words))
            for label, phrase in PHRASES
            if words[start : start + len(phrase.split())] == phrase.lower().split()
        ]
        assert word_count == len(words)
        assert [
            (match["first_word"], match["label"])
            for match in matches
            if match["is_phrase"]
        ] == expected


def test_finds_overlapping_phrases():
    index = LicenceIndex([("x", "a a"), ("y", "a a b")], [])
    actual = [
        (match["first_word"], match["label"])
        for match in findings("a a a b", True, index)
    ]
    assert actual == [(0, "x"), (1, "x"), (1, "y")]


@pytest.mark.parametrize(
    "label, wording", TEMPLATES, ids=[label for label, _ in TEMPLATES]
)
def test_distinguishes_similar_templates(label, wording):
    (match,) = findings(f"one two {wording} three", False)
    word_count = len(words_of(wording))
    assert tuple(match.values()) == (2, 2 + word_count, label, False, word_count, 1.0)


def test_chains_matches_across_edits_only_in_order_and_within_max_gap():
    words = words_of(dict(TEMPLATES)["mit"])
    edited_words = (
        words[:10] + ["acme"] * 5 + words[10:30] + ["typo"] + words[31:60] + words[64:]
    )
    (edited_match,) = findings(" ".join(edited_words), False)
    assert (edited_match["label"], edited_match["end_word"]) == (
        "mit",
        len(edited_words),
    )
    assert edited_match["covered_words"] == len(words) - 5
    assert findings(" ".join(words[45:] + words[:45]), False) == []
    assert (
        findings(" ".join(words[:45] + ["far"] * (MAX_GAP + 1) + words[45:]), False)
        == []
    )
    assert [match["coverage"] for match in findings(" ".join(words * 3), False)] == [
        1.0
    ] * 3


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = (
        prose(random.Random(1), 1000) + " "
    ) * 500 + "All rights reserved. MIT License"
    rows = [(1, None), (2, ""), (3, "the MIT"), (4, "License of the"), (5, long_text)]
    rows += [(6, "apache-license")] * 2
    docs_df = create_df(
        spark,
        f"{TEXTS_SCHEMA}, findings INT",
        [(*row, 1) for row in rows],
        partitions=1,
    )
    scanned_df = licences.scan_licences(docs_df).select(
        "doc_id", "n_words", licences.join_labels(F.col("findings"))
    )
    unlabelled = [(1, 0, ""), (2, 0, ""), (3, 2, ""), (4, 3, "")]
    labelled = [
        (5, 500_005, "all-rights-reserved,mit"),
        (6, 2, "apache"),
        (6, 2, "apache"),
    ]
    assert sorted(collect_tuples(scanned_df)) == unlabelled + labelled
    assert licences.scan_licences(docs_df.limit(0)).count() == 0
