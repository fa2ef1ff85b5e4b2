"""Test that each corpus pipeline stage affects only the synthetic rows it targets."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from fivestack.llm.tables import load
from tests.llm.corpus import DOCUMENTS_SCHEMA, replace_words, create_df, junk, prose

CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "lang_pred",
    "row",
    "row_key",
    "weight",
    "epoch",
    "n_tokens",
]
INPUT_SCHEMA = ", ".join(
    [DOCUMENTS_SCHEMA, *(f"{name} STRING" for name in CONFLICTING_COLUMNS)]
)
CLEAN = range(300)
JUNK = range(300, 380)
COPIES = range(400, 420)
BLANK, LETTERLESS, LONG = [500, 501], 502, 503


def write_dataset(spark, folder, rows, labels) -> str:
    docs_df = create_df(
        spark, INPUT_SCHEMA, [(*row, *CONFLICTING_COLUMNS) for row in rows]
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    create_df(spark, "doc_id BIGINT, quality INT", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rng, rows = random.Random(1), []
    for n in [*CLEAN, *JUNK]:
        lang = rng.choice(["aa", "bb"])
        source = rng.choices(["web", "books", None], [8, 1, 1])[0]
        text = (prose if n in CLEAN else junk)(rng, rng.randint(100, 400), lang)
        rows.append((n, text, lang if n % 9 else None, source))
    rows += [
        (n, replace_words(rng, rows[n - 400][1], n % 2), *rows[n - 400][2:])
        for n in COPIES
    ]
    edge_cases = {
        500: None,
        501: "",
        LETTERLESS: "1 22 333",
        LONG: prose(rng, 8000),
        None: prose(rng, 200),
    }
    rows += [(n, text, "aa", "web") for n, text in edge_cases.items()] + rows[30:35]
    labels = [(n, int(n in CLEAN)) for n in [*CLEAN, *JUNK]]
    return write_dataset(spark, tmp_path_factory.mktemp("planted"), rows, labels)


def run_stage(spark, dataset_dir: str, stage_name: str) -> tuple[list, list]:
    docs_df = load(spark, dataset_dir, "documents")
    result_df = dict(corpus_pipeline.STAGES)[stage_name](spark, docs_df, dataset_dir)
    before = docs_df.collect()
    after = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and set(after) <= set(before)
    return before, after


def dropped_ids(before, after) -> list[int]:
    return sorted(row.doc_id for row in (Counter(before) - Counter(after)).elements())


def test_quality_stage_drops_low_quality_and_blank_documents(spark, planted):
    dropped = set(dropped_ids(*run_stage(spark, planted, "quality")))
    assert dropped - {LETTERLESS} == {*JUNK, *BLANK}


def test_language_stage_drops_texts_without_letters(spark, planted):
    assert dropped_ids(*run_stage(spark, planted, "language")) == [*BLANK, LETTERLESS]


def test_language_stage_keeps_texts_when_all_labels_are_null(spark):
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, "ta ro", None, None), (2, "12", None, None)]
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_deduplication_stage_drops_exact_and_near_duplicates(spark, planted):
    assert dropped_ids(*run_stage(spark, planted, "near_duplicates")) == [
        *range(30, 35),
        *COPIES,
    ]


def test_mixing_stage_rebalances_sources(spark, planted):
    before, after = (
        Counter(row.source for row in rows)
        for rows in run_stage(spark, planted, "mixing")
    )
    assert after["web"] < 0.7 * before["web"]
    assert after["books"] > 2 * before["books"] and after[None] > 2 * before[None]


def test_pipeline_tokenises_only_documents_that_pass_every_stage(spark, planted):
    rows = corpus_pipeline.run(spark, planted).collect()
    assert len(rows) > 200 and {row.doc_id for row in rows} <= {*CLEAN, LONG, None}
    assert all(
        row.n_tokens == len(row.token_ids) > 0 and row.score == "score" for row in rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [], [])).count() == 0
    )
