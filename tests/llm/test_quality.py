"""Test the quality classifier on held-out data and its components against brute-force results."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fivestack.llm import quality
from fivestack.llm.kernels import network, random_indexing
from tests.compare import get_physical_plan, collect_tuples
from tests.llm.corpus import TEXTS_SCHEMA, create_df, junk, prose

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def make_labelled_documents(seed: int, count: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    generators = [junk if n % 4 == 0 else prose for n in range(count)]
    return [
        (n, generate(rng, rng.randint(30, 200)), int(generate is prose))
        for n, generate in enumerate(generators)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_documents(1, 400)
    docs = [row[:2] for row in rows] + [(None, "no id"), (400, None), rows[1][:2]]
    labels = [row[::2] for row in rows] + [
        (None, 1),
        (1, None),
        (1, 1),
        (400, 1),
        (999, 0),
    ]
    return quality.fit_quality_model(
        create_df(spark, TEXTS_SCHEMA, docs), create_df(spark, LABELS_SCHEMA, labels)
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    docs_df = create_df(
        spark, f"{TEXTS_SCHEMA}, truth INT", make_labelled_documents(2, 300)
    )
    labels, scores, predictions = np.array(
        collect_tuples(
            quality.score_quality(docs_df, model).select("truth", "score", "predicted")
        )
    ).T
    assert (predictions == labels).mean() >= 0.98 and np.mean(
        (scores - labels) ** 2
    ) < 0.02
    assert (predictions == (scores >= 0.3)).all()


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rng = random.Random(3)
    clean_text = prose(rng)
    texts = [
        None,
        "",
        " \n",
        clean_text,
        clean_text,
        prose(rng, 300) + " | ab" * 600_000,
    ]
    docs_df = create_df(
        spark,
        f"{TEXTS_SCHEMA}, Score STRING, `a.b` INT",
        [(None, t, "x", n) for n, t in enumerate(texts)],
    )
    scored_df = quality.score_quality(docs_df, model)
    assert scored_df.columns == ["doc_id", "text", "a.b", "score", "predicted"]
    scores = [
        score for _, score in sorted(collect_tuples(scored_df.select("`a.b`", "score")))
    ]
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4] > 0.3 > scores[5]
    assert (
        quality.score_quality(docs_df, model, scores[3]).filter("predicted = 1").count()
        == 2
    )


def test_filtering_on_prediction_evaluates_udf_once(spark, model):
    filtered_df = quality.score_quality(
        create_df(spark, TEXTS_SCHEMA, [(1, "a")]), model
    ).filter("predicted = 1")
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_score_defaults_to_one_half_without_training_data(spark):
    model = quality.fit_quality_model(
        create_df(spark, TEXTS_SCHEMA, []), create_df(spark, LABELS_SCHEMA, [])
    )
    scored_df = quality.score_quality(create_df(spark, TEXTS_SCHEMA, [(1, "a")]), model)
    assert collect_tuples(scored_df) == [(1, "a", 0.5, 1)]
    assert quality.score_quality(create_df(spark, TEXTS_SCHEMA, []), model).count() == 0


def test_caps_training_sample_size(spark):
    docs_df = create_df(spark, TEXTS_SCHEMA, [(n, "some words") for n in range(50)])
    model = quality.fit_quality_model(
        docs_df, create_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(50)]), 8
    )
    assert quality.score_quality(docs_df, model).first().score == pytest.approx(
        (8 + 1) / (8 + 2)
    )


def test_word_vectors_do_not_depend_on_partitioning(spark):
    rows = [row[:2] for row in make_labelled_documents(4, 30)]
    single_partition, multi_partition = (
        quality.learn_word_vectors(create_df(spark, TEXTS_SCHEMA, rows, n))
        for n in (1, 4)
    )
    assert (single_partition == multi_partition).all()


def test_context_vectors_sum_neighbours_within_each_text():
    texts = ["a b c a d", None, "d", "b a"]
    positive_dims, negative_dims = random_indexing.index_vectors()
    expected = np.zeros((random_indexing.SLOTS, random_indexing.DIMENSIONS), np.int64)
    for text in filter(None, texts):
        slots = [
            xxhash.xxh3_64_intdigest(word.encode()) % len(expected)
            for word in text.split()
        ]
        for i, slot in enumerate(slots):
            for j, context_slot in enumerate(slots):
                if 0 < abs(j - i) <= random_indexing.WINDOW:
                    expected[
                        slot,
                        (int(positive_dims[context_slot]) + j - i) % expected.shape[1],
                    ] += 1
                    expected[
                        slot,
                        (int(negative_dims[context_slot]) + j - i) % expected.shape[1],
                    ] -= 1
    (actual,) = random_indexing.context_sums([pa.record_batch({"text": texts})])
    stripes = enumerate(expected.reshape(random_indexing.STRIPES, -1))
    assert collect_tuples(actual) == [
        (stripe, sums.tobytes()) for stripe, sums in stripes if sums.any()
    ]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < network.sigmoid(logits)).astype(float)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
