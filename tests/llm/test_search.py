"""Test branch-and-bound search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from fivestack.llm import search
from fivestack.llm.kernels.branch_and_bound import (
    ColumnarVectors,
    select_exact_dtype,
    search_tile,
    prune_candidates,
)
from tests.compare import collect_tuples
from tests.llm.corpus import create_df

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-int(np.dot(query, v)), n) for n, v in candidates if n != query_id
        )
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize("block_values", [search.BLOCK_VALUES, 1500])
def test_top_k_is_exact_with_ties_and_duplicate_vectors(spark, block_values):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (450, 40)) * rng.integers(0, 30, (450, 1))
    matrix[::3] = rng.integers(-60, 60, 40)
    rows = list(enumerate(matrix.tolist()))
    result_df = search.top_k(
        create_df(spark, VECTORS_SCHEMA, rows[::10]),
        create_df(spark, VECTORS_SCHEMA, rows),
        5,
        block_values,
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(rows[::10], rows, 5)


def test_pruning_preserves_top_k_despite_rounding():
    columns = np.random.default_rng(2).integers(-(2**27), 2**27, (64, 2000))
    query = columns[:, 0].copy()
    columns[:, :20], query[0] = query[:, None], 1
    columns[0, :20] = np.arange(20)
    candidate_mask = np.ones((1, 2000), dtype=bool)
    _, retained_indices, scores = prune_candidates(
        ColumnarVectors(query[:, None]), ColumnarVectors(columns), candidate_mask, 3
    )
    assert {17, 18, 19} <= set(retained_indices) <= set(range(20))
    assert (scores == query @ columns[:, retained_indices]).all()
    with pytest.raises(OverflowError):
        select_exact_dtype(query[None] * 2**10, columns.T)


@pytest.mark.parametrize("width", [0, 1, 16, 70])
@pytest.mark.parametrize("bits", [1, 9, 12, 23, 27])
def test_scores_are_exact_at_every_magnitude(bits, width):
    rng = np.random.default_rng(bits)
    centroids = rng.integers(-(2**bits), 2**bits, (40, width))
    matrix = centroids[rng.integers(0, 40, 600)] + rng.integers(-1, 2, (600, width))
    rows = list(enumerate(matrix))
    vectors = pa.array(matrix.tolist(), pa.list_(pa.int64()))
    table = pa.table({"vec_id": range(600), "vector": vectors})
    actual_columns = search_tile(table[:30], table, 5).to_pydict().values()
    expected = brute_force_top_k(rows[:30], rows, 5)
    assert list(zip(*actual_columns)) == [
        (query_id, n, score) for query_id, _, n, score in expected
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [1.0]),
    ]
    rows = [(*row, "x") for row in rows + list(enumerate(invalid_embeddings, 4))]
    vectors_df = search.quantise(
        create_df(spark, "vec_id BIGINT, embedding ARRAY<FLOAT>, vector STRING", rows)
    )
    result_df = search.top_k(vectors_df.filter("vec_id IN (0, 4, 5)"), vectors_df)
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
    ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [1])])
    for inputs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search.top_k(*inputs).count() == 0
