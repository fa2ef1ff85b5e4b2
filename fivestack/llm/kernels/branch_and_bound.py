"""Exact top-k inner product search over columnar vectors (based on de Vries et al., 2002).

Scores are accumulated one block of dimensions at a time, starting where the queries have the
largest magnitude. The remaining dimensions can add at most the product of the two remaining norms,
so a candidate is pruned if its upper bound is below the k-th best score. While many candidates
remain, each block is one matrix product for a batch of queries. Once few remain, they are compacted
and only their values are read.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_DIMENSIONS = 16

_SCORES_PER_BATCH = 2**19
_COMPACTION_THRESHOLD = 1 / 16
# Widen bounds by this fraction of the full norms so float rounding cannot prune a top-k result.
_BOUND_TOLERANCE = 1e-6


class ColumnarVectors:
    """Vectors stored as one row per dimension, split into ``blocks`` of rows.

    ``norms_left[b]`` is each vector's norm over block ``b`` and all later blocks.
    """

    def __init__(self, columns: np.ndarray):
        self.columns = np.ascontiguousarray(columns)
        split_indices = range(BLOCK_DIMENSIONS, len(columns), BLOCK_DIMENSIONS)
        self.blocks = np.split(self.columns, split_indices)
        squared_norms = [
            np.zeros(columns.shape[1]),
            *map(_sum_of_squares, reversed(self.blocks)),
        ]
        self.norms_left = np.sqrt(np.cumsum(squared_norms, axis=0))[::-1]


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _sum_of_squares(values: np.ndarray) -> np.ndarray:
    return np.square(values, dtype=np.float64).sum(axis=0)


def select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that exactly represents every partial inner product of the rows."""
    score_bound = np.sqrt(
        _sum_of_squares(queries.T).max() * _sum_of_squares(candidates.T).max()
    ) * (1 + _BOUND_TOLERANCE)
    for bits, dtype in ((24, np.float32), (53, np.float64), (63, np.int64)):
        if score_bound < 2.0**bits:
            return dtype
    raise OverflowError("inner products of these vectors may not fit 64 bits")


def _kth_score_lower_bounds(
    queries: ColumnarVectors,
    candidates: ColumnarVectors,
    scores: np.ndarray,
    active_mask: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute a lower bound on each query's final k-th score by fully scoring its current top k."""
    if active_mask.shape[1] <= k:
        return np.full(len(active_mask), -np.inf)
    top_k_idx = np.argpartition(np.where(active_mask, scores, -np.inf), -k)[:, -k:]
    full_scores = np.einsum(
        "dq,dqk->qk", queries.columns, candidates.columns[:, top_k_idx]
    )
    return np.where(
        np.take_along_axis(active_mask, top_k_idx, axis=1), full_scores, -np.inf
    ).min(axis=1)


def prune_candidates(
    queries: ColumnarVectors,
    candidates: ColumnarVectors,
    allowed_mask: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and exact score of each allowed, unpruned pair."""
    tolerance = (
        _BOUND_TOLERANCE * queries.norms_left[0] * candidates.norms_left[0].max()
    )
    active_mask = allowed_mask.copy()
    scores = np.zeros(allowed_mask.shape, candidates.columns.dtype)
    thresholds = np.full(len(active_mask), -np.inf)
    tail_norms = queries.norms_left[1:], candidates.norms_left[1:]
    block_iter = zip(queries.blocks, candidates.blocks, *tail_norms)
    for (
        query_block,
        candidate_block,
        query_tail_norms,
        candidate_tail_norms,
    ) in block_iter:
        scores += query_block.T @ candidate_block
        thresholds = np.maximum(
            thresholds,
            _kth_score_lower_bounds(queries, candidates, scores, active_mask, k)
            - tolerance,
        )
        active_mask &= (
            scores + np.outer(query_tail_norms, candidate_tail_norms)
            >= thresholds[:, None]
        )
        if np.count_nonzero(active_mask) < _COMPACTION_THRESHOLD * active_mask.size:
            break

    query_idx, candidate_idx = np.divmod(
        np.flatnonzero(active_mask), active_mask.shape[1]
    )
    scores = scores[query_idx, candidate_idx]
    for (
        query_block,
        candidate_block,
        query_tail_norms,
        candidate_tail_norms,
    ) in block_iter:
        scores += np.einsum(
            "dp,dp->p",
            query_block.take(query_idx, axis=1),
            candidate_block.take(candidate_idx, axis=1),
        )
        keep_mask = (
            scores + query_tail_norms[query_idx] * candidate_tail_norms[candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        scores = scores[keep_mask]
    return query_idx, candidate_idx, scores.astype(np.int64)


def _select_top_k(
    query_idx: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's k highest-scoring pairs, breaking ties by smaller id."""
    order = np.lexsort((candidate_ids, -scores, query_idx))
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    return order[ranks < k]


def search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top k candidates in this tile as ``(query_id, vec_id, score)``."""
    results = [np.empty((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        vector_cols = queries["vector"], candidates["vector"]
        width = max(pc.max(pc.list_value_length(col)).as_py() for col in vector_cols)
        query_vectors, candidate_vectors = (
            _to_padded_matrix(col, width) for col in vector_cols
        )
        dtype = select_exact_dtype(query_vectors, candidate_vectors)
        dim_order = np.argsort(-_sum_of_squares(query_vectors))
        query_vectors = query_vectors.astype(dtype).T[dim_order]
        candidate_vectors = ColumnarVectors(
            candidate_vectors.astype(dtype).T[dim_order]
        )
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        batch_size = max(1, _SCORES_PER_BATCH // len(candidate_ids))
        for start in range(0, len(query_ids), batch_size):
            batch_slice = slice(start, start + batch_size)
            batch_ids = query_ids[batch_slice]
            query_batch = ColumnarVectors(query_vectors[:, batch_slice])
            query_idx, candidate_idx, scores = prune_candidates(
                query_batch, candidate_vectors, batch_ids[:, None] != candidate_ids, k
            )
            top_k_idx = _select_top_k(
                query_idx, candidate_ids[candidate_idx], scores, k
            )
            results.append(
                np.stack(
                    [
                        batch_ids[query_idx[top_k_idx]],
                        candidate_ids[candidate_idx[top_k_idx]],
                        scores[top_k_idx],
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )
