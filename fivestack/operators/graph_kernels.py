"""Partition-local graph kernels, each run on a single task's edges.

They only reduce the number of distributed iterations in ``graph``, whose algorithms are correct for
any partitioning of the edges. This module is pickled by value, so it imports nothing from the
package.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_EDGES_AT_ONCE = 2_000_000
_UNREACHED = np.iinfo(np.int64).max


def _iter_edge_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield the partition's edges in chunks that fit in memory."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= _EDGES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, edge_count = [], 0
    if edge_count:
        yield pa.Table.from_batches(buffer)


def _concat_endpoints(edges: pa.Table, src_col: str, dst_col: str) -> np.ndarray:
    return np.concatenate([edges[src_col].to_numpy(), edges[dst_col].to_numpy()])


def lowest_lots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(node, leader)``, where the leader has the lowest hash in the local component."""
    for edges in _iter_edge_chunks(batches):
        hashes = _concat_endpoints(edges, "node_lot", "neighbour_lot")
        _, first_indices, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = _concat_endpoints(edges, "node", "neighbour")[first_indices]
        parent = np.arange(len(nodes))
        edge_index = ranks.reshape(2, -1)
        while edge_index.size:
            np.minimum.at(parent, edge_index.max(axis=0), edge_index.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            edge_index = parent[edge_index]
            edge_index = edge_index[:, edge_index[0] != edge_index[1]]
        yield pa.record_batch({"node": nodes, "leader": nodes[parent]})


def shorter_routes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relax edges from the frontier (``fresh``) and yield each improved ``(node, hops, source)``.

    Each input edge carries the best known ``hops`` and ``source`` for its ``node``, if any.
    """
    for edges in _iter_edge_chunks(batches):
        nodes, index = np.unique(
            _concat_endpoints(edges, "node", "neighbour"), return_inverse=True
        )
        src, dst = index.reshape(2, -1)
        reached = edges.filter(edges["hops"].is_valid())
        sources, source_ranks = np.unique(
            reached["source"].to_numpy(), return_inverse=True
        )
        # Encode each path as a single integer cost that sorts by hops and then by source.
        hop_cost = max(1, len(sources))
        costs = np.full(len(nodes), _UNREACHED)
        frontier = np.zeros(len(nodes), dtype=bool)
        seeds = np.searchsorted(nodes, reached["node"].to_numpy())
        costs[seeds] = (
            reached["hops"].to_numpy().astype(np.int64) * hop_cost + source_ranks
        )
        frontier[seeds] = reached["fresh"].to_numpy()
        initial_costs = costs.copy()
        while frontier.any():
            previous_costs = costs.copy()
            is_active = frontier[src]
            np.minimum.at(
                costs, dst[is_active], previous_costs[src[is_active]] + hop_cost
            )
            frontier = costs < previous_costs
        is_improved = costs < initial_costs
        hops, ranks = np.divmod(costs[is_improved], hop_cost)
        columns = [nodes[is_improved], hops.astype(np.int32), sources[ranks]]
        yield pa.record_batch(columns, ["node", "hops", "source"])
