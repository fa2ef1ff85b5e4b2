"""Node payload comparison, for explicit pairs or within a tile."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from fivestack.llm.kernels.ragged import slices

# Takes payloads and returns a function mapping (row, candidate rows) to a boolean match mask.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def compare_pairs(
    batches: Iterable[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    """Replace ``payload`` and ``pivot_payload`` with a ``linked`` flag, true if they match."""
    for batch in batches:
        linked: list[bool] = []
        for chunk in slices(batch["payload"]):
            for pivots in slices(batch["pivot_payload"].slice(len(linked), len(chunk))):
                payloads, unique = (
                    batch["payload"].slice(len(linked), len(pivots)),
                    pivots.unique(),
                )
                match_fn = matcher(pa.concat_arrays([payloads, unique]))
                pivot_rows = (
                    len(payloads) + pivots.dictionary_encode().indices.to_numpy()
                )
                linked += [
                    match_fn(i, pivot_rows[i : i + 1])[0] for i in range(len(payloads))
                ]
        pairs = batch.drop_columns(["payload", "pivot_payload"])
        yield pairs.append_column("linked", pa.array(linked, pa.bool_()))


def find_tile_spanning_edges(
    labels: np.ndarray, match_fn: Callable
) -> Iterator[tuple[int, int]]:
    """Yield edges between labels that give the same connected components as all matching pairs.

    Rows already connected by a shared label or earlier edges are never compared.
    """
    _, component, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    is_unvisited = np.ones(len(labels), dtype=bool)
    for row in np.flatnonzero(component != sizes.argmax()).tolist():
        is_unvisited[row] = False
        candidates = np.flatnonzero(is_unvisited & (component != component[row]))
        if len(candidates) and len(
            matched_rows := candidates[match_fn(row, candidates)]
        ):
            to_merge, first_indices = np.unique(
                component[matched_rows], return_index=True
            )
            component[np.isin(component, to_merge)] = component[row]
            yield from (
                (labels[row], label) for label in labels[matched_rows[first_indices]]
            )


def span_tiles(
    batches: Iterable[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    """Yield the ``(node, neighbour)`` spanning edges of each tile.

    Each input row is one tile, with a list of ``(label, payload)`` members.
    """
    for batch in batches:
        edges = []
        for tile in batch["members"]:
            labels, payloads = tile.values.flatten()
            edges += find_tile_spanning_edges(labels.to_numpy(), matcher(payloads))
        endpoints = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch(list(endpoints), ["node", "neighbour"])
