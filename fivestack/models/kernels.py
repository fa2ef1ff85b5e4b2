"""Matrix arithmetic on the Arrow batches of one task.

Rows have a ``heroes`` list and a matching ``weights`` list; ``catalog`` is the sorted hero ids that
number the matrix columns. Tasks get this module by value, so it imports nothing from the package.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

_ROWS_AT_ONCE = 2048
_CELLS_AT_ONCE = 2**22


def _slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int = _ROWS_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _max_rows_per_batch(columns: int) -> int:
    return max(1, min(_ROWS_AT_ONCE, _CELLS_AT_ONCE // max(columns, 1)))


def _to_dense_matrix(batch: pa.RecordBatch, catalog: np.ndarray) -> np.ndarray:
    """Each row's weight for each hero of ``catalog``."""
    heroes = batch["heroes"].flatten().to_numpy()
    weights = batch["weights"].flatten().to_numpy()
    rows = np.repeat(
        np.arange(batch.num_rows), batch["heroes"].value_lengths().to_numpy()
    )
    known = np.isin(heroes, catalog)
    matrix = np.zeros((batch.num_rows, len(catalog)))
    matrix[rows[known], np.searchsorted(catalog, heroes[known])] = weights[known]
    return matrix


def to_coo_arrays(
    cells: pa.RecordBatch | pa.Table, catalog: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Rows of ``(hero, partner, value)`` as arrays, with places in ``catalog`` for the ids."""
    heroes, partners, values = (column.to_numpy() for column in cells.columns)
    return np.searchsorted(catalog, heroes), np.searchsorted(catalog, partners), values


def cell_totals(
    batches: Iterable[pa.RecordBatch],
    catalog: np.ndarray,
    summand: Callable[..., np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """The non-zero ``(place, amount)`` of the array that ``summand`` makes of the task's cells."""
    total = np.ravel(
        sum((summand(*to_coo_arrays(batch, catalog)) for batch in batches), 0.0)
    )
    yield pa.record_batch({"place": np.flatnonzero(total), "amount": total[total != 0]})


def times_vectors(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """The product of a sparse matrix with the columns of ``vectors``."""
    products = [
        np.bincount(rows, values * vector[columns], len(vectors))
        for vector in vectors.T
    ]
    return np.column_stack(products).astype(float)


def win_derivatives(
    winners: np.ndarray,
    losers: np.ndarray,
    wins: np.ndarray,
    logs: np.ndarray,
    direction: np.ndarray,
) -> np.ndarray:
    """The gradient, the curvature's diagonal, and the curvature times ``direction``."""
    upset = 1 / (1 + np.exp(logs[winners] - logs[losers]))
    spread = wins * upset * (1 - upset)

    def credit(amounts: np.ndarray, losers_sign: int) -> np.ndarray:
        won, lost = (
            np.bincount(side, amounts, len(logs)) for side in (winners, losers)
        )
        return won + losers_sign * lost

    bend = spread * (direction[winners] - direction[losers])
    return np.array(
        [credit(wins * upset, -1), credit(spread, 1), credit(bend, -1)], float
    )


def pair_products(
    batches: Iterable[pa.RecordBatch], catalog: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """The non-zero cells of the task's Gram matrix, as ``(hero_id, partner_id, product)``."""
    gram = np.zeros((len(catalog), len(catalog)))
    for batch in _slice_batches(batches):
        rows = _to_dense_matrix(batch, catalog)
        gram += rows.T @ rows
    heroes, partners = gram.nonzero()
    columns = [catalog[heroes], catalog[partners], gram[heroes, partners]]
    yield pa.record_batch(columns, ["hero_id", "partner_id", "product"])


def best_partners(
    batches: Iterable[pa.RecordBatch],
    cells: pa.Table,
    start_id: int,
    score: Callable[[Mapping[str, np.ndarray]], np.ndarray],
    count: int,
) -> Iterator[pa.RecordBatch]:
    """Add ``picks``: each row's best candidates outside its own heroes, ties to the lowest id.

    The candidates are the partners of ``start_id`` in ``cells (hero_id, partner_id, measures...)``.
    """
    heroes, partners, *measures = (column.to_numpy() for column in cells.columns)
    catalog = np.unique(partners[heroes == start_id])
    count = min(count, len(catalog))
    is_candidate = np.isin(partners, catalog)
    for batch in _slice_batches(batches, _max_rows_per_batch(len(np.unique(heroes)))):
        used = is_candidate & np.isin(heroes, batch["heroes"].flatten().to_numpy())
        present, places = np.unique(heroes[used], return_inverse=True)
        rows, matrix, sums = (
            _to_dense_matrix(batch, present),
            np.zeros((len(present), len(catalog))),
            {},
        )
        for name, values in zip(cells.column_names[2:], measures):
            matrix[places, np.searchsorted(catalog, partners[used])] = values[used]
            sums[name] = rows @ matrix
        scores = np.where(_to_dense_matrix(batch, catalog) == 0, score(sums), -np.inf)
        every_row = np.arange(len(rows))
        best = np.empty((len(rows), count), dtype=int)
        found = np.empty((len(rows), count), dtype=bool)
        for rank in range(count):
            best[:, rank] = scores.argmax(axis=1)
            found[:, rank] = scores[every_row, best[:, rank]] > -np.inf
            scores[every_row, best[:, rank]] = -np.inf
        fields = {"partner_id": catalog[best[found]]}
        fields |= {
            name: np.take_along_axis(total, best, 1)[found]
            for name, total in sums.items()
        }
        offsets = np.concatenate([[0], found.sum(axis=1).cumsum()]).astype(np.int32)
        picks = pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        yield batch.drop_columns(["heroes", "weights"]).append_column("picks", picks)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1; a row of zeros stays as it is."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def describe_heroes(
    batches: Iterable[pa.RecordBatch],
    catalog: np.ndarray,
    vectors: np.ndarray,
    count: int,
) -> Iterator[pa.RecordBatch]:
    """Add each ``hero_id``'s unit vector and the nearest other heroes, ties to the lowest id."""
    count = min(count, len(catalog) - 1)
    for batch in _slice_batches(batches, _max_rows_per_batch(len(catalog))):
        places = np.searchsorted(catalog, batch["hero_id"].to_numpy())
        cosines = vectors[places] @ vectors.T
        cosines[np.arange(len(places)), places] = -np.inf
        nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :count]
        for name, values in {
            "embedding": vectors[places],
            "substitutes": catalog[nearest],
            "similarities": np.take_along_axis(cosines, nearest, 1),
        }.items():
            batch = batch.append_column(name, pa.array(list(values)))
        yield batch
