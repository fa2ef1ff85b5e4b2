"""Hero embeddings in which heroes picked with similar teammates are close together."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from fivestack.models import hero_matrix, kernels
from fivestack.models.fifth_hero import associations
from fivestack.operators import teams
from fivestack.sources.scratch import materialize
from fivestack.sources.tables import empty_table

_COLUMNS = (
    "hero_id INT, teams BIGINT, embedding ARRAY<DOUBLE>, "
    "substitutes ARRAY<INT>, similarities ARRAY<DOUBLE>"
)
_TOLERANCE = 1e-4
_REMAINDER_WEIGHT = 0.2


def _top_eigenvectors(
    matrix: hero_matrix.SparseMatrix, initial_vectors: np.ndarray, count: int
) -> np.ndarray:
    """Compute the dominant eigenvectors of a symmetric matrix by subspace iteration.

    Starts from ``initial_vectors`` and stops once the energy captured by the subspace, which
    increases monotonically, has converged.
    """
    product = initial_vectors
    energy = 0.0
    prev_energy = -1.0
    while energy > prev_energy * (1 + _TOLERANCE):
        basis = np.linalg.qr(product)[0]
        product = matrix.times(basis)
        energy, prev_energy = (product**2).sum(), energy
    eigenvectors = basis @ np.linalg.eigh(product.T @ product)[1][:, ::-1][:, :count]
    return eigenvectors * np.where((eigenvectors**3).sum(axis=0) < 0, -1, 1)


def _compute_embeddings(
    matrix: hero_matrix.SparseMatrix, dimensions: int
) -> np.ndarray:
    width = 2 * dimensions
    projection = np.random.RandomState(0).normal(
        0, width**-0.5, (len(matrix.catalog), width)
    )
    components = _top_eigenvectors(matrix, projection, dimensions)
    residual = _REMAINDER_WEIGHT * (
        projection - components @ (components.T @ projection)
    )
    return kernels.normalise_rows(matrix.times(np.hstack([components, residual])))


def hero_embeddings(
    matches: DataFrame, dimensions: int = 12, num_substitutes: int = 3
) -> DataFrame:
    """Return each hero's unit ``embedding``, nearest ``substitutes`` and cosine ``similarities``.

    The hero-teammate association matrix is reduced to its top ``dimensions`` components (Levy and
    Goldberg, 2014). A down-weighted random projection of the residual, with twice as many
    dimensions, is appended to represent rare heroes that the top components miss. All heroes are
    embedded, and all are candidate substitutes.
    """
    pairs = associations(materialize(teams.aggregate_lineup_stats(matches), "lineups"))
    matrix = hero_matrix.SparseMatrix(pairs.drop("partner_teams"))
    if not len(matrix.catalog):
        return empty_table(matches.sparkSession, _COLUMNS)
    vectors = _compute_embeddings(matrix, dimensions)
    kernel = partial(
        kernels.describe_heroes,
        catalog=matrix.catalog,
        vectors=vectors,
        count=num_substitutes,
    )
    heroes = (
        pairs.select("partner_id", "partner_teams").distinct().toDF("hero_id", "teams")
    )
    num_partitions = 1 + len(vectors) // hero_matrix.MAX_DENSE_HEROES
    return heroes.repartition(num_partitions).mapInArrow(kernel, _COLUMNS)
