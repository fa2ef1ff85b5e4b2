"""Hero-by-hero matrices, kept as tables of ``(hero_id, partner_id, ...)``.

Any number of hero ids may occur, and all are used. Sizes are checked only to choose a plan: a small
matrix is sent to every task, and a large one is worked through in parts. The results are the same.
"""

import math
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.models import kernels
from fivestack.operators.ranking import top_n_per_group
from fivestack.schema import NO_HERO
from fivestack.sources.scratch import materialize

MAX_DENSE_HEROES = 1024
MAX_LOCAL_CELLS = MAX_DENSE_HEROES**2

# Arithmetic on named sums, which must work on NumPy arrays and on columns alike.
Score = Callable[[Mapping[str, Any]], Any]

_PAIR_KEYS = ["hero_id", "partner_id"]
_ROWS_PER_BLOCK = 100_000

cloudpickle.register_pickle_by_value(kernels)


def collect_catalog_if_small(
    hero_ids: DataFrame, limit: int = MAX_DENSE_HEROES
) -> np.ndarray | None:
    """The sorted values of a one-column table of hero ids, or None if there are over ``limit``."""
    ids = hero_ids.distinct().limit(limit + 1).toArrow().column(0).to_numpy()
    return np.sort(ids) if len(ids) <= limit else None


class SparseMatrix:
    """A written table of ``(hero, partner, value)`` for iterative fits to pass over.

    ``catalog`` is the sorted ids. The cells are fetched once if they are few, and are otherwise
    summed by the tasks that read them, so that a fit holds only its vectors.
    """

    def __init__(self, cells: DataFrame, max_local_cells: int = MAX_LOCAL_CELLS):
        ids = cells.select(F.explode(F.array(*cells.columns[:2]))).distinct()
        self.catalog = np.sort(ids.toArrow().column(0).to_numpy())
        self._cells = cells
        self._is_local = cells.count() <= max_local_cells
        held = cells if self._is_local else cells.limit(0)
        self._held = kernels.to_coo_arrays(held.toArrow(), self.catalog)

    def total(self, summand: Callable[..., np.ndarray]) -> np.ndarray:
        """The sum of ``summand(rows, columns, values)`` over any split of the cells."""
        total = summand(*self._held)
        if not self._is_local:
            kernel = partial(kernels.cell_totals, catalog=self.catalog, summand=summand)
            parts = self._cells.mapInArrow(kernel, "place BIGINT, amount DOUBLE")
            places, amounts = parts.groupBy("place").sum("amount").toArrow().columns
            total.flat[places.to_numpy()] = amounts.to_numpy()
        return total

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """The product with ``vectors``, which has a row for each hero of the catalog."""
        return self.total(partial(kernels.times_vectors, vectors=vectors))


def with_equal_weights(rows: DataFrame) -> DataFrame:
    """Add ``weights`` of 1 for each of a row's ``heroes``."""
    return rows.withColumn("weights", F.array_repeat(F.lit(1.0), F.size("heroes")))


def _explode_hero_weights(rows: DataFrame, hero: str, weight: str) -> DataFrame:
    return rows.select(
        "*", F.inline(F.arrays_zip("heroes", "weights")).alias(hero, weight)
    )


def pair_products(rows: DataFrame, max_dense: int = MAX_DENSE_HEROES) -> DataFrame:
    """For every two heroes, the sum over ``rows`` of the ``product`` of their two weights.

    Rows hold distinct ``heroes`` and their positive ``weights``. A hero is its own partner too.
    """
    rows = rows.select("heroes", "weights")
    catalog = collect_catalog_if_small(rows.select(F.explode("heroes")), max_dense)
    if catalog is None:
        pairs = _explode_hero_weights(
            _explode_hero_weights(rows, "hero_id", "own"), "partner_id", "theirs"
        )
        parts = pairs.withColumn("product", F.col("own") * F.col("theirs"))
    else:
        kernel = partial(kernels.pair_products, catalog=catalog)
        parts = rows.mapInArrow(kernel, "hero_id INT, partner_id INT, product DOUBLE")
    return parts.groupBy("hero_id", "partner_id").agg(F.sum("product").alias("product"))


def _measure_columns(affinities: DataFrame) -> list[str]:
    return affinities.drop(*_PAIR_KEYS).columns


def _schema_with_picks(rows: DataFrame, affinities: DataFrame) -> str:
    rest = rows.drop("heroes", "weights").schema.toDDL()
    sums = ", ".join(f"{name} DOUBLE" for name in _measure_columns(affinities))
    return f"{rest}, picks ARRAY<STRUCT<partner_id INT, {sums}>>"


def _tile_picks(
    rows: DataFrame, key: str, affinities: DataFrame, kernel: Callable, tile_size: int
) -> DataFrame:
    """Each row's picks from each tile of about ``tile_size`` candidates, one to a row."""
    affinities = materialize(affinities, "affinities")
    tiles = (
        math.ceil(affinities.filter(F.col("hero_id") == NO_HERO).count() / tile_size)
        or 1
    )
    blocks = math.ceil(rows.count() / _ROWS_PER_BLOCK) or 1

    def one_of(count: int, column: str) -> Column:
        return F.pmod(F.hash(column), count)

    def each_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def pick(block: pa.Table, tile: pa.Table) -> pa.Table:
        block, tile = (side.drop_columns(["block", "tile"]) for side in (block, tile))
        picked = list(kernel(block.to_batches(), tile))
        return pa.Table.from_batches(picked) if picked else pa.table({})

    asked = rows.withColumns({"block": one_of(blocks, key), "tile": each_of(tiles)})
    cells = affinities.withColumns(
        {"block": each_of(blocks), "tile": one_of(tiles, "partner_id")}
    )
    paired = asked.groupBy("block", "tile").cogroup(cells.groupBy("block", "tile"))
    return paired.applyInArrow(pick, _schema_with_picks(rows, affinities)).select(
        key, F.inline("picks")
    )


def _merge_tile_picks(
    rows: DataFrame, key: str, sums: DataFrame, score: Score, count: int
) -> DataFrame:
    measures = _measure_columns(sums.drop(key))
    order = [score({name: F.col(name) for name in measures}).desc(), "partner_id"]
    ranked = F.struct("rank", F.struct("partner_id", *measures).alias("pick"))
    picks = (
        top_n_per_group(sums, [key], order, count, "rank")
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(ranked))["pick"].alias("picks"))
    )
    joined = rows.drop("heroes", "weights").join(picks, key, "left")
    return joined.withColumn("picks", F.coalesce("picks", F.array()))


def best_partners(
    rows: DataFrame,
    key: str,
    affinities: DataFrame,
    score: Score,
    count: int,
    max_dense: int = MAX_DENSE_HEROES,
) -> DataFrame:
    """Replace each row's ``heroes`` and ``weights`` by ``picks``: the best other heroes, in order.

    ``affinities`` holds measures per ``(hero_id, partner_id)``. Its rows for ``NO_HERO`` name the
    candidates and give each measure's starting value. A candidate's measures are summed, weighted,
    over the row's heroes, and ``score`` turns the sums into one number by plain arithmetic. A pick
    is a struct of ``partner_id`` and those sums. Ties go to the lowest id; ``key`` names a row.
    """
    rows = rows.withColumns(
        {
            "heroes": F.array_append("heroes", NO_HERO),
            "weights": F.array_append("weights", 1.0),
        }
    )
    kernel = partial(kernels.best_partners, start_id=NO_HERO, score=score, count=count)
    if (
        collect_catalog_if_small(
            affinities.select(F.explode(F.array(*_PAIR_KEYS))), max_dense
        )
        is not None
    ):
        with_cells = partial(kernel, cells=affinities.toArrow())
        return rows.mapInArrow(with_cells, _schema_with_picks(rows, affinities))
    rows = materialize(rows, "asked")
    sums = _tile_picks(
        rows.select(key, "heroes", "weights"), key, affinities, kernel, max_dense
    )
    return _merge_tile_picks(rows, key, sums, score, count)
