"""Exact top-k search by integer inner product, with columnar branch-and-bound in each task.

Queries and candidates are both hash-partitioned into blocks of bounded size, and each pair of
blocks is one unit of work. Neither input is broadcast or collected, so both can be of any size.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fivestack.llm.kernels.branch_and_bound import search_tile

BLOCK_VALUES = 2**22


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)``, quantising each ``embedding`` component to ``floor(scale * x)``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(scale * x))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _block_count(vectors: DataFrame, block_values: int) -> int:
    num_values = vectors.agg(F.sum(F.array_size("vector") + 1)).first()[0]
    return math.ceil((num_values or 1) / block_values)


def _partition_and_replicate(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
):
    """Hash-partition distinct rows into blocks and replicate them per block of the other side."""
    return (
        vectors.distinct()
        .withColumn(
            block_col, F.pmod(F.xxhash64("vec_id", "vector"), num_blocks).cast("int")
        )
        .withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )
        .groupBy("query_block", "candidate_block")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` highest inner products per query.

    Both inputs have ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id. Ties go to the smaller ``vec_id``. A task holds about ``block_values``
    components from each side.

    Rows with a null id, vector or component are dropped. Shorter vectors are treated as
    zero-padded. Rows are deduplicated; different vectors with the same id are separate candidates,
    but share one ranking as queries. If either input is empty, the result is empty. Scores that
    could overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    query_blocks = _block_count(queries, block_values)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        _block_count(candidates, block_values), math.ceil(parallelism / query_blocks)
    )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return search_tile(query_rows, candidate_rows, k)

    query_groups = _partition_and_replicate(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    candidate_groups = _partition_and_replicate(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        query_groups.cogroup(candidate_groups)
        .applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
