"""Skew-aware processing of per-account match histories.

A regular account has few rows, so they are shuffled once and processed in one task. A skewed
(``busy``) account, one that is shared or automated, appears in a large fraction of all matches. Its
rows are never sent to a single task: they are pre-aggregated and then split into bounded buckets.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fivestack.session import scoped_settings
from fivestack.sources.scratch import materialize

# Accounts with more rows than this are treated as skewed. It is more matches than a person plays.
MAX_ORDINARY_ROWS = 20_000

# Target rows per partition, which takes a few hundred MB during processing.
ROWS_PER_TASK = 400_000

# A skewed account's history is split into buckets (``stretch``) of 2**20 sequence numbers.
STRETCH_BITS = 20


def _estimate_partition_count(spark: SparkSession, rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def _compute_skewed_accounts(
    rows: DataFrame, size: int, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the ``size`` rows of the skewed accounts, in tasks of bounded size.

    Shuffles inside ``transform`` can only be sized through the session config, so the result is
    materialized while the overrides are active.
    """
    spark = rows.sparkSession
    with scoped_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_TASK)}
    ):
        rows = materialize(rows, "busy-rows")
    settings = {
        # An open cost of a full partition stops Spark from packing several files into one task.
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        "spark.sql.shuffle.partitions": str(_estimate_partition_count(spark, size)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        return materialize(transform(rows, True), "busy-results")


def apply_per_account(
    rows: DataFrame, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(rows, busy)`` to regular and skewed accounts and union the results.

    Every grouping and window in ``transform`` should include ``account_id``, so that regular
    accounts need no further shuffle. Those operators then all buffer rows in the same task, using
    many times the compressed size from which Spark would derive the partition count. The count is
    therefore derived from the number of rows instead, for skewed accounts too.
    """
    spark = rows.sparkSession
    is_skewed = F.col("count") > MAX_ORDINARY_ROWS
    counts = rows.groupBy("account_id").count()
    # One row per skewed account, plus one row with a null id for all other accounts.
    skew_stats = counts.groupBy(
        F.when(is_skewed, F.col("account_id")).alias("account_id")
    )
    skew_stats = materialize(
        skew_stats.agg(F.sum("count").alias("rows")), "busy-accounts"
    )
    sizes = dict(
        skew_stats.groupBy(F.col("account_id").isNotNull()).sum("rows").collect()
    )
    skewed_size = sizes.get(True, 0)
    num_tasks = _estimate_partition_count(spark, sizes.get(False, 0))
    if not skewed_size:
        return transform(rows.repartition(num_tasks, "account_id"), False)
    skewed_ids = skew_stats.select("account_id").dropna()
    regular = rows.join(skewed_ids, "account_id", "left_anti").repartition(
        num_tasks, "account_id"
    )
    skewed = rows.join(skewed_ids, "account_id", "left_semi")
    return transform(regular, False).union(
        _compute_skewed_accounts(skewed, skewed_size, transform)
    )


def _sum_preceding(amount: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(amount).over(window), F.lit(0))


def add_preceding_totals(
    rows: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    busy: bool,
    ties: Sequence[str] = (),
    position: str = "match_seq_num",
) -> DataFrame:
    """Add per-key running totals of ``amounts``, excluding the current row.

    Rows are ordered by ``position`` and then ``ties``. For skewed (``busy``) keys, the totals are
    computed within each bucket. Offsets from earlier buckets are computed from one row per bucket
    and joined back.
    """
    order = [position, *ties]
    if not busy:
        return rows.withColumns(
            {name: _sum_preceding(amounts[name], keys, order) for name in amounts}
        )

    bucket_keys = [*keys, "stretch"]
    rows = rows.withColumn("stretch", F.shiftright(position, STRETCH_BITS))
    offset_cols = [
        _sum_preceding(F.col(name), keys, ["stretch"]).alias(name) for name in amounts
    ]
    offsets = (
        rows.groupBy(*bucket_keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(*bucket_keys, F.struct(*offset_cols).alias("carried"))
    )
    # The window's output ordering satisfies the sort-merge join, so each task sorts only once.
    partials = rows.withColumns(
        {name: _sum_preceding(amounts[name], bucket_keys, order) for name in amounts}
    )
    totals = {name: F.col("carried")[name] + F.col(name) for name in amounts}
    return (
        partials.join(offsets.hint("merge"), bucket_keys)
        .withColumns(totals)
        .drop("stretch", "carried")
    )
