"""Link matching nodes within candidate groups without enumerating all pairs.

Each member is first compared with the pivot, a central member of its group. This resolves a group
of near-duplicates of any size in linear time. Only members that do not match the pivot are compared
with the rest, in bounded-size tiles that each emit at most a spanning forest.

Joins on skewed keys use only materialized tables, so adaptive query execution can split them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.llm.frames import map_batches
from fivestack.llm.kernels.linking import Matcher, compare_pairs, span_tiles
from fivestack.sources.scratch import materialize, materialized

BLOCK_BYTES = 2**21

_MIN_MEMBER_BYTES = 2**10


def _compare_with_pivots(
    non_pivots: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return ``(node, pivot, bytes, linked)``, comparing each pair once across all its groups."""
    member_bytes = F.greatest(F.octet_length("payload"), F.lit(_MIN_MEMBER_BYTES))
    return (
        non_pivots.select("node", "pivot")
        .distinct()
        .join(payloads, "node")
        .join(payloads.toDF("pivot", "pivot_payload"), "pivot")
        .select(
            "node", "pivot", member_bytes.alias("bytes"), "payload", "pivot_payload"
        )
        .transform(
            map_batches,
            partial(compare_pairs, matcher=matcher),
            "node BIGINT, pivot BIGINT, bytes INT, linked BOOLEAN",
        )
    )


def _sum_bytes_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("bytes")).otherwise(0))


def _get_unresolved_group_members(compared_members: DataFrame) -> DataFrame:
    """Return the members of groups in which at least one member did not match the pivot.

    Near-duplicates share many groups, so groups that mostly match the same pivot are merged.
    Otherwise, a few unmatched members would cause the matched ones to be shuffled once per group.
    """
    unmatched_bytes = _sum_bytes_where(~F.col("linked"))
    matched_bytes = _sum_bytes_where(F.col("linked"))
    groups = compared_members.groupBy("group").agg(
        unmatched_bytes.alias("loose"),
        (matched_bytes > unmatched_bytes).alias("is_tight"),
    )
    unresolved_groups = materialize(groups.filter(F.col("loose") > 0), "open-groups")
    merged_group_id = F.when(F.col("is_tight"), F.col("pivot")).otherwise(
        F.col("group")
    )
    members = compared_members.join(unresolved_groups, "group").withColumn(
        "group", merged_group_id
    )
    return members.select(compared_members.columns).distinct()


def _build_tiles(
    members: DataFrame, payloads: DataFrame, block_bytes: int
) -> DataFrame:
    """Build ``(label, payload)`` lists that pair each unmatched member with the rest of its group.

    Blocks of unmatched members are numbered first, and each tile pairs one of them with a later
    block. Members that matched the pivot use its label, and their blocks are never paired together.
    """
    linked, n_unmatched_blocks, n_matched_blocks, block = map(
        F.col, ("linked", "loose", "tied", "block")
    )
    block_counts = members.groupBy("group").agg(
        F.ceil(_sum_bytes_where(~linked) / block_bytes).alias("loose"),
        F.ceil(_sum_bytes_where(linked) / block_bytes).alias("tied"),
    )
    node_hash = F.xxhash64("node")
    last_block = F.greatest(n_unmatched_blocks + n_matched_blocks - 1, F.lit(1))
    assigned_block = F.when(
        linked, n_unmatched_blocks + F.pmod(node_hash, n_matched_blocks)
    ).otherwise(F.pmod(node_hash, n_unmatched_blocks))
    paired_blocks = F.sequence(
        F.lit(0).cast("long"),
        F.when(linked, n_unmatched_blocks - 1).otherwise(last_block),
    )
    label = F.when(linked, F.col("pivot")).otherwise(F.col("node"))
    return (
        members.join(materialize(block_counts, "block-counts"), "group")
        .withColumn("block", assigned_block)
        .join(payloads, "node")
        .withColumn("partner", F.explode(F.array_remove(paired_blocks, block)))
        .groupBy("group", F.least(block, "partner"), F.greatest(block, "partner"))
        .agg(F.collect_list(F.struct(label.alias("label"), "payload")).alias("members"))
        .select("members")
    )


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return bidirectional edges with the same connectivity as all-pairs matching in each group.

    ``members (group, node, standing)`` and ``payloads (node, payload)`` must be materialized. The
    member with the highest ``standing`` is the pivot; this choice only affects performance.
    """
    pivots = members.groupBy("group").agg(
        F.max(F.struct("standing", "node"))["node"].alias("pivot"),
        F.count("*").alias("size"),
    )
    non_pivots = members.join(materialize(pivots, "pivots"), "group").filter(
        "node != pivot"
    )
    pivot_comparisons = materialize(
        _compare_with_pivots(non_pivots, payloads, matcher), "verdicts"
    )
    larger_group_members = non_pivots.filter("size > 2").select(
        "group", "node", "pivot"
    )
    with materialized(
        larger_group_members.join(pivot_comparisons, ["node", "pivot"]), "judged"
    ) as compared_members:
        unresolved_members = materialize(
            _get_unresolved_group_members(compared_members), "open-members"
        )
    tile_edges = _build_tiles(unresolved_members, payloads, block_bytes).transform(
        map_batches,
        partial(span_tiles, matcher=matcher),
        "node BIGINT, neighbour BIGINT",
    )
    edges = materialize(
        tile_edges.union(pivot_comparisons.filter("linked").select("node", "pivot")),
        "links",
    )
    return edges.union(edges.select("neighbour", "node"))
