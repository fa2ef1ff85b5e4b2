"""Algorithms on an undirected graph, given as ``(node, neighbour)`` edges in both directions.

Each iteration is materialized to shared storage, which truncates the lineage and limits the cost of
executor loss to one iteration. Edges of high-degree nodes are reduced before the shuffle and joined
only with materialized tables, so adaptive query execution (AQE) can split the skewed partitions.
"""

from functools import reduce
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.operators import graph_kernels
from fivestack.sources.scratch import Steps, materialize, new_scratch_path

cloudpickle.register_pickle_by_value(graph_kernels)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the graph, so neither side is broadcast.

    Ids compress well, so Spark would otherwise consider millions of them small enough to broadcast.
    """
    return df.hint("merge")


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the lowest per-step hash that any task can connect it to."""

    def salted_hash(column: str) -> Column:
        return F.xxhash64(F.lit(step), column).alias(f"{column}_lot")

    return (
        edges.select("node", "neighbour", salted_hash("node"), salted_hash("neighbour"))
        .mapInArrow(graph_kernels.lowest_lots, "node BIGINT, leader BIGINT")
        .groupBy("node")
        .agg(F.min_by("leader", salted_hash("leader")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Merge nodes that share a leader, dropping self-loops and duplicate edges."""
    return (
        edges.join(leaders, "node")
        .join(leaders.toDF("neighbour", "other_leader"), "neighbour")
        .filter(F.col("leader") != F.col("other_leader"))
        .select(F.col("leader").alias("node"), F.col("other_leader").alias("neighbour"))
        .distinct()
    )


def _compose_leader_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("leader", "successor"), "leader", "left")
    return joined.select("node", F.coalesce("successor", "leader").alias("leader"))


def assign_group_ids(members: DataFrame) -> DataFrame:
    """Convert ``(node, leader)`` to ``(node, group_id, group_size)``; the id is the lowest node."""
    members = materialize(members, "members")
    groups = members.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return members.join(
        hint_shuffle_join(materialize(groups, "groups")), "leader"
    ).drop("leader")


def find_component_leaders(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for every node with an edge; connected nodes share a leader.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each step removes a constant
    fraction of the nodes in expectation, so even a long chain takes a logarithmic number of steps.
    """
    mappings: list[DataFrame] = []
    edge_steps = Steps("edges")
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_select_leaders(edges, len(mappings)), "leaders"))
        edges = edge_steps.advance(_contract_edges(edges, mappings[-1]))
    edge_steps.release()
    return reduce(_compose_leader_mappings, reversed(mappings))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, group_id, group_size)`` for every node with an edge."""
    return assign_group_ids(find_component_leaders(edges))


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, hops, source)`` for every node reachable from ``sources``.

    Ties go to the lowest source. Paths grow by at least one hop per step, and by more when the next
    edges are in the same partition. After step k, paths of up to k hops are final. They are written
    out and their incoming edges pruned, so each step reads less data. The search converges when no
    node's path improves.
    """
    path = F.struct("hops", "source", "fresh")
    hops = F.col("hops")
    is_frontier = F.col("fresh")
    settled_dir = new_scratch_path(edges.sparkSession, "settled")
    path_steps = Steps("routes")
    edge_steps = Steps("edges")
    paths = sources.withColumns(
        {"hops": F.lit(0), "source": F.col("node"), "fresh": F.lit(True)}
    )
    for step in count():
        paths = path_steps.advance(paths)
        has_converged = paths.filter(is_frontier).isEmpty()
        paths.filter((hops < step) | has_converged).write.parquet(
            settled_dir, mode="append"
        )
        if has_converged:
            break
        settled_nodes = paths.filter(hops == step).select(
            F.col("node").alias("neighbour")
        )
        edges = edge_steps.advance(
            edges.select("node", "neighbour").join(settled_nodes, "neighbour", "anti")
        )
        paths = (
            edges.join(paths, "node", "left")
            .mapInArrow(
                graph_kernels.shorter_routes, "node BIGINT, hops INT, source BIGINT"
            )
            .withColumn("fresh", F.lit(True))
            .unionByName(paths.filter(hops >= step).withColumn("fresh", F.lit(False)))
            .groupBy("node")
            .agg(F.min(path).alias("route"))
            .select("node", "route.*")
        )
    path_steps.release()
    edge_steps.release()
    return (
        edges.sparkSession.read.schema(paths.schema).parquet(settled_dir).drop("fresh")
    )


def compute_label_votes(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return each node's highest-weight label (``best``) and its current label's weight (``held``).

    ``members`` holds ``(node, leader)`` for all nodes. Ties go to the node's current label, and
    then to the highest label.
    """
    labels = hint_shuffle_join(members.toDF("neighbour", "leader"))
    votes = edges.join(labels, "neighbour").drop("neighbour")
    is_current_label = F.col("own").isNotNull()
    weight = F.coalesce("weight", F.lit(0))
    return (
        votes.unionByName(
            members.withColumn("own", F.col("leader")), allowMissingColumns=True
        )
        .groupBy("node", "leader")
        .agg(F.sum("weight").alias("weight"), F.max("own").alias("own"))
        .groupBy("node")
        .agg(
            F.max("own").alias("leader"),
            F.max(F.struct(weight, is_current_label, "leader"))["leader"].alias("best"),
            F.max(F.when(is_current_label, weight)).alias("held"),
        )
    )


def label_propagation(edges: DataFrame) -> DataFrame:
    """Detect communities as ``(node, group_id, group_size)``, given an integer edge ``weight``.

    At convergence, no node has more edge weight to another community than to its own. Steps first
    alternate between moves to lower and to higher labels, as long as the total intra-community
    weight increases. After that, a per-step hash decides which communities may lose members and
    which may gain them, so that every move increases the total. The total is bounded, which
    guarantees termination. The result does not depend on row order.
    """
    leader = F.col("leader")
    best = F.col("best")
    steps = Steps("labels")
    members = edges.select("node", F.col("node").alias("leader")).distinct()
    votes = steps.advance(compute_label_votes(edges, members))
    scores = [-1, -1]
    is_improving = True
    for step in count():
        unstable_count, score = votes.agg(
            F.count_if(best != leader), F.sum("held")
        ).first()
        if not unstable_count:
            break
        is_improving = is_improving and score > scores[-2]
        scores.append(score)
        if is_improving:
            can_move = best > leader if step % 2 else best < leader
        else:
            can_move = (F.xxhash64(F.lit(step), leader) < 0) & (
                F.xxhash64(F.lit(step), best) >= 0
            )
        members = votes.select(
            "node", F.when(can_move, best).otherwise(leader).alias("leader")
        )
        votes = steps.advance(compute_label_votes(edges, members))
    communities = assign_group_ids(votes.select("node", "leader"))
    steps.release()
    return communities
