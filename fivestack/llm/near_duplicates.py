"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Multi-index keys match all signatures within the Hamming radius. The connected components of
   these matches are the candidate groups.
3. Texts are fetched only for candidates, and matches are verified on their full shingle sets.

The join is exact, so the only source of error is the MinHash estimate. It misses about 5 in a
million pairs at a similarity of exactly 80%, and fewer than 1 in 10^9 at 85%.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fivestack.llm.frames import (
    broadcast_if_small,
    map_batches,
    sanitized_text,
    with_kernel_columns,
)
from fivestack.llm.kernels import minhash
from fivestack.llm.linking import BLOCK_BYTES, find_spanning_edges
from fivestack.operators.graph import find_component_leaders
from fivestack.sources.scratch import materialize, materialized

SHINGLE_WORDS = 5
MIN_PERCENT = 80


def _row_key() -> Column:
    """Build a key from the id and text hash to distinguish rows with null or duplicate ids."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    keyed_docs = docs.select("doc_id", _row_key().alias("row_key"), "text")
    kernel = partial(minhash.sketch, width=shingle_words)
    schema = "n_shingles BIGINT, digest BINARY, signature BINARY"
    return with_kernel_columns(keyed_docs, kernel, sanitized_text(), schema).drop(
        "text"
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a ``node`` id and its ``first`` document."""
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(sort_key).alias("first"), F.any_value("signature").alias("signature")
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_shared_postings(nodes: DataFrame) -> DataFrame:
    """Return ``(group, node)`` for index keys shared by multiple nodes, using a single shuffle.

    A key that repeats within a task is already known to be shared, so the repeats are salted by
    node. To limit skew, only one posting per batch is sent to the partition that counts a hot key.
    """
    postings = nodes.select("node", "signature").transform(
        map_batches, minhash.postings, "group BIGINT, node BIGINT, company TINYINT"
    )
    salt = F.when(F.col("company") == minhash.AGAIN, F.col("node"))
    postings_with_counts = postings.withColumn(
        "holders", F.count("*").over(Window.partitionBy("group", salt))
    )
    is_shared = (F.col("holders") > 1) | (F.col("company") != minhash.ALONE)
    return postings_with_counts.filter(is_shared).select("group", "node")


def _count_key_collisions(postings: DataFrame) -> DataFrame:
    """Count key collisions per node. Nodes central to a near-duplicate cluster have the most."""
    key_counts = materialize(postings.groupBy("group").count(), "key-sizes")
    return (
        postings.join(key_counts, "group")
        .groupBy("node")
        .agg(F.sum("count").alias("standing"))
    )


def _find_candidate_groups(nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``(group, node, standing)`` for nodes with a neighbour within the Hamming radius."""
    with materialized(_find_shared_postings(nodes), "postings") as postings:
        collision_counts = materialize(_count_key_collisions(postings), "standings")
        members = postings.join(broadcast_if_small(collision_counts), "node")
        signatures = nodes.select("node", F.col("signature").alias("payload"))
        signatures = signatures.join(
            broadcast_if_small(collision_counts), "node", "left_semi"
        )
        edges = find_spanning_edges(
            members,
            materialize(signatures, "signatures"),
            minhash.HammingMatcher,
            block_bytes,
        )
    return (
        find_component_leaders(edges)
        .withColumnRenamed("leader", "group")
        .join(collision_counts, "node")
    )


def _get_node_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(node, payload)`` with the text for each row of ``candidates (node, row_key)``."""
    keyed_docs = docs.select(_row_key().alias("row_key"), "text")
    candidate_docs = keyed_docs.join(
        broadcast_if_small(candidates.select("node", "row_key")), "row_key"
    )
    return candidate_docs.groupBy("node").agg(
        F.any_value(sanitized_text()).alias("payload")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, min_percent: int, block_bytes: int
) -> DataFrame:
    """Return ``(doc_id, row_key, n_shingles, first)`` per row; ``first`` is null for blank text."""
    if shingle_words < 1 or not MIN_PERCENT <= min_percent <= 100:
        raise ValueError(
            f"need at least one word and a similarity of {MIN_PERCENT} to 100 percent"
        )
    sketches = materialize(_compute_sketches(docs, shingle_words), "sketches")
    nodes = materialize(_deduplicate_sketches(sketches), "nodes")
    candidates = _find_candidate_groups(nodes, block_bytes).join(
        nodes.select("node", "first.row_key"), "node"
    )
    candidates = materialize(candidates, "families")
    matcher = partial(minhash.JaccardMatcher, width=shingle_words, percent=min_percent)
    with materialized(_get_node_texts(docs, candidates), "texts") as texts:
        edges = find_spanning_edges(
            candidates.drop("row_key"), texts, matcher, block_bytes
        )

    components = nodes.join(find_component_leaders(edges), "node", "left")
    components = materialize(
        components.select("digest", "first", F.nvl("leader", "node").alias("leader")),
        "led",
    )
    canonical_docs = materialize(
        components.groupBy("leader").agg(F.min("first").alias("first")), "firsts"
    )
    canonical_by_digest = components.drop("first").join(canonical_docs, "leader")
    assignments = sketches.join(canonical_by_digest, "digest", "left")
    return assignments.select("doc_id", "row_key", "n_shingles", "first")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs (doc_id, text)``.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. A text's shingle set contains
    its distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two texts
    match if their Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is the
    smallest id in the connected component, and ``kept`` flags the rows with that id.

    Null or blank texts have no shingles and no matches. Long texts are not truncated. Duplicate rows
    are preserved with identical results. Rows that share an id are treated as separate documents.
    Null ids sort last. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    has_words = F.col("first").isNotNull()
    component_id = F.when(has_words, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    return _assign_duplicate_groups(
        docs, shingle_words, min_percent, block_bytes
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id, with all columns, per ``near_duplicate_groups`` group.

    Among rows with the same id and text, an arbitrary one is kept. Only those rows are aggregated.
    The rest are anti-joined with the duplicate keys, which shuffles only if there are too many keys
    to broadcast.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, min_percent, BLOCK_BYTES)
    is_canonical = F.nvl("first.row_key", "row_key") == F.col("row_key")
    key_counts = groups.groupBy("row_key", is_canonical.alias("is_first")).count()
    duplicate_keys = materialize(
        key_counts.filter("count > 1 OR NOT is_first"), "surplus"
    )
    keyed_docs = docs.select(_row_key().alias("row_key"), F.struct("*").alias("row"))
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "row_key", "left_anti"
    )
    exact_duplicates = keyed_docs.join(
        broadcast_if_small(duplicate_keys.filter("is_first")), "row_key", "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["row_key"])).select(
        "row.*"
    )
