"""Test near-duplicate grouping against exact all-pairs Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fivestack.llm import near_duplicates
from fivestack.llm.kernels import minhash
from fivestack.llm.kernels.linking import find_tile_spanning_edges
from fivestack.llm.linking import find_spanning_edges
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import TEXTS_SCHEMA, replace_words, create_df, prose


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(rows, width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (m, n) for (m, a), (n, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n, _ in rows
    ]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    base_text = prose(rng, 100)
    prefix = prose(rng, 70)
    edit_chain = [prose(rng, 100)]
    for _ in range(30):
        edit_chain.append(replace_words(rng, edit_chain[-1], 2))
    variants = [replace_words(rng, base_text, rng.randint(0, 9)) for _ in range(200)]
    prefixed_texts = [f"{prefix} {prose(rng, rng.randint(3, 30))}" for _ in range(80)]
    exactly_at_threshold = ["a b c d e f", "a b c d e", "a b c d"]
    edge_cases = [
        None,
        "",
        " \t",
        "Word",
        "wORD ",
        "É",
        "é",
        "no\xa0break",
        "la la la",
        "la la",
    ]
    return (
        edit_chain
        + variants
        + prefixed_texts
        + exactly_at_threshold
        + edge_cases
        + [prose(rng)] * 150
    )


@pytest.mark.parametrize(
    "width, block_bytes", [(2, 16_000), (5, near_duplicates.BLOCK_BYTES)]
)
def test_groups_match_brute_force(spark, width, block_bytes):
    texts = make_edge_case_texts()
    rows = list(zip(random.Random(2).sample(range(-500, 500), len(texts)), texts))
    groups_df = near_duplicates.near_duplicate_groups(
        create_df(spark, TEXTS_SCHEMA, rows), width, 80, block_bytes
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(rows, width))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = random.Random(3)
    long_text = prose(rng, 50_000)
    text_a = prose(rng)
    text_b = prose(rng)
    shared_prefix_text = long_text[: len(long_text) // 2] + prose(rng, 25_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (2, replace_words(rng, long_text, 50)),
        (3, shared_prefix_text),
        (None, text_a),
    ]
    rows += [(2, text_a), (None, text_b), (4, None), (5, None)]
    docs_df = create_df(
        spark, f"{TEXTS_SCHEMA}, row_key INT, row INT", [(*row, 7, 8) for row in rows]
    )
    groups_df = near_duplicates.near_duplicate_groups(docs_df).select(
        "doc_id", "component_id", "kept"
    )
    retained_ids = [1, 1, 3, 2, None, 4, 5]
    assert_same_rows(
        groups_df,
        [(n, n, True) for n in retained_ids] + [(2, 1, False), (None, 2, False)],
    )
    expected_rows = [(*rows[index], 7, 8) for index in (0, 3, 5, 6, 7, 8)]
    assert_same_rows(near_duplicates.drop_near_duplicates(docs_df), expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicates.near_duplicate_groups(
            create_df(spark, TEXTS_SCHEMA, [])
        ).count()
        == 0
    )


def test_signatures_at_hamming_radius_share_an_index_key_in_worst_case():
    rng = np.random.default_rng(4)
    for single_error_chunk in range(minhash.CHUNKS):
        errors = np.zeros((minhash.CHUNKS, minhash.CHUNK_LENGTH), np.uint8)
        for chunk, row in enumerate(errors):
            row[
                rng.choice(
                    len(row), 1 if chunk == single_error_chunk else 2, replace=False
                )
            ] = 129
        signature = rng.integers(0, 256, minhash.SYMBOLS, np.uint8)
        assert np.count_nonzero(errors) == minhash.RADIUS
        keys = minhash.index_keys(np.stack([signature, signature ^ errors.ravel()]))
        assert sum(a == b for a, b in keys) == 1


def test_pairs_at_similarity_threshold_are_within_hamming_radius():
    pairs = [[f"w{pair}_{n}" for n in range(100)] for pair in range(2000)]
    texts = [" ".join(part) for words in pairs for part in (words[:90], words[10:])]
    signatures = minhash.sketch(pa.array(texts), 1)[2].to_pylist()
    symbols = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(pairs), 2, -1)
    distances = (symbols[:, 0] != symbols[:, 1]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * minhash.SYMBOLS, rel=0.02)
    assert distances.std() < 1.05 * (0.16 * minhash.SYMBOLS) ** 0.5
    assert distances.max() <= minhash.RADIUS


def test_tile_of_near_duplicates_needs_linear_comparisons():
    compared_nodes = []

    def match_all(pivot, candidates):
        compared_nodes.extend(candidates)
        return np.ones(len(candidates), dtype=bool)

    assert (
        len(list(find_tile_spanning_edges(np.arange(500), match_all)))
        == len(compared_nodes)
        == 499
    )


def test_finds_edges_across_blocks_regardless_of_pivot(spark):
    rng = np.random.default_rng(5)
    signatures = np.zeros((120, minhash.SYMBOLS), np.uint8)
    for node in range(1, len(signatures)):
        distance = minhash.RADIUS + (node % 40 == 0)
        signatures[node] = signatures[node - 1]
        signatures[node, rng.choice(minhash.SYMBOLS, distance, replace=False)] = node
    payloads_df = create_df(
        spark, "node BIGINT, payload BINARY", enumerate(map(bytes, signatures))
    )
    members_df = payloads_df.selectExpr("0L AS group", "node", "node = 20 AS standing")
    edges = collect_tuples(
        find_spanning_edges(
            members_df, payloads_df, minhash.HammingMatcher, block_bytes=10_000
        )
    )
    assert find_connected_components(range(120), edges) == {
        node: node // 40 * 40 for node in range(120)
    }
