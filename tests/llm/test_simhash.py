"""Test SimHash against a reference implementation and pair search against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from fivestack.llm import simhash
from tests.compare import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import TEXTS_SCHEMA, replace_words, create_df, prose

SPARK_HASH_SEED = 42


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = set(re.findall(r"[^\W_]+", (text or "").lower()))
    features = [
        (xxhash.xxh64_intdigest(w.encode(), SPARK_HASH_SEED), min(len(w), 12))
        for w in words
    ]
    bit_sums = [
        sum(w if hashed >> bit & 1 else -w for hashed, w in features)
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(2**bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def test_fingerprints_match_reference_including_edge_cases(spark):
    rng = random.Random(1)
    texts = [prose(rng, 50, lang) for lang in ("aa", "bb", "cc")] + [
        "pad " * 300_000 + "final"
    ]
    rows = [
        *enumerate([*texts, None, "", "?!", "tied vote", "VOTE, tied!"]),
        (0, "other"),
        (None, "a"),
    ]
    result = simhash.compute_fingerprints(
        create_df(spark, f"{TEXTS_SCHEMA}, word INT", [(*r, 1) for r in rows * 2])
    )
    assert_same_rows(
        result, [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))


def test_distance_increases_with_fraction_of_changed_words(spark):
    rng = random.Random(2)
    text = prose(rng, 1000)
    rows = [
        (changes, replace_words(rng, text, changes)) for changes in (0, 2, 200, 1000)
    ]
    fingerprints = dict(
        collect_tuples(
            simhash.compute_fingerprints(create_df(spark, TEXTS_SCHEMA, rows))
        )
    )
    small, medium, large = (
        hamming_distance(fingerprints[0], fingerprints[changes])
        for changes in (2, 200, 1000)
    )
    assert small <= 3 < medium < large


@pytest.mark.parametrize("radius, blocks, slice_size", [(3, 6, 512), (4, 5, 16)])
def test_near_pairs_and_neighbour_counts_match_brute_force(
    spark, radius, blocks, slice_size
):
    rng = random.Random(3)
    centres = [0, 2**64 - 1] + [rng.getrandbits(64)] * 4
    masks = (
        sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(400)
    )
    values = [to_signed_int64(rng.choice(centres) ^ mask) for mask in masks]
    fingerprints = create_df(
        spark, "fingerprint BIGINT, front INT", [(v, 1) for v in [*values, None]]
    )
    pairs = [
        (a, b, d)
        for a, b in combinations(sorted(set(values)), 2)
        if (d := hamming_distance(a, b)) <= radius
    ]
    assert_same_rows(
        simhash.find_near_pairs(fingerprints, radius, blocks, slice_size), pairs
    )
    counts = Counter(fingerprint for pair in pairs for fingerprint in pair[:2])
    assert_same_rows(
        simhash.count_neighbours(fingerprints, radius, blocks, slice_size),
        list(counts.items()),
    )


def test_hamming_similarity_and_hex_formatting(spark):
    low = F.lit(255).cast("long")
    high = F.lit(-1).cast("long")
    result = spark.range(1).select(
        simhash.as_hex(low), simhash.as_hex(high), simhash.hamming_similarity(low, high)
    )
    assert collect_tuples(result) == [("00000000000000ff", "f" * 16, 0.125)]


def test_empty_input_returns_no_rows(spark):
    fingerprints = simhash.compute_fingerprints(create_df(spark, TEXTS_SCHEMA, []))
    assert fingerprints.count() == simhash.find_near_pairs(fingerprints).count() == 0
