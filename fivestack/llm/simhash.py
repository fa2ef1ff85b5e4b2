"""SimHash fingerprinting and near-duplicate search, using only built-in DataFrame functions.

Each distinct word's hash casts a weighted vote on every bit (Charikar, 2002), so texts that share
more vocabulary have more matching fingerprint bits. Near-duplicates are found with permuted block
tables (Manku, Jain and Das Sarma, 2007).
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.llm.frames import sanitized_text
from fivestack.sources.scratch import materialize, materialized

BITS = 64
RADIUS = 3
BLOCKS = 6
SLICE_SIZE = 512

# Word length is a proxy for rarity. Weighting by it keeps fingerprints independent of the corpus.
_MAX_WEIGHT = 12


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` and the 64-bit ``fingerprint`` of each document's full ``text``.

    Words are lower-cased runs of letters and digits. Votes are partially aggregated map-side, so no
    text is shuffled. A tied vote gives a 0 bit, so a null or wordless text has fingerprint 0. Null
    keys are kept. Rows with the same keys and text are deduplicated. Other columns are ignored, and
    empty input produces an empty result.
    """
    words = F.array_distinct(F.split(F.lower(sanitized_text()), r"[^\p{L}\p{M}\p{N}]+"))
    terms = docs.select(
        F.struct(*keys).alias("key"), F.xxhash64("text").alias("text_hash"), "text"
    )
    terms = terms.select(
        "key", "text_hash", F.explode(words).alias("word")
    ).withColumns(
        {
            "hash": F.xxhash64("word"),
            "weight": F.least(F.length("word"), F.lit(_MAX_WEIGHT)),
        }
    )
    votes = [
        F.expr(f"sum(((shiftright(hash, {bit}) & 1) * 2 - 1) * weight)").alias(
            f"vote_{bit}"
        )
        for bit in range(BITS)
    ]
    bits = " | ".join(
        f"shiftleft(CAST(vote_{bit} > 0 AS BIGINT), {bit})" for bit in range(BITS)
    )
    vote_totals = terms.groupBy("key", "text_hash").agg(*votes)
    return vote_totals.select("key.*", F.expr(bits).alias("fingerprint"))


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return the bitmask of the prefix blocks of each permuted table.

    Fingerprints within ``radius`` bits match on at least ``blocks - radius`` blocks, and every
    combination of that many blocks is the prefix of one table.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("there must be more blocks than bits that may differ")
    boundaries = [BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    unsigned_masks = map(sum, combinations(block_masks, blocks - radius))
    return [mask - 2**BITS * (mask >> BITS - 1) for mask in unsigned_masks]


def _bucket_slices(unique_df: DataFrame, masks: Column, slice_size: int) -> DataFrame:
    """Hash-partition each non-singleton bucket into ``slices`` lists of about ``slice_size``."""
    entries = unique_df.select(
        "fingerprint", F.posexplode(masks).alias("table", "mask")
    ).select(
        "fingerprint",
        "table",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("front"),
    )
    sizes = entries.groupBy("table", "front").count().filter(F.col("count") > 1)
    buckets = sizes.select(
        "table", "front", F.ceil(F.col("count") / slice_size).alias("slices")
    )
    return (
        entries.join(materialize(buckets, "buckets"), ["table", "front"])
        .withColumn("slice", F.pmod(F.xxhash64("fingerprint"), "slices"))
        .groupBy("table", "front", "slices", "slice")
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _build_neighbour_lists(
    fingerprints: DataFrame, radius: int, blocks: int, slice_size: int
) -> DataFrame:
    """Return ``(fingerprint, near)`` rows that list each neighbour once, in bounded-size arrays."""
    masks = [F.lit(mask).cast("long") for mask in table_masks(radius, blocks)]
    with materialized(
        fingerprints.select("fingerprint").dropna().distinct(), "distinct"
    ) as unique_df:
        slices = materialize(
            _bucket_slices(unique_df, F.array(*masks), slice_size), "slices"
        )
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    left_slices = slices.select(
        "table", "front", "slice", partner.alias("partner"), "members"
    )
    right_slices = left_slices.toDF("table", "front", "partner", "slice", "others")

    def is_new_neighbour(other: Column) -> Column:
        diff_bits = F.col("fingerprint").bitwiseXOR(other)
        prefix_diffs = F.array(*(diff_bits.bitwiseAND(mask) for mask in masks))
        is_first_table = F.array_position(prefix_diffs, 0) - 1 == F.col("table")
        return F.bit_count(diff_bits).between(1, radius) & is_first_table

    return (
        left_slices.join(right_slices, ["table", "front", "slice", "partner"])
        .withColumn("fingerprint", F.explode("members"))
        .select("fingerprint", F.filter("others", is_new_neighbour).alias("near"))
    )


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    blocks: int = BLOCKS,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return ``(fingerprint, other, distance)`` for distinct fingerprints within ``radius`` bits.

    Each pair appears once, with the smaller fingerprint first. Duplicates are not expanded: join
    back to ``fingerprints`` to get the documents. Null fingerprints are ignored. Skewed buckets are
    split into slices that are compared pairwise, across as many tasks as needed.
    """
    neighbours = _build_neighbour_lists(fingerprints, radius, blocks, slice_size)
    pairs = neighbours.select("fingerprint", F.explode("near").alias("other"))
    pairs = pairs.filter(F.col("fingerprint") < F.col("other"))
    return pairs.withColumn("distance", distance(F.col("fingerprint"), F.col("other")))


def count_neighbours(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    blocks: int = BLOCKS,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return ``(fingerprint, n_near)``, the number of neighbours of each fingerprint that has any.

    Counts the pairs that ``find_near_pairs`` would return, without exploding them into rows.
    """
    neighbours = _build_neighbour_lists(fingerprints, radius, blocks, slice_size)
    counts = neighbours.groupBy("fingerprint").agg(
        F.sum(F.array_size("near")).alias("n_near")
    )
    return counts.filter(F.col("n_near") > 0)
