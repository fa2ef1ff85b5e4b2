"""A split-block Bloom filter of match ids, stored as a table so it need not fit on one machine.

Each id hashes to one row of eight 64-bit words and sets one bit in each. At 40 ids per row, this
takes under two bytes per id, with a false positive rate of about 1 in 250.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.functions.numbers import bit_mask

IDS_PER_FILTER_ROW = 40

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
BLOOM_FILTER_SCHEMA = ", ".join(
    f"{name} BIGINT" for name in ("row", "row_count", *_WORD_COLUMNS)
)


def _filter_row_index(row_count: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("row"), "match_id"), F.lit(row_count)).alias("row")


def _bit_masks() -> dict[str, Column]:
    digest = F.xxhash64(F.lit("bits"), "match_id")
    return {
        word: bit_mask(F.shiftright(digest, 6 * i).bitwiseAND(63))
        for i, word in enumerate(_WORD_COLUMNS)
    }


def build_bloom_filter(ids: DataFrame, expected_count: int) -> DataFrame:
    """Build a Bloom filter on ``match_id``, sized for ``expected_count`` distinct values."""
    row_count = max(1, math.ceil(expected_count / IDS_PER_FILTER_ROW))
    words = [F.bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
    rows = ids.groupBy(_filter_row_index(row_count)).agg(*words)
    return rows.withColumn("row_count", F.lit(row_count).cast("long"))


def probe_bloom_filter(
    ids: DataFrame, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, true for every ``match_id`` in the filter and for rare false positives."""
    first_row = bloom_filter.select("row_count").first()
    all_set = reduce(
        and_, [F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()]
    )
    probes = ids.select(
        "*", _filter_row_index(first_row["row_count"] if first_row else 1)
    )
    might_contain = F.coalesce(all_set, F.lit(False)).alias(output_col)
    return probes.join(bloom_filter, "row", "left").select(*ids.columns, might_contain)
