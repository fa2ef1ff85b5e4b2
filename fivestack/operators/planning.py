"""Find unfetched sequence ranges and assign them to collectors, without expanding the ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fivestack.functions.numbers import sums, total
from fivestack.operators.feed import page_listings
from fivestack.operators.histories import add_preceding_totals
from fivestack.sources.archive import BOUNDS
from fivestack.sources.scratch import materialize


def _boundary_deltas(ranges: DataFrame, delta_col: str) -> DataFrame:
    """Emit a delta of +1 ``at`` the start of each non-empty range, and -1 at its limit."""
    non_empty = ranges.filter(F.col("start_seq") < F.col("limit_seq"))
    deltas = F.stack(F.lit(2), "start_seq", F.lit(1), "limit_seq", F.lit(-1))
    return non_empty.select(deltas.alias("at", delta_col))


def find_unfetched_ranges(pages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the maximal ranges of requested sequence numbers that no non-empty page covers."""
    page_limit = F.least(F.array_max("matches.match_seq_num"), F.lit(2**63 - 2)) + 1
    non_empty_pages = page_listings(pages).filter(
        F.array_max("matches.match_seq_num").isNotNull()
    )
    coverage_deltas = _boundary_deltas(
        non_empty_pages.withColumn("limit_seq", page_limit), "covers"
    )
    deltas = _boundary_deltas(ranges, "wants").unionByName(
        coverage_deltas, allowMissingColumns=True
    )
    net_deltas = (
        deltas.groupBy("at")
        .agg(*sums("wants", "covers"))
        .filter("wants != 0 OR covers != 0")
    )
    increments = {"wanted": F.col("wants"), "covered": F.col("covers")}
    running_totals = add_preceding_totals(
        materialize(net_deltas, "steps"), [], increments, True, position="at"
    )
    is_gap_boundary = (
        "(wanted > 0 AND covered = 0) != (wanted + wants > 0 AND covered + covers = 0)"
    )
    boundaries = materialize(
        running_totals.filter(is_gap_boundary).select("at"), "edges"
    )
    return (
        add_preceding_totals(boundaries, [], {"earlier": F.lit(1)}, True, position="at")
        .groupBy(F.shiftright("earlier", 1))
        .agg(F.min("at").alias("start_seq"), F.max("at").alias("limit_seq"))
        .select(*BOUNDS)
    )


def split_ranges_evenly(ranges: DataFrame, num_collectors: int) -> DataFrame:
    """Split the ranges, in order, into one shard per collector; sizes differ by at most one."""
    start, limit, offset = map(F.col, (*BOUNDS, "before"))
    ranges = materialize(ranges, "runs")
    total_size = ranges.agg(total(limit - start)).first()[0]
    split_points = [
        F.lit(-(-total_size * shard // num_collectors))
        for shard in range(num_collectors + 1)
    ]
    shard_bounds = [F.array(*pair) for pair in zip(split_points, split_points[1:])]
    low = F.greatest(F.col("turn")[0] - offset, F.lit(0))
    high = F.least(F.col("turn")[1] - offset, limit - start)
    return (
        add_preceding_totals(
            ranges, [], {"before": limit - start}, True, position="start_seq"
        )
        .select("*", F.posexplode(F.array(*shard_bounds)).alias("collector", "turn"))
        .filter(low < high)
        .select("collector", start + low, start + high, high - low)
        .toDF("collector", *BOUNDS, "numbers")
    )
