"""Range joins between the feed and the list of requested sequence ranges.

A range is half-open, ``start_seq <= match_seq_num < limit_seq``. The list is not validated: ranges
may be overlapping, duplicated, empty or inverted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.functions.numbers import floor_to_multiple
from fivestack.operators import feed
from fivestack.sources.archive import BLOCK_SIZE, BOUNDS
from fivestack.sources.range_list import RANGE_COLUMNS
from fivestack.sources.scratch import materialize

MAX_BROADCAST_CELLS = 1_000_000

_CELL_BITS = (0, 8, 16, 24, 32, 40, 48, 56)
_MAX_CELLS_PER_RANGE = 256


def _grid_cell_id(seq_num: Column, bits_col: str = "cell_bits") -> Column:
    return F.call_function("shiftright", seq_num, F.col(bits_col))


def _explode_range_cells(ranges: DataFrame) -> DataFrame:
    """Explode each non-empty range into its cells, using the finest grid within the cell limit."""
    first = F.col("start_seq")
    last = F.col("limit_seq") - 1

    def bits_if_within_limit(bits: int) -> Column:
        cell_span = F.try_subtract(F.shiftright(last, bits), F.shiftright(first, bits))
        return F.when(cell_span < _MAX_CELLS_PER_RANGE, bits)

    return (
        ranges.filter(F.col("start_seq") < F.col("limit_seq"))
        .withColumn("cell_bits", F.coalesce(*map(bits_if_within_limit, _CELL_BITS)))
        .withColumn(
            "cell", F.explode(F.sequence(_grid_cell_id(first), _grid_cell_id(last)))
        )
    )


def select_seq_ranges(
    records: DataFrame,
    ranges: DataFrame,
    keep_unwanted: bool = False,
    max_broadcast_cells: int = MAX_BROADCAST_CELLS,
) -> DataFrame:
    """Join each record to every range that contains its ``match_seq_num``.

    This is an equi-join on grid cells, so its cost does not depend on the number of ranges. A
    record looks up one cell on each grid in use; ranges of similar width share a grid. Up to
    ``max_broadcast_cells`` cells are broadcast; above that, a sort-merge join is used. With
    ``keep_unwanted``, each unmatched lookup yields a row with null range columns.
    """
    cells = _explode_range_cells(ranges)
    cell_count, grids = cells.agg(F.count("*"), F.collect_set("cell_bits")).first()
    join_strategy = "broadcast" if cell_count <= max_broadcast_cells else "merge"
    seq_num = F.col("match_seq_num")
    lookups = records.withColumn("grid", F.explode(F.lit(sorted(grids) or [0])))
    join_condition = (
        (F.col("grid") == F.col("cell_bits"))
        & (_grid_cell_id(seq_num, "grid") == F.col("cell"))
        & (F.col("start_seq") <= seq_num)
        & (seq_num < F.col("limit_seq"))
    )
    joined = lookups.join(
        cells.hint(join_strategy), join_condition, "left" if keep_unwanted else "inner"
    )
    return joined.select(*ranges.columns, *records.columns)


def select_block_lines(pages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the first occurrence of each feed match, once per distinct range that contains it.

    The ranges are applied first, so the text of out-of-range matches is never shuffled.
    """
    matches = feed.flatten_match_pages(pages).drop("match_id")
    in_range_matches = select_seq_ranges(matches, ranges.select(*BOUNDS).distinct())
    return feed.once_per_seq(in_range_matches, *BOUNDS).drop(
        *feed.FEED_POSITION_COLUMNS
    )


def _count_matches_per_range(seq_nums: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute ``matches`` and ``last_seq`` per matched ``range_ord`` from distinct ``seq_nums``."""
    return (
        select_seq_ranges(seq_nums, ranges)
        .groupBy("range_ord")
        .agg(F.count("*").alias("matches"), F.max("match_seq_num").alias("last_seq"))
    )


def _with_completion_status(ranges: DataFrame, max_seq_num: int | None) -> DataFrame:
    """Add completion flags to each range, given the highest sequence number seen in the feed.

    A range is ``complete`` once the feed reaches its limit. Processing follows list order and stops
    in the first incomplete range: that one is still ``reached``, those before it ``checkpointed``.
    """
    is_complete = (
        F.lit(False) if max_seq_num is None else F.col("limit_seq") <= max_seq_num
    )
    first_incomplete_ord = (
        ranges.filter(~is_complete).agg(F.min("range_ord")).first()[0]
    )
    is_reached = (
        F.lit(True)
        if first_incomplete_ord is None
        else F.col("range_ord") <= first_incomplete_ord
    )
    return ranges.withColumns(
        {
            "complete": is_complete,
            "reached": is_reached,
            "checkpointed": is_complete & is_reached,
        }
    )


def build_progress_report(
    ranges: DataFrame, range_counts: DataFrame, max_seq_num: int | None
) -> DataFrame:
    """Return every range with its ``matches``, the ``next_seq`` to fetch, and completion flags."""
    return (
        _with_completion_status(ranges, max_seq_num)
        .join(range_counts, "range_ord", "left")
        .select(
            *RANGE_COLUMNS,
            F.coalesce("matches", F.lit(0)).alias("matches"),
            F.coalesce(F.col("last_seq") + 1, "start_seq").alias("next_seq"),
            "complete",
            "reached",
            "checkpointed",
        )
    )


def _get_max_seq_num(records: DataFrame) -> int | None:
    """Return the highest ``match_seq_num``, or None if there is none."""
    return records.agg(F.max("match_seq_num")).first()[0]


def compute_progress_from_table(seq_nums: DataFrame, ranges: DataFrame) -> DataFrame:
    """Build the progress report from a materialized table of distinct ingested sequence numbers."""
    return build_progress_report(
        ranges, _count_matches_per_range(seq_nums, ranges), _get_max_seq_num(seq_nums)
    )


def range_progress(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute each range's progress from the records, deduplicated by sequence number."""
    seq_nums = materialize(records.select("match_seq_num").distinct(), "feed-numbers")
    return compute_progress_from_table(seq_nums, ranges).drop("reached")


def pending_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the ranges left for the next run: the first incomplete one and all that follow it."""
    range_status = _with_completion_status(ranges, _get_max_seq_num(records))
    return range_status.filter(~F.col("checkpointed")).select(*RANGE_COLUMNS)


def find_coverage_errors(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Find feed blocks with matches that fall in no range, or in several overlapping ranges."""
    seq_nums = records.select("match_seq_num").distinct()
    joined = select_seq_ranges(
        seq_nums, ranges.select(*BOUNDS).distinct(), keep_unwanted=True
    )
    return (
        joined.groupBy("match_seq_num")
        .agg(F.count("start_seq").alias("blocks"))
        .groupBy(
            floor_to_multiple(F.col("match_seq_num"), BLOCK_SIZE).alias("start_seq")
        )
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("blocks") == 0).alias("unwanted"),
            F.count_if(F.col("blocks") > 1).alias("overlapped"),
        )
        .filter(F.col("unwanted") + F.col("overlapped") > 0)
    )
