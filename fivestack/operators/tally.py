"""Compute grouped aggregates and a job's counters in a single pass.

The counters are ordinary aggregates. Unlike accumulators, they stay exact when tasks are
recomputed after an executor is lost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.functions.numbers import total


def tally(
    matches: DataFrame,
    entries: Column,
    key: Column,
    measures: Sequence[Column],
    counters: Sequence[str] = (),
) -> DataFrame:
    """Explode each match's ``entries`` array and aggregate the elements by ``key``.

    ``key`` and ``measures`` refer to the element as ``entry``. Each of the ``counters``, columns of
    ``matches``, is added once per match to the group of its first entry. Matches without entries
    are grouped under the null key, so a counter's sum over the result is its sum over all matches.
    """
    exploded = matches.select(
        "*", F.posexplode_outer(entries).alias("entry_pos", "entry")
    )
    is_first_entry = F.coalesce("entry_pos", F.lit(0)) == 0
    counter_sums = [
        total(F.when(is_first_entry, F.col(name))).alias(name) for name in counters
    ]
    return exploded.groupBy(key).agg(*measures, *counter_sums)
