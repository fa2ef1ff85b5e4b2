"""Arithmetic on counts and sequence numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def games_and_wins(won: Column | str = "won") -> list[Column]:
    """Return the ``games`` and ``wins`` aggregates for input with one row per game."""
    return [F.count("*").alias("games"), F.count_if(won).alias("wins")]


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def win_rate() -> Column:
    """Return ``wins / games``, aliased as ``win_rate``."""
    return (F.col("wins") / F.col("games")).alias("win_rate")


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer towards negative infinity to a multiple of ``step``."""
    return F.try_subtract(number, F.pmod(number, F.lit(step)))


def floor_to_power_of_two(count: Column) -> Column:
    """Round a positive integer down to a power of two."""
    return bit_mask(F.length(F.bin(count)) - 1)


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``bit_index`` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))


def wilson_lower_bound(wins: Column, games: Column, z: float = 1.96) -> Column:
    """Return the Wilson score lower bound for a win rate, or null if there are no games."""
    rate = wins / games
    margin = z * F.sqrt(rate * (1 - rate) / games + z * z / (4.0 * games * games))
    bound = (rate + z * z / (2.0 * games) - margin) / (1 + z * z / games)
    return F.when(wins > 0, bound).when(games > 0, 0.0)
