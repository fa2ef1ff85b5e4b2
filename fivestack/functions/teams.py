"""Column expressions that represent each side of a match as a sorted array of hero or account ids.

Most matches list ten players in slot order. These use a fast path that avoids higher-order
functions, which Spark evaluates in interpreted mode.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fivestack.functions.players import is_radiant
from fivestack.schema import (
    ANONYMOUS_ACCOUNT,
    DIRE_SLOTS,
    NO_HERO,
    RADIANT_SLOTS,
    SLOTS,
    TEAM_SIZE,
)


def _int_array(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")


def has_regular_slots(slots: Column) -> Column:
    """Return whether all of a match's slots are among the ten regular slots."""
    regular_slots = _int_array(SLOTS)
    return (slots == regular_slots) | (
        F.array_size(F.array_except(slots, regular_slots)) == 0
    )


def _sorted_side_values(
    slots: Column, values: Column, side_slots: Sequence[int], fallback: Column
) -> Column:
    side_slice = F.slice(values, SLOTS.index(side_slots[0]) + 1, TEAM_SIZE)
    return F.sort_array(
        F.when(slots == _int_array(SLOTS), side_slice).otherwise(fallback)
    )


def roster(slots: Column, heroes: Column, side_slots: Sequence[int]) -> Column:
    """Return a side's sorted heroes, using the last one listed per slot or ``NO_HERO``."""

    def get_hero_for_slot(slot: Column) -> Column:
        reverse_position = F.array_position(F.reverse(slots), slot).cast("int")
        return F.coalesce(
            F.get(heroes, F.size(heroes) - reverse_position), F.lit(NO_HERO)
        )

    return _sorted_side_values(
        slots,
        heroes,
        side_slots,
        F.transform(_int_array(side_slots), get_hero_for_slot),
    )


def side_heroes(slots: Column, heroes: Column, side_slots: Sequence[int]) -> Column:
    """Return the sorted heroes of all players in a side's slots, regardless of player count."""
    filtered_heroes = F.filter(heroes, lambda _, index: slots[index].isin(*side_slots))
    return _sorted_side_values(slots, heroes, side_slots, filtered_heroes)


def side_accounts(slots: Column, accounts: Column, radiant: bool) -> Column:
    """Return a side's sorted, distinct identified accounts, including those in irregular slots."""
    side_slots = RADIANT_SLOTS if radiant else DIRE_SLOTS
    filtered_accounts = F.filter(
        accounts, lambda _, index: is_radiant(slots[index]) == radiant
    )
    excluded_ids = F.lit([None, ANONYMOUS_ACCOUNT])
    return F.array_except(
        _sorted_side_values(slots, accounts, side_slots, filtered_accounts),
        excluded_ids,
    )


def is_full_team(heroes: Column) -> Column:
    """Return whether a sorted array contains exactly five distinct, valid hero ids."""
    all_distinct = F.size(F.array_distinct(heroes)) == TEAM_SIZE
    return (F.size(heroes) == TEAM_SIZE) & (F.get(heroes, 0) > NO_HERO) & all_distinct


def heroes_at(heroes: Column, indices: Iterable[int]) -> Column:
    """Return a team's heroes at the given 0-based indices."""
    return F.array(*[heroes[index] for index in indices])


def hero_key(heroes: Column) -> Column:
    """Join hero ids into a key such as ``1.2.3.10``."""
    return F.array_join(heroes.cast("array<string>"), ".")
