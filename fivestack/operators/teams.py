"""Extract each side's heroes from public and tournament matches.

A *roster* always has five entries: it is read slot by slot, with hero 0 where a slot is empty. A
*full team* is stricter: exactly five players with five distinct valid heroes. A *line-up* is the
sorted ``heroes`` array of either.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.functions import teams
from fivestack.functions.arrays import has_no_nulls
from fivestack.functions.binding import evaluate_once
from fivestack.functions.numbers import games_and_wins
from fivestack.functions.players import is_competitive
from fivestack.operators.matches import keep_decided, keep_public_and_tournament
from fivestack.operators.tally import tally
from fivestack.schema import DIRE_SLOTS, RADIANT_SLOTS, TEAM_SIZE


def _build_side_structs(radiant: Column, dire: Column) -> Column:
    def build_side(name: str, heroes: Column, won: Column) -> Column:
        return F.struct(
            F.lit(name).alias("side"), heroes.alias("heroes"), won.alias("won")
        )

    radiant_win = F.col("radiant_win")
    return F.array(
        build_side("radiant", radiant, radiant_win),
        build_side("dire", dire, ~radiant_win),
    )


def _with_rosters(matches: DataFrame) -> DataFrame:
    """Add ``rosters``, an array of both sides; null for a match that cannot be read by slot."""
    slots = F.col("players.player_slot")
    picks = F.col("players.hero_id")
    is_valid = (
        is_competitive(F.col("lobby_type"))
        & F.col("radiant_win").isNotNull()
        & teams.has_regular_slots(slots)
        & has_no_nulls(picks)
    )
    rosters = _build_side_structs(
        teams.roster(slots, picks, RADIANT_SLOTS),
        teams.roster(slots, picks, DIRE_SLOTS),
    )
    return matches.withColumn("rosters", F.when(is_valid, rosters))


def team_rosters(matches: DataFrame) -> DataFrame:
    """Explode each valid match into two roster rows, adding ``side``, ``heroes`` and ``won``."""
    with_rosters = _with_rosters(keep_public_and_tournament(matches))
    sides = with_rosters.select("*", F.inline_outer("rosters")).drop(
        "players", "rosters"
    )
    return sides.filter(F.col("side").isNotNull())


def roster_tally(matches: DataFrame, counters: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``games``, ``wins`` and ``counters`` per roster line-up, across both sides."""
    key = F.col("entry.heroes").alias("heroes")
    measures = games_and_wins("entry.won")
    return tally(_with_rosters(matches), F.col("rosters"), key, measures, counters)


def _with_side_heroes(matches: DataFrame) -> DataFrame:
    slots = F.col("players.player_slot")
    heroes = F.col("players.hero_id")
    sides = {
        "radiant": teams.side_heroes(slots, heroes, RADIANT_SLOTS),
        "dire": teams.side_heroes(slots, heroes, DIRE_SLOTS),
    }
    return (
        keep_decided(keep_public_and_tournament(matches))
        .withColumns(sides)
        .drop("players")
    )


def full_teams(matches: DataFrame) -> DataFrame:
    """Return one row per full team: the match's columns plus ``side``, ``heroes`` and ``won``."""
    side_rows = F.inline(_build_side_structs(F.col("radiant"), F.col("dire")))
    sides = _with_side_heroes(matches).select("*", side_rows).drop("radiant", "dire")
    return sides.filter(teams.is_full_team(F.col("heroes")))


def full_drafts(matches: DataFrame) -> DataFrame:
    """Return the matches between two full teams, with their heroes in ``radiant`` and ``dire``."""
    drafts = _with_side_heroes(matches).withColumn(
        "draft", evaluate_once(F.struct("radiant", "dire"))
    )
    sides = drafts.withColumns(
        {side: F.col("draft")[side] for side in ("radiant", "dire")}
    )
    both_teams_full = teams.is_full_team(F.col("radiant")) & teams.is_full_team(
        F.col("dire")
    )
    return sides.drop("draft").filter(both_teams_full)


def aggregate_lineup_stats(matches: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate full teams' ``games`` and ``wins`` by ``group_cols`` and line-up."""
    return full_teams(matches).groupBy(*group_cols, "heroes").agg(*games_and_wins())


def leave_one_out(lineups: DataFrame) -> DataFrame:
    """Explode each line-up into five rows, with each hero in turn as ``fifth_hero_id``.

    ``fifth_pos`` is that hero's index in ``heroes``. The other four are in ``teammates`` and,
    joined by dots, in ``team_key``.
    """
    heroes = F.col("heroes")
    positions = range(TEAM_SIZE)
    teammate_arrays = [
        teams.heroes_at(heroes, (i for i in positions if i != fifth_pos))
        for fifth_pos in positions
    ]
    picks = lineups.select(
        "*", F.posexplode(F.array(*teammate_arrays)).alias("fifth_pos", "teammates")
    )
    return picks.withColumns(
        {
            "team_key": teams.hero_key(F.col("teammates")),
            "fifth_hero_id": heroes[F.col("fifth_pos")],
        }
    )


def explode_hero_pairs(lineups: DataFrame) -> DataFrame:
    """Explode each line-up into its ten hero pairs, with ``hero_a`` less than ``hero_b``."""
    heroes = F.col("heroes")
    pairs = [
        F.struct(heroes[a].alias("hero_a"), heroes[b].alias("hero_b"))
        for a, b in combinations(range(TEAM_SIZE), 2)
    ]
    return lineups.select("*", F.inline(F.array(*pairs)))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each ``(hero_a, hero_b)`` row in both directions, as ``(hero_id, partner_id)``."""
    directions = [
        F.struct(
            F.col(hero_col).alias("hero_id"), F.col(partner_col).alias("partner_id")
        )
        for hero_col, partner_col in (("hero_a", "hero_b"), ("hero_b", "hero_a"))
    ]
    return pairs.select("*", F.inline(F.array(*directions)))
