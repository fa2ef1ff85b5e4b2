"""Pick counts and win rates for the fifth hero that completes a four-hero team.

A four-hero team plus its fifth pick is one lineup, so lineups are aggregated first and exploded
into their five picks afterwards. This shuffles two rows per match instead of ten.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.functions.arrays import count_equal
from fivestack.functions.numbers import games_and_wins, sums, total, win_rate
from fivestack.functions.teams import hero_key
from fivestack.operators import teams
from fivestack.operators.matches import keep_public_and_tournament, mark_history
from fivestack.operators.ranking import top_n_per_group
from fivestack.schema import TEAM_SIZE
from fivestack.sources.scratch import materialize

PICK_KEYS = ("team_key", "fifth_hero_id")
PICK_COUNTS_SCHEMA = "team_key STRING, fifth_hero_id INT, games BIGINT, wins BIGINT"


def count_picks_from_rosters(roster_counts: DataFrame) -> DataFrame:
    """Derive ``(team_key, fifth_hero_id, games, wins)`` from roster counts without a shuffle."""
    heroes = F.col("heroes")
    fifth_hero = F.col("fifth_hero_id")
    # A hero duplicated on a roster yields the same pick once per occurrence.
    is_first_occurrence = F.array_position(heroes, fifth_hero) == F.col("fifth_pos") + 1
    occurrences = count_equal(heroes, fifth_hero)
    picks = teams.leave_one_out(roster_counts.dropna(subset="heroes")).filter(
        is_first_occurrence
    )
    counts = [(F.col(name) * occurrences).alias(name) for name in ("games", "wins")]
    return picks.select(*PICK_KEYS, *counts)


def fifth_pick_counts(matches: DataFrame) -> DataFrame:
    """Count games and wins per team key and fifth hero in public and tournament matches."""
    return count_picks_from_rosters(
        teams.roster_tally(keep_public_and_tournament(matches))
    )


def fifth_pick_report(counts: DataFrame) -> DataFrame:
    """Build one JSON ``report`` per team key.

    For example, ``{"totals":{"10":1,"9":2},"victories":{"10":0,"9":1}}``. Both maps list the same
    heroes in lexicographic order, with at most one entry per hero. Rows are range-partitioned by
    key, so writing them in key order needs no further shuffle.
    """
    pick = F.struct(
        F.col("fifth_hero_id").cast("string").alias("hero"), "games", "wins"
    )
    by_team_key = counts.repartitionByRange("team_key").groupBy("team_key")
    grouped = by_team_key.agg(F.sort_array(F.collect_list(pick)).alias("picks"))
    report = F.struct(
        F.map_from_arrays("picks.hero", "picks.games").alias("totals"),
        F.map_from_arrays("picks.hero", "picks.wins").alias("victories"),
    )
    return grouped.select("team_key", F.to_json(report).alias("report"))


def count_picks_and_team_keys(matches: DataFrame) -> DataFrame:
    """Return ``fifth_pick_counts`` plus a subtotal row per team key that holds ``key_games``."""
    picks = teams.leave_one_out(teams.team_rosters(keep_public_and_tournament(matches)))
    hero_id = F.col("fifth_hero_id")
    games = F.col("games")
    expanded = picks.withColumn(
        "fifth_hero_id", F.explode(F.array(hero_id, F.lit(None)))
    )
    counts = expanded.groupBy(*PICK_KEYS).agg(*games_and_wins())
    return counts.withColumns(
        {
            "key_games": F.when(hero_id.isNull(), games),
            "games": F.when(hero_id.isNotNull(), games),
        }
    )


def usual_fifth_pick(counts: DataFrame) -> DataFrame:
    """Return each team key's most played fifth hero and ``key_games``; ties go to the lowest id.

    Accepts the output of ``count_picks_and_team_keys`` or of this function. Stale rows with lower
    counts do not affect the result.
    """
    sort_key = F.struct(
        "games", F.bitwise_not("fifth_hero_id"), "fifth_hero_id", "wins"
    )
    return (
        counts.groupBy("team_key")
        .agg(F.max("key_games").alias("key_games"), F.max(sort_key).alias("usual"))
        .select(
            "team_key", "key_games", "usual.fifth_hero_id", "usual.games", "usual.wins"
        )
    )


def best_fifth_picks(
    matches: DataFrame, count: int = 3, min_games: int = 3
) -> DataFrame:
    """Return each team key's top ``count`` picks by win rate, with at least ``min_games`` games."""
    eligible_lineups = teams.aggregate_lineup_stats(matches).filter(
        F.col("games") >= min_games
    )
    picks = teams.leave_one_out(eligible_lineups.select("*", win_rate()))
    order = [F.desc("win_rate"), F.desc("games"), "fifth_hero_id"]
    ranked = top_n_per_group(picks, ["team_key"], order, count, "pick_rank")
    return ranked.select(
        "team_key", "pick_rank", "fifth_hero_id", "games", "wins", "win_rate"
    )


def backtest(matches: DataFrame, cutoff: datetime, min_games: int = 3) -> DataFrame:
    """Measure whether teams using the best fifth pick from before ``cutoff`` won more after it.

    Each later team yields five test cases. Their ``verdict`` is ``followed``, ``ignored``, or
    ``no_advice`` if no fifth pick had at least ``min_games`` earlier games with the other four.
    """
    is_history = F.col("is_history")
    won = F.col("won")
    lineups = (
        teams.full_teams(mark_history(matches, cutoff))
        .groupBy("heroes")
        .agg(
            F.count_if(is_history).alias("past_games"),
            F.count_if(is_history & won).alias("past_wins"),
            F.count_if(~is_history).alias("cases"),
            F.count_if(~is_history & won).alias("wins"),
        )
    )
    has_min_games = F.col("past_games") >= min_games
    past_win_rate = F.try_divide("past_wins", "past_games")
    sort_key = F.struct(
        past_win_rate, "past_games", -F.col("fifth_hero_id"), "cases", "wins"
    )
    team_key_stats = (
        teams.leave_one_out(lineups.filter(has_min_games | (F.col("cases") > 0)))
        .groupBy("team_key")
        .agg(
            F.max(F.when(has_min_games, sort_key)).alias("advice"),
            *sums("cases", "wins")
        )
    )

    def make_row(verdict: str, cases: Column, wins: Column) -> Column:
        return F.struct(
            F.lit(verdict).alias("verdict"), cases.alias("cases"), wins.alias("wins")
        )

    best = F.col("advice")
    cases = F.col("cases")
    wins = F.col("wins")
    advised = F.array(
        make_row("followed", best["cases"], best["wins"]),
        make_row("ignored", cases - best["cases"], wins - best["wins"]),
    )
    rows = F.when(best.isNotNull(), advised).otherwise(
        F.array(make_row("no_advice", cases, wins))
    )
    verdicts = (
        team_key_stats.select(F.inline(rows))
        .groupBy("verdict")
        .agg(*sums("cases", "wins"))
    )
    return verdicts.filter(cases > 0).withColumn("win_rate", wins / cases)


def mine_association_rules(
    matches: DataFrame, one_in: int = 500, min_games: int = 2
) -> DataFrame:
    """Mine association rules ``given_heroes`` -> ``hero_id`` with minimum support ``1 / one_in``.

    A team has 31 non-empty subsets, so there are at most ``31 * one_in`` frequent itemsets.
    """
    lineups = materialize(teams.aggregate_lineup_stats(matches), "lineups")
    team_count = lineups.agg(total("games")).first()[0]
    heroes, games = F.col("heroes"), F.col("games")
    masked_heroes = [heroes[i] * F.getbit("mask", F.lit(i)) for i in range(TEAM_SIZE)]
    frequent_itemsets = materialize(
        lineups.withColumn(
            "mask", F.explode(F.sequence(F.lit(1), F.lit(2**TEAM_SIZE - 1)))
        )
        .withColumn("heroes", F.array_remove(F.array(*masked_heroes), 0))
        .groupBy("heroes")
        .agg(*sums("games", "wins"))
        .filter((games >= min_games) & (games * one_in >= team_count)),
        "frequent-sets",
    )
    # Every subset of a frequent itemset is frequent, so both inner joins always match.
    antecedents = frequent_itemsets.select(
        heroes.alias("given"), games.alias("given_games")
    )
    consequents = frequent_itemsets.filter(F.size(heroes) == 1).select(
        heroes[0].alias("hero_id"), games.alias("hero_games")
    )
    confidence = games / F.col("given_games")
    return (
        frequent_itemsets.filter(F.size(heroes) > 1)
        .withColumn("hero_id", F.explode(heroes))
        .withColumn("given", F.array_remove(heroes, F.col("hero_id")))
        .join(antecedents, "given")
        .join(consequents, "hero_id")
        .select(
            hero_key(F.col("given")).alias("given_heroes"),
            "hero_id",
            "games",
            "wins",
            confidence.alias("confidence"),
            (confidence / (F.col("hero_games") / team_count)).alias("lift"),
        )
    )
