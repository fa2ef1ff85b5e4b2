"""Recommend a fifth hero for a four-hero lineup from pairwise hero statistics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fivestack.functions.numbers import sums, total
from fivestack.models.hero_matrix import best_partners, with_equal_weights
from fivestack.operators import teams
from fivestack.operators.matches import mark_history
from fivestack.schema import NO_HERO, TEAM_SIZE
from fivestack.sources.scratch import materialize

# Pseudo-counts, in games, for additive smoothing of a pair's win rate and co-occurrence count.
RECORD_PRIOR_GAMES = 20
ASSOCIATION_PRIOR_GAMES = 10


def _pair_totals(lineups: DataFrame, *count_cols: str) -> DataFrame:
    pairs = (
        teams.explode_hero_pairs(lineups)
        .groupBy("hero_a", "hero_b")
        .agg(*sums(*count_cols))
    )
    return teams.symmetrize_pairs(pairs).select("hero_id", "partner_id", *count_cols)


def _aggregate_four_hero_subsets(lineups: DataFrame, *aggregates: Column) -> DataFrame:
    picks = teams.leave_one_out(lineups)
    subsets = picks.groupBy("team_key", F.col("teammates").alias("heroes")).agg(
        *aggregates
    )
    return with_equal_weights(subsets)


def recommend_from_pair_records(
    matches: DataFrame, prior_games: int = RECORD_PRIOR_GAMES
) -> DataFrame:
    """Recommend the hero with the best pooled pair win rate for each observed four-hero subset.

    All heroes are candidates; ``observed`` flags whether that exact lineup has ever been played.
    """

    def smoothed_win_rate(stats):
        return (stats["wins"] + prior_games / 2) / (stats["games"] + prior_games)

    lineups = materialize(teams.aggregate_lineup_stats(matches), "lineups")
    pair_stats = materialize(_pair_totals(lineups, "games", "wins"), "pair-records")
    candidates = pair_stats.select(
        F.lit(NO_HERO), "partner_id", F.lit(0), F.lit(0)
    ).distinct()
    subsets = _aggregate_four_hero_subsets(
        lineups, F.collect_list("fifth_hero_id").alias("fifths")
    )
    top_pick = F.get("picks", 0)
    return best_partners(
        subsets, "team_key", pair_stats.union(candidates), smoothed_win_rate, count=1
    ).select(
        "team_key",
        top_pick["partner_id"].alias("fifth_hero_id"),
        top_pick["games"].cast("long").alias("pair_games"),
        top_pick["wins"].cast("long").alias("pair_wins"),
        smoothed_win_rate(top_pick).alias("score"),
        F.array_contains("fifths", top_pick["partner_id"]).alias("observed"),
    )


def associations(lineups: DataFrame) -> DataFrame:
    """Compute smoothed pointwise mutual information (log lift) for co-occurring heroes.

    Returns ``(hero_id, partner_id, association)`` plus ``partner_teams``, the partner's team count.
    """
    team_count = lineups.agg(total("games")).first()[0]
    hero_teams, partner_teams = (
        F.sum("games").over(Window.partitionBy(id_col)) / (TEAM_SIZE - 1)
        for id_col in ("hero_id", "partner_id")
    )
    expected_games = (
        hero_teams * partner_teams / team_count * (TEAM_SIZE - 1) / TEAM_SIZE
    )
    lift = (F.col("games") + ASSOCIATION_PRIOR_GAMES) / (
        expected_games + ASSOCIATION_PRIOR_GAMES
    )
    pairs = _pair_totals(lineups, "games").select(
        "hero_id",
        "partner_id",
        F.log(lift).alias("association"),
        partner_teams.cast("long").alias("partner_teams"),
    )
    return materialize(pairs, "associations")


def predict_fifth(
    matches: DataFrame, cutoff: datetime, top_k: int = 5, min_games: int = 2
) -> DataFrame:
    """Predict the fifth hero for each four-hero subset played at or after ``cutoff``.

    Only earlier teams are used for training. Heroes that completed the same subset at least
    ``min_games`` times rank first. The rest are ranked by a naive Bayes model: a popularity prior,
    adjusted by the hero's association with each member.
    """
    is_history = F.col("is_history")
    games = F.col("games")
    lineups = materialize(
        teams.full_teams(mark_history(matches, cutoff))
        .groupBy("heroes")
        .agg(
            F.count_if(is_history).alias("games"),
            F.bool_or(~is_history).alias("is_asked"),
        ),
        "lineups",
    )
    pairs = associations(lineups.filter(games > 0))
    popularity = pairs.select(
        F.lit(NO_HERO), "partner_id", F.log("partner_teams")
    ).distinct()
    affinities = pairs.drop("partner_teams").union(popularity)

    frequent_pick = F.when(games >= min_games, F.struct(-games, "fifth_hero_id"))
    subsets = _aggregate_four_hero_subsets(
        lineups.filter(F.col("is_asked") | (games >= min_games)),
        F.sort_array(F.collect_list(frequent_pick))["fifth_hero_id"].alias("habits"),
        F.bool_or("is_asked").alias("is_asked"),
    ).filter("is_asked")
    predictions = best_partners(
        subsets, "team_key", affinities, lambda s: s["association"], top_k
    )
    top_heroes = F.slice(F.array_union("habits", "picks.partner_id"), 1, top_k)
    ranked = predictions.select(
        "team_key", F.posexplode(top_heroes).alias("guess_rank", "fifth_hero_id")
    )
    return ranked.withColumn("guess_rank", F.col("guess_rank") + 1)
