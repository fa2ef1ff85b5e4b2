"""Pick and win rates for individual heroes, hero combinations and head-to-head matchups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fivestack.functions import players, times
from fivestack.functions.arrays import has_no_nulls
from fivestack.functions.numbers import (
    games_and_wins,
    sums,
    wilson_lower_bound,
    win_rate,
)
from fivestack.functions.teams import hero_key
from fivestack.operators import teams
from fivestack.operators.matches import (
    drop_coop_lobbies,
    hero_games,
    keep_dated,
    keep_decided,
)
from fivestack.operators.ranking import top_n_per_group
from fivestack.operators.tally import tally
from fivestack.schema import ABANDONED_STATUS, NO_HERO, PUBLIC_LOBBY, SLOTS
from fivestack.sources.scratch import materialize


def hero_tally(matches: DataFrame, counters: Sequence[str] = ()) -> DataFrame:
    """Return a ``tally`` of games and wins per hero outside co-op, including bots and leavers."""
    picks = players.player_fields("hero_id", "player_slot")
    entries = F.when(players.is_against_humans(F.col("lobby_type")), picks)
    won = players.has_won(F.col("entry.player_slot"), F.col("radiant_win"))
    key = F.when(won.isNotNull(), F.col("entry.hero_id")).alias("hero_id")
    return tally(matches, entries, key, games_and_wins(won), counters)


def rates_from_tally(tallied: DataFrame) -> DataFrame:
    """Return ``(hero_id, games, wins, win_rate)`` from the output of ``hero_tally``."""
    return tallied.dropna(subset="hero_id").select(
        "hero_id", "games", "wins", win_rate()
    )


def hero_win_rate(matches: DataFrame) -> DataFrame:
    """Compute each hero's win rate, counting every player in a match as one game."""
    return rates_from_tally(hero_tally(drop_coop_lobbies(matches)))


def rank_heroes(matches: DataFrame, hero_names: DataFrame) -> DataFrame:
    """Rank heroes by the Wilson lower bound of their win rate, which penalizes small samples.

    Heroes without a name are ranked too, and named heroes without games are listed unranked.
    """
    lower_bound = wilson_lower_bound(F.col("wins"), F.col("games"))
    rank_window = Window.orderBy(F.desc("lower_bound"), "hero_id")
    ranked = (
        hero_win_rate(matches)
        .withColumns(
            {"hero_id": F.col("hero_id").cast("long"), "lower_bound": lower_bound}
        )
        .withColumn("hero_rank", F.row_number().over(rank_window))
    )
    return hero_names.join(ranked, "hero_id", "full").fillna(0, ["games", "wins"])


def clean_game_win_rate(matches: DataFrame) -> DataFrame:
    """Compute win rates over the latest version of public matches completed by ten humans."""
    heroes = F.col("players.hero_id")
    statuses = F.col("players.leaver_status")
    is_clean = (
        (F.col("lobby_type") == PUBLIC_LOBBY)
        & F.col("radiant_win").isNotNull()
        & (F.size(heroes) == len(SLOTS))
        & (F.get(F.sort_array(heroes), 0) > NO_HERO)
        & has_no_nulls(F.col("players.account_id"))
        & has_no_nulls(F.col("players.player_slot"))
        & has_no_nulls(statuses)
        & ~F.array_contains(statuses, ABANDONED_STATUS)
    )
    picks = F.struct(
        heroes.alias("hero_id"), F.col("players.player_slot").alias("player_slot")
    )
    version_keys = ["match_id", "match_seq_num"]
    # Include rows that fail is_clean, since they supersede older clean versions. The table is
    # materialized so that AQE can split a skewed join when many rows share one version.
    latest_versions = matches.groupBy("match_id").agg(
        F.max("match_seq_num").alias("match_seq_num")
    )
    won = players.has_won(F.col("player_slot"), F.col("radiant_win"))
    return (
        matches.filter(is_clean)
        .select(*version_keys, "radiant_win", picks.alias("players"))
        .join(
            materialize(latest_versions, "latest-versions"), version_keys, "left_semi"
        )
        .select("*", F.inline(players.player_fields("hero_id", "player_slot")))
        .groupBy("match_id", "hero_id")
        .agg(F.bool_or(won).alias("won"))
        .groupBy("hero_id")
        .agg(*games_and_wins())
        .select("*", win_rate())
    )


def win_rate_by_lobby_and_side(matches: DataFrame) -> DataFrame:
    """Compute win rates per hero, lobby type and side, with subtotals under ``all``."""
    base_counts = (
        hero_games(matches)
        .groupBy("hero_id", "lobby_type", "side")
        .agg(*games_and_wins())
    )
    lobby = players.lobby_name(F.col("lobby_type"))
    return (
        base_counts.withColumn("lobby", F.explode(F.array(lobby, F.lit("all"))))
        .withColumn("side", F.explode(F.array("side", F.lit("all"))))
        .groupBy("hero_id", "lobby", "side")
        .agg(*sums("games", "wins"))
        .select("*", win_rate())
    )


def compute_weekly_trend(matches: DataFrame) -> DataFrame:
    """Compute weekly hero pick share and win rate, plus prior-week and rolling four-week rates."""
    dated = keep_dated(matches).withColumn(
        "week_start", times.week_start(F.col("start_time"))
    )
    weekly = hero_games(dated).groupBy("hero_id", "week_start").agg(*games_and_wins())
    hero_window = Window.partitionBy("hero_id").orderBy(F.unix_date("week_start"))
    windows = {
        "previous_win_rate": hero_window.rangeBetween(-7, -7),
        "four_week_win_rate": hero_window.rangeBetween(-21, 0),
    }
    total_games = F.sum("games").over(Window.partitionBy("week_start"))
    return weekly.select(
        "*",
        win_rate(),
        (F.col("games") / total_games).alias("pick_share"),
        *[
            (F.sum("wins").over(window) / F.sum("games").over(window)).alias(name)
            for name, window in windows.items()
        ],
    )


def compute_pair_synergy(matches: DataFrame) -> DataFrame:
    """Compute each same-team hero pair's win rate and its ``lift`` over their mean win rate."""
    pairs = teams.explode_hero_pairs(teams.full_teams(matches))
    pair_stats = pairs.groupBy("hero_a", "hero_b").agg(*games_and_wins())
    # Each team contributes to four of a hero's pairs, so the rate over all of a hero's pairs equals
    # its individual win rate.
    hero_window = Window.partitionBy("hero_id")
    individual_rate = F.sum("wins").over(hero_window) / F.sum("games").over(hero_window)
    return (
        teams.symmetrize_pairs(pair_stats)
        .withColumn("own_rate", individual_rate)
        .groupBy(*pair_stats.columns)
        .agg(F.avg("own_rate").alias("expected"))
        .select(
            *pair_stats.columns,
            win_rate(),
            F.try_divide(win_rate(), "expected").alias("lift"),
        )
    )


def count_head_to_head_wins(matches: DataFrame) -> DataFrame:
    """Count the ``games`` between full teams in which hero ``winner`` beat hero ``loser``."""
    radiant_win = F.col("radiant_win")
    radiant = F.col("radiant")
    dire = F.col("dire")
    return (
        teams.full_drafts(matches)
        .withColumn("winner", F.explode(F.when(radiant_win, radiant).otherwise(dire)))
        .withColumn("loser", F.explode(F.when(radiant_win, dire).otherwise(radiant)))
        .filter(F.col("winner") != F.col("loser"))
        .groupBy("winner", "loser")
        .agg(F.count("*").alias("games"))
    )


def compute_matchups(matches: DataFrame) -> DataFrame:
    """Compute each hero's games, wins and win rate against every hero it has faced."""

    def make_row(hero_col: str, opponent_col: str, wins: Column) -> Column:
        ids = F.col(hero_col).alias("hero_id"), F.col(opponent_col).alias("opponent_id")
        return F.struct(*ids, wins.alias("wins"))

    rows = F.array(
        make_row("winner", "loser", F.col("games")),
        make_row("loser", "winner", F.lit(0)),
    )
    return (
        count_head_to_head_wins(matches)
        .select("games", F.inline(rows))
        .groupBy("hero_id", "opponent_id")
        .agg(*sums("games", "wins"))
        .select("*", win_rate())
    )


def top_lineups(matches: DataFrame, count: int = 100) -> DataFrame:
    """Return the ``count`` most played lineups per lobby type (public and tournament)."""
    lineup_stats = teams.aggregate_lineup_stats(matches, "lobby_type")
    keyed_stats = lineup_stats.withColumn("lineup", hero_key(F.col("heroes")))
    order = [F.desc("games"), F.desc("wins"), "lineup"]
    ranked = top_n_per_group(keyed_stats, ["lobby_type"], order, count, "lineup_rank")
    return ranked.select(
        "lobby_type", "lineup_rank", "lineup", "games", "wins", win_rate()
    )


def abandonment_impact(matches: DataFrame) -> DataFrame:
    """Compute the radiant win rate by lobby type and number of abandons on each side."""
    decided_matches = keep_decided(matches).dropna(subset=["lobby_type"])
    leavers = F.filter(
        players.player_fields("player_slot", "leaver_status"),
        lambda player: players.has_abandoned(player["leaver_status"]),
    )
    slots = F.col("leaver_slots")
    return (
        decided_matches.filter(F.col("players.player_slot").isNotNull())
        .withColumn("leaver_slots", leavers["player_slot"])
        .groupBy(
            "lobby_type",
            F.size(F.filter(slots, players.is_radiant)).alias("radiant_abandons"),
            F.size(F.filter(slots, lambda slot: ~players.is_radiant(slot))).alias(
                "dire_abandons"
            ),
        )
        .agg(
            F.count("*").alias("matches"),
            F.count_if("radiant_win").alias("radiant_wins"),
        )
        .withColumn("radiant_win_rate", F.col("radiant_wins") / F.col("matches"))
    )
