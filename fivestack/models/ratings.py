"""Elo ratings of players, updated once a week.

Weeks depend on each other and run sequentially; matches within a week are rated in parallel.
Ratings are stored as the ``gain`` over the starting value, so bots and anonymous players need no
rows.
"""

from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fivestack.functions import players, times
from fivestack.functions.numbers import total
from fivestack.operators.matches import (
    explode_identified_players,
    keep_dated,
    keep_decided,
    keep_public_and_tournament,
    player_outcomes,
)
from fivestack.sources.scratch import Steps, materialize
from fivestack.sources.tables import empty_table

STARTING_RATING = 1500
ELO_SCALE = 400
K_FACTOR = 32
MAX_GAMES_PER_WEEK = 10

# Weeks below this fraction of the busiest week's row count are low-activity, e.g. outlier dates.
LOW_ACTIVITY_SHARE = 0.01


def _get_rated_players(matches: DataFrame) -> DataFrame:
    """Return one row per identified player, with a surrogate match key and both team sizes."""

    def team_size(won: bool) -> Column:
        team_slots = F.filter(
            "players.player_slot",
            lambda slot: players.has_won(slot, F.col("radiant_win")) == won,
        )
        return F.array_size(team_slots)

    rated_matches = keep_dated(
        keep_decided(keep_public_and_tournament(matches))
    ).withColumns(
        {
            "week": times.week_start(F.col("start_time")),
            "game": F.monotonically_increasing_id(),
            "winners": team_size(True),
            "losers": team_size(False),
        }
    )
    valid_matches = rated_matches.filter((F.col("winners") > 0) & (F.col("losers") > 0))
    seats = player_outcomes(
        explode_identified_players(valid_matches, "player_slot")
    ).dropna(subset="won")
    return seats.select("game", "winners", "losers", "account_id", "won", "week")


def _apply_week(standings: DataFrame, seats: DataFrame) -> DataFrame:
    """Update each account's ``games`` and ``gain`` with one week of results."""
    won = F.col("won")
    weighted_gain = F.col("gain") / F.when(won, F.col("winners")).otherwise(
        -F.col("losers")
    )
    rating_diff = F.coalesce(
        F.sum(weighted_gain).over(Window.partitionBy("game")), F.lit(0.0)
    )
    loss_prob = 1 / (1 + F.pow(10.0, rating_diff / ELO_SCALE))
    weekly_games = F.count("surprise")
    weekly_gain = (
        K_FACTOR * F.least(weekly_games, F.lit(MAX_GAMES_PER_WEEK)) * F.avg("surprise")
    )
    return (
        seats.join(standings, "account_id", "left")
        .select(
            "account_id", (loss_prob * F.when(won, 1).otherwise(-1)).alias("surprise")
        )
        .unionByName(standings, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            (total("games") + weekly_games).alias("games"),
            (total("gain") + F.coalesce(weekly_gain, F.lit(0))).alias("gain"),
        )
    )


def _apply_weeks(
    standings: DataFrame, seats: DataFrame, weeks: Sequence[date], steps: Steps
) -> DataFrame:
    for week in weeks:
        standings = steps.advance(
            _apply_week(standings, seats.filter(F.col("week") == week))
        )
    return standings


def _apply_low_activity_weeks(
    standings: DataFrame, seats: DataFrame, weeks: Sequence[date], steps: Steps
) -> DataFrame:
    """Run ``_apply_weeks`` on active accounts only, then upsert them into ``standings``."""
    period_seats = seats.filter(F.col("week").between(weeks[0], weeks[-1]))
    active_steps = Steps("active")
    active = active_steps.advance(
        standings.join(period_seats, "account_id", "left_semi")
    )
    active = _apply_weeks(active, seats, weeks, active_steps)
    standings = steps.advance(
        standings.join(active, "account_id", "left_anti").unionByName(active)
    )
    active_steps.release()
    return standings


def weekly_ratings(matches: DataFrame) -> DataFrame:
    """Compute each account's ``games`` and final ``rating`` over public and tournament matches."""
    seats = materialize(
        _get_rated_players(matches), "rated-seats", partition_by=["week"]
    )
    standings = empty_table(
        matches.sparkSession, "account_id BIGINT, games BIGINT, gain DOUBLE"
    )
    counts = dict(seats.groupBy("week").count().collect())
    steps = Steps("standings")
    threshold = LOW_ACTIVITY_SHARE * max(counts.values(), default=0)
    for is_low_activity, group in groupby(
        sorted(counts), lambda week: counts[week] < threshold
    ):
        weeks = list(group)
        update_fn = (
            _apply_low_activity_weeks
            if is_low_activity and len(weeks) > 1
            else _apply_weeks
        )
        standings = update_fn(standings, seats, weeks, steps)
    return standings.withColumn("rating", STARTING_RATING + F.col("gain")).drop("gain")
