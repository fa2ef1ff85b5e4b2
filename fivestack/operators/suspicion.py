"""Detect accounts that are likely to be shared, automated or boosted."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fivestack.functions import players, times
from fivestack.functions.numbers import sums, wilson_lower_bound
from fivestack.operators.histories import apply_per_account
from fivestack.operators.matches import explode_identified_players, keep_timed


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging an account.

    Shared: at least ``min_overlaps`` matches, and ``overlap_share`` of all its matches, began while
    another was still running. Automated: matches began in at least ``hours_per_day`` distinct hours
    per active day, on average. Boosted: the Wilson lower bound of the win rate, at ``sigmas``
    standard errors, is at least ``win_rate``.
    """

    min_overlaps: int = 10
    overlap_share: float = 0.15
    hours_per_day: float = 12.0
    win_rate: float = 0.6
    sigmas: float = 3.0


def _habits(appearances: DataFrame) -> DataFrame:
    """Count each account's matches, results, overlapping matches, and active hours and days."""
    outcome = players.has_won(F.col("player_slot"), F.col("radiant_win"))
    won = F.when(players.is_against_humans(F.col("lobby_type")), outcome)
    start = F.col("start_time")
    minute = F.col("minute")
    # Pre-aggregate by minute so that window partitions are bounded by time span, not match count.
    minute_stats = (
        appearances.groupBy("account_id", "match_id")
        .agg(
            F.min(start).alias("start_time"),
            F.min("end_time").alias("end"),
            F.bool_and(won).alias("won"),
        )
        .groupBy("account_id", F.floor(times.epoch_seconds(start) / 60).alias("minute"))
        .agg(
            F.count("*").alias("matches"),
            F.count("won").alias("games"),
            F.count_if("won").alias("wins"),
            F.min(start).alias("start_time"),
            F.max("end").alias("end"),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy(minute)
    max_previous_end = F.max("end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = F.col("matches") - F.when(start < max_previous_end, 0).otherwise(1)
    new_period_flags = {
        name: (~period.eqNullSafe(F.lag(period).over(account_window))).cast("int")
        for name, period in (
            ("hours", F.floor(minute / 60)),
            ("days", F.floor(minute / 1440)),
        )
    }
    return (
        minute_stats.withColumns({"overlaps": overlaps, **new_period_flags})
        .groupBy("account_id")
        .agg(*sums("matches", "games", "wins", "overlaps", *new_period_flags))
    )


def suspicious_accounts(
    matches: DataFrame, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Return accounts flagged as shared, automated or boosted, with the metric behind each flag."""
    overlap_share = F.col("overlaps") / F.col("matches")
    hours_per_day = F.col("hours") / F.col("days")
    win_rate_lower_bound = wilson_lower_bound(
        F.col("wins"), F.col("games"), limits.sigmas
    )
    has_min_overlaps = F.col("overlaps") >= limits.min_overlaps
    flags = {
        "looks_shared": has_min_overlaps & (overlap_share >= limits.overlap_share),
        "looks_automated": hours_per_day >= limits.hours_per_day,
        "looks_boosted": F.coalesce(
            win_rate_lower_bound >= limits.win_rate, F.lit(False)
        ),
    }
    appearances = explode_identified_players(keep_timed(matches), "player_slot")
    metrics = apply_per_account(appearances, lambda df, is_skewed: _habits(df)).select(
        "account_id",
        "matches",
        overlap_share.alias("overlap_share"),
        hours_per_day.alias("hours_per_day"),
        F.try_divide("wins", "games").alias("win_rate"),
        *[flag.alias(name) for name, flag in flags.items()],
    )
    return metrics.filter(F.greatest(*flags))
