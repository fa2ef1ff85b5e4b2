"""Approximate aggregations with fixed-size sketches, where exact ones need a large shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.operators import heroes, teams
from fivestack.operators.matches import (
    explode_identified_players,
    identified_appearances,
    keep_dated,
)
from fivestack.schema import TEAM_SIZE

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14

_QUANTILE_ACCURACY = 10_000
_MERGE_GROUPS = 256


def _account_sketch() -> Column:
    return F.hll_sketch_agg("account_id", HLL_PRECISION)


def estimate_players_per_hero(matches: DataFrame) -> DataFrame:
    """Count each hero's ``appearances`` by identified players and estimate distinct accounts."""
    return (
        explode_identified_players(matches, "hero_id")
        .filter(F.col("hero_id").isNotNull())
        .groupBy("hero_id")
        .agg(
            F.count("*").alias("appearances"),
            F.hll_sketch_estimate(_account_sketch()).alias("approx_accounts"),
        )
    )


def build_daily_account_sketches(matches: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of active accounts per ``play_date``, mergeable across dates."""
    dated_matches = keep_dated(matches).withColumn(
        "play_date", F.col("start_time").cast("date")
    )
    return (
        explode_identified_players(dated_matches)
        .groupBy("play_date")
        .agg(_account_sketch().alias("sketch"))
    )


def estimate_rolling_active_accounts(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct active accounts over trailing windows ending on each day with activity."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        ).alias(f"active_{days}d")
        for days in window_days
    ]
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(max(window_days))))))
        .groupBy(F.date_add("play_date", age).alias("play_date"))
        .agg(F.min(age).alias("days_since_play"), *estimates)
        .filter(F.col("days_since_play") == 0)
        .drop("days_since_play")
    )


def estimate_match_count_quantiles(
    matches: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the match count per account in each lobby type."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("count", fractions, _QUANTILE_ACCURACY)
    percentile_rows = F.arrays_zip(
        F.lit(list(percentiles)).alias("pct"), "approx_matches"
    )
    return (
        identified_appearances(matches.filter(F.col("lobby_type").isNotNull()))
        .groupBy("lobby_type", "account_id")
        .count()
        .groupBy("lobby_type")
        .agg(F.count("*").alias("accounts"), quantiles.alias("approx_matches"))
        .select("lobby_type", "accounts", F.inline(percentile_rows))
        .select("lobby_type", "pct", "accounts", "approx_matches")
    )


def estimate_frequent_team_keys(
    matches: DataFrame, min_support: float = 0.003, max_error: float = 0.001
) -> DataFrame:
    """Estimate which four-hero combinations appear in at least ``min_support`` of all teams.

    Uses a frequent-items sketch; ``approx_games`` is off by less than ``max_error`` of all teams.
    Only sketches are shuffled, and they are merged in two stages so that no task receives one from
    every upstream task.
    """
    # A sketch that tracks m items miscounts by at most 3.5 / m of its input: five keys per team.
    max_items_tracked = F.lit(math.ceil(3.5 * TEAM_SIZE / max_error))
    top_k = F.lit(math.ceil(TEAM_SIZE / (min_support - max_error)))
    partial_agg = F.call_function(
        "approx_top_k_accumulate", F.col("team_key"), max_items_tracked
    )
    merge_agg = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    heavy_hitters = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    partial_sketches = (
        teams.leave_one_out(teams.full_teams(matches))
        .select(
            "team_key",
            "fifth_pos",
            (F.spark_partition_id() % _MERGE_GROUPS).alias("part"),
        )
        .groupBy("part")
        .agg(
            partial_agg.alias("sketch"),
            F.count_if(F.col("fifth_pos") == 0).alias("teams"),
        )
    )
    # Group by a constant so that empty input returns no rows instead of failing.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(merge_agg.alias("sketch"), F.sum("teams").alias("teams"))
        .select("teams", F.inline(heavy_hitters))
        .filter(F.col("count") >= min_support * F.col("teams"))
        .select(
            F.col("item").alias("team_key"),
            F.col("count").alias("approx_games"),
            "teams",
        )
    )


def sample_matches(matches: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Deterministically sample about ``fraction`` of the match ids, keeping all of their rows."""
    normalized_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "match_id"), 1
    ) / float(2**63)
    return matches.filter(normalized_hash < fraction)


def sampled_win_rate(matches: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Estimate hero win rates from a deterministic sample of the matches."""
    rates = heroes.hero_win_rate(sample_matches(matches, fraction))
    return rates.select("hero_id", F.col("games").alias("sampled_games"), "win_rate")
