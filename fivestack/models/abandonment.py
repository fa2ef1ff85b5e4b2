"""Estimate the probability that each account abandons its next match."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fivestack.functions.numbers import total
from fivestack.functions.players import has_abandoned
from fivestack.operators.matches import explode_identified_players, keep_started_before
from fivestack.sources.scratch import materialize

# Bounds on the prior strength: the games an account needs before its own rate outweighs the prior.
_PRIOR_GAMES_RANGE = (1.0, 1000.0)


def _fit_prior(account_stats: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and strength (in games) by the method of moments."""
    sum_squares_expr = total(F.col("abandons") ** 2 / F.col("games"))
    accounts, games, abandons, sum_squares = account_stats.agg(
        F.count("*"), total("games"), total("abandons"), sum_squares_expr
    ).first()
    mean = (abandons + 0.5) / (games + 1)
    # Overdispersion beyond binomial noise is attributed to real differences between accounts.
    chi_squared = (sum_squares - 2 * mean * abandons + mean**2 * games) / (
        mean * (1 - mean)
    )
    min_games, max_games = _PRIOR_GAMES_RANGE
    if chi_squared <= accounts:
        return mean, max_games
    return mean, min(
        max_games, max(min_games, (games - accounts) / (chi_squared - accounts) - 1)
    )


def abandonment_risk(matches: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each account's ``games`` and ``abandons`` before ``cutoff`` and predicted ``risk``.

    Uses a beta-binomial model that shrinks each account's rate towards the global mean. Shrinkage
    is stronger when the account has few games or the variance between accounts is low.
    """
    status = F.col("leaver_status")
    account_stats = materialize(
        explode_identified_players(
            keep_started_before(matches, cutoff), "leaver_status"
        )
        .filter(status.isNotNull())
        .groupBy("account_id")
        .agg(
            F.count("*").alias("games"),
            F.count_if(has_abandoned(status)).alias("abandons"),
        ),
        "abandon-records",
    )
    prior_mean, prior_games = _fit_prior(account_stats)
    risk = (F.col("abandons") + prior_mean * prior_games) / (
        F.col("games") + prior_games
    )
    return account_stats.withColumn("risk", risk)
