"""Plans that filter and flatten typed match records for downstream analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fivestack.operators import matches, teams
from fivestack.sources.tables import MATCH_RECORDS

_IDS = ("match_id", "match_seq_num")


def drop_coop_lobbies(spark: SparkSession, dataset: str) -> DataFrame:
    """Filter out co-op matches against bots, which are excluded from win rates."""
    return matches.drop_coop_lobbies(MATCH_RECORDS.load(spark, dataset))


def keep_public_and_tournament(spark: SparkSession, dataset: str) -> DataFrame:
    """Filter to the public and tournament matches used for team statistics."""
    return matches.keep_public_and_tournament(MATCH_RECORDS.load(spark, dataset))


def players_before_first_bot(spark: SparkSession, dataset: str) -> DataFrame:
    """Truncate each match's players array before the first bot, as player counts do."""
    return matches.players_before_first_bot(MATCH_RECORDS.load(spark, dataset))


def explode_players(spark: SparkSession, dataset: str) -> DataFrame:
    """Explode matches into one row per player, with all match and player fields."""
    return matches.explode_players(MATCH_RECORDS.load(spark, dataset))


def player_outcomes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each player's side and whether they won."""
    outcomes = matches.player_outcomes(explode_players(spark, dataset))
    return outcomes.select(*_IDS, "player_pos", "player_slot", "side", "won")


def player_status_flags(spark: SparkSession, dataset: str) -> DataFrame:
    """Return bot and abandonment flags for each player."""
    flagged = matches.player_status_flags(explode_players(spark, dataset))
    return flagged.select(*_IDS, "player_pos", "leaver_status", "is_bot", "abandoned")


def player_appearances(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row per appearance with side, outcome and status flags, for ad hoc analysis."""
    outcomes = matches.player_outcomes(explode_players(spark, dataset))
    flagged = matches.player_status_flags(outcomes)
    return flagged.drop("start_time", "duration", "radiant_win", "leaver_status")


def identified_appearances(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the appearances included in player counts, grouped by account and match."""
    appearances = matches.identified_appearances(MATCH_RECORDS.load(spark, dataset))
    return appearances.groupBy("account_id", "match_id").agg(
        F.count("*").alias("appearances")
    )


def team_rosters(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each side's five sorted heroes and outcome, the input to fifth-pick statistics."""
    rosters = teams.team_rosters(MATCH_RECORDS.load(spark, dataset))
    return rosters.select(*_IDS, "side", "heroes", "won")


def leave_one_out(spark: SparkSession, dataset: str) -> DataFrame:
    """Expand each roster into five rows, each with four teammates and the held-out hero."""
    picks = teams.leave_one_out(team_rosters(spark, dataset))
    return picks.select("match_id", "team_key", "fifth_hero_id", "won")
