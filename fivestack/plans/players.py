"""Account, match history and teammate statistics."""

from pyspark.sql import DataFrame, SparkSession

from fivestack.operators import accounts, suspicion, teammates, timelines
from fivestack.sources.tables import MATCH_RECORDS


def player_match_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Count matches per identified account from the typed records."""
    return accounts.player_match_counts(MATCH_RECORDS.load(spark, dataset))


def player_profiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarize each account's games, wins, abandons, top hero, and first and last match times."""
    return accounts.account_profiles(MATCH_RECORDS.load(spark, dataset))


def player_activity_histogram(spark: SparkSession, dataset: str) -> DataFrame:
    """Bucket accounts by match count in powers of two, with the cumulative share of appearances."""
    return accounts.activity_histogram(MATCH_RECORDS.load(spark, dataset))


def first_bot_undercount(spark: SparkSession, dataset: str) -> DataFrame:
    """Count each account's appearances dropped by truncating player lists at the first bot."""
    return accounts.first_bot_undercount(MATCH_RECORDS.load(spark, dataset))


def weekly_player_population(spark: SparkSession, dataset: str) -> DataFrame:
    """Count bot, anonymous and identified player appearances per week and lobby type."""
    return accounts.weekly_population(MATCH_RECORDS.load(spark, dataset))


def top_players_per_hero(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten accounts by wins for each hero."""
    return accounts.top_players_per_hero(MATCH_RECORDS.load(spark, dataset))


def player_retention_cohorts(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute weekly retention for cohorts of accounts grouped by first active week."""
    return accounts.retention_cohorts(MATCH_RECORDS.load(spark, dataset))


def player_streaks(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each account's longest win streak, longest loss streak and current streak."""
    return timelines.compute_streaks(MATCH_RECORDS.load(spark, dataset))


def player_sessions(spark: SparkSession, dataset: str) -> DataFrame:
    """Sessionize each account's matches using a 30-minute inactivity gap."""
    return timelines.sessionize(MATCH_RECORDS.load(spark, dataset))


def hero_experience_curve(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute hero win rates by the player's number of prior games on that hero."""
    return timelines.compute_experience_curve(MATCH_RECORDS.load(spark, dataset))


def match_skill_tags(spark: SparkSession, dataset: str) -> DataFrame:
    """Infer each match's skill bracket, which the feed omits, from its players' prior results."""
    return timelines.assign_skill_tags(MATCH_RECORDS.load(spark, dataset))


def regular_teammates(spark: SparkSession, dataset: str) -> DataFrame:
    """Find account pairs that played at least three matches on the same side."""
    return teammates.regular_teammates(MATCH_RECORDS.load(spark, dataset))


def teammate_components(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each account's connected component in the teammate graph and the component size."""
    return teammates.find_teammate_components(MATCH_RECORDS.load(spark, dataset))


def hops_from_tournament_players(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each account's teammate-graph distance to a tournament player, as a skill proxy."""
    return teammates.hops_from_tournament_players(MATCH_RECORDS.load(spark, dataset))


def player_communities(spark: SparkSession, dataset: str) -> DataFrame:
    """Detect teammate communities after pruning incidental edges through highly active accounts."""
    return teammates.detect_communities(MATCH_RECORDS.load(spark, dataset))


def suspicious_accounts(spark: SparkSession, dataset: str) -> DataFrame:
    """Flag likely shared, automated or boosted accounts for exclusion from statistics."""
    return suspicion.suspicious_accounts(MATCH_RECORDS.load(spark, dataset))


def premade_party_impact(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute win rates by both sides' party sizes to measure matchmaking fairness."""
    return teammates.compute_party_impact(MATCH_RECORDS.load(spark, dataset))
