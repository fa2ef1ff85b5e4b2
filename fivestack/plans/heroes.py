"""Queries on heroes, hero pairs and team lineups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fivestack.operators import fifth_pick, heroes
from fivestack.plans.models import CUTOFF
from fivestack.sources.tables import HERO_NAMES, MATCH_RECORDS


def hero_win_rate(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each hero's win rate from the typed records."""
    return heroes.hero_win_rate(MATCH_RECORDS.load(spark, dataset))


def hero_ranking_with_names(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank heroes with their display names, penalizing win rates based on small samples."""
    return heroes.rank_heroes(
        MATCH_RECORDS.load(spark, dataset), HERO_NAMES.load(spark, dataset)
    )


def hero_win_rate_clean_games(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute hero win rates over deduplicated public matches completed by ten human players."""
    return heroes.clean_game_win_rate(MATCH_RECORDS.load(spark, dataset))


def hero_win_rate_by_lobby_and_side(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute hero win rates by lobby type and side, with subtotals."""
    return heroes.win_rate_by_lobby_and_side(MATCH_RECORDS.load(spark, dataset))


def hero_weekly_trend(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare each hero's weekly pick share and win rate with previous weeks."""
    return heroes.compute_weekly_trend(MATCH_RECORDS.load(spark, dataset))


def hero_pair_synergy(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare each hero pair's win rate with the rate expected from their individual results."""
    return heroes.compute_pair_synergy(MATCH_RECORDS.load(spark, dataset))


def hero_matchups(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each hero's head-to-head record against each opposing hero."""
    return heroes.compute_matchups(MATCH_RECORDS.load(spark, dataset))


def abandonment_impact(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute Radiant's win rate by lobby type and by leavers on each side."""
    return heroes.abandonment_impact(MATCH_RECORDS.load(spark, dataset))


def top_lineups(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the 100 most played lineups in public and in tournament play, with their results."""
    return heroes.top_lineups(MATCH_RECORDS.load(spark, dataset))


def fifth_pick_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return flat fifth-pick counts, with one row per four-hero combination and fifth hero."""
    return fifth_pick.fifth_pick_counts(MATCH_RECORDS.load(spark, dataset))


def fifth_pick_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate the typed records' fifth-pick counts into one JSON document per four-hero set."""
    return fifth_pick.fifth_pick_report(fifth_pick_counts(spark, dataset))


def best_fifth_picks(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top three fifth picks with enough games for each four-hero combination."""
    return fifth_pick.best_fifth_picks(MATCH_RECORDS.load(spark, dataset))


def fifth_pick_backtest(
    spark: SparkSession, dataset: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compare post-cutoff results of teams that did and did not pick a recommended fifth hero."""
    return fifth_pick.backtest(MATCH_RECORDS.load(spark, dataset), cutoff)


def frequent_hero_set_rules(spark: SparkSession, dataset: str) -> DataFrame:
    """Mine association rules for heroes that are frequently drafted together."""
    return fifth_pick.mine_association_rules(MATCH_RECORDS.load(spark, dataset))
