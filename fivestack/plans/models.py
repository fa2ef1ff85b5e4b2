"""Ratings, predictions and recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fivestack.models import (
    abandonment,
    audiences,
    draft,
    embeddings,
    fifth_hero,
    ratings,
    strength,
    styles,
)
from fivestack.sources.tables import MATCH_RECORDS

# Default training cutoff: models are trained on matches before this timestamp.
CUTOFF = datetime(2024, 3, 4)


def hero_strength_ratings(spark: SparkSession, dataset: str) -> DataFrame:
    """Fit Bradley-Terry hero ratings, which account for opponent strength."""
    return strength.hero_strengths(MATCH_RECORDS.load(spark, dataset))


def similar_heroes_by_players(spark: SparkSession, dataset: str) -> DataFrame:
    """Find each hero's five nearest neighbours by Jaccard similarity of their player sets."""
    return audiences.similar_heroes(MATCH_RECORDS.load(spark, dataset))


def hero_embeddings(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each hero's embedding and its nearest neighbours as substitute picks."""
    return embeddings.hero_embeddings(MATCH_RECORDS.load(spark, dataset))


def fifth_pick_from_pair_records(spark: SparkSession, dataset: str) -> DataFrame:
    """Recommend a fifth pick per four-hero set, pooling pair statistics so any hero is eligible."""
    return fifth_hero.recommend_from_pair_records(MATCH_RECORDS.load(spark, dataset))


def fifth_hero_predictor(
    spark: SparkSession, dataset: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the five most likely fifth picks for each four-hero set."""
    return fifth_hero.predict_fifth(MATCH_RECORDS.load(spark, dataset), cutoff)


def draft_win_model(
    spark: SparkSession, dataset: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict Radiant's win probability from the draft for each match after the cutoff."""
    return draft.forecast_matches(MATCH_RECORDS.load(spark, dataset), cutoff)


def player_weekly_ratings(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute weekly Elo ratings per account, adjusted for teammate and opponent strength."""
    return ratings.weekly_ratings(MATCH_RECORDS.load(spark, dataset))


def player_hero_recommendations(
    spark: SparkSession, dataset: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend five unplayed heroes per active account using collaborative filtering."""
    return audiences.recommend_heroes(MATCH_RECORDS.load(spark, dataset), cutoff)


def player_style_clusters(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster accounts into six play styles using k-means on the distribution of their games."""
    return styles.style_clusters(MATCH_RECORDS.load(spark, dataset))


def abandonment_risk_model(
    spark: SparkSession, dataset: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each account's probability of abandoning a match after the cutoff."""
    return abandonment.abandonment_risk(MATCH_RECORDS.load(spark, dataset), cutoff)
