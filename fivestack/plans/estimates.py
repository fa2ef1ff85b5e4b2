"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from fivestack.jobs import summaries
from fivestack.operators import sketches
from fivestack.sources.scratch import new_scratch_path
from fivestack.sources.tables import FEED_PAGES, MATCH_LINES, MATCH_RECORDS


def approx_players_per_hero(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the number of distinct players per hero using HyperLogLog sketches."""
    return sketches.estimate_players_per_hero(MATCH_RECORDS.load(spark, dataset))


def approx_rolling_active_players(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active accounts by merging stored daily sketches."""
    daily_sketches = summaries.summarise_days(
        spark, MATCH_RECORDS.path(dataset), new_scratch_path(spark, "days")
    )
    return sketches.estimate_rolling_active_accounts(daily_sketches.rows)


def approx_match_count_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate quantiles of matches per account for each lobby type."""
    return sketches.estimate_match_count_quantiles(MATCH_RECORDS.load(spark, dataset))


def approx_heavy_team_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the most frequent four-hero combinations using a fixed-size sketch."""
    return sketches.estimate_frequent_team_keys(MATCH_RECORDS.load(spark, dataset))


def sampled_hero_win_rate(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate hero win rates from a deterministic 10% sample of match IDs."""
    return sketches.sampled_win_rate(MATCH_RECORDS.load(spark, dataset))


def approx_known_match_screen(spark: SparkSession, dataset: str) -> DataFrame:
    """Identify definitely new match IDs in the feed using a stored Bloom filter of the archive."""
    filter_path = new_scratch_path(spark, "known-ids")
    output_path = new_scratch_path(spark, "screened")
    summaries.summarise_ids(spark, MATCH_LINES.path(dataset), filter_path)
    return summaries.screen_pages(
        spark, FEED_PAGES.path(dataset), filter_path, output_path
    ).rows
