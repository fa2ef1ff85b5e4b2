"""League, draft and server load statistics computed from the raw archive."""

from pyspark.sql import DataFrame, SparkSession

from fivestack.jobs.leagues import league_standings
from fivestack.operators import leagues
from fivestack.operators.parsing import SEQUENCED, parse_matches
from fivestack.sources.scratch import new_scratch_path
from fivestack.sources.tables import MATCH_LINES


def league_standings_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the standings of named teams in each tournament league."""
    return league_standings(
        spark, MATCH_LINES.path(dataset), new_scratch_path(spark, "standings")
    ).rows


def tournament_pick_ban_rates(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each hero's picks, bans and contest rate in tournament matches."""
    return leagues.compute_pick_ban_rates(
        parse_matches(MATCH_LINES.load(spark, dataset), SEQUENCED)
    )


def peak_concurrent_matches(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute daily peak concurrent matches per server cluster, for capacity planning."""
    return leagues.compute_peak_concurrency(
        parse_matches(MATCH_LINES.load(spark, dataset), SEQUENCED)
    )
