"""Plans that run each streaming job from empty state until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from fivestack.operators.parsing import with_line_fields
from fivestack.sources.archive import BOUNDS, stream_match_lines
from fivestack.sources.scratch import new_scratch_path
from fivestack.sources.tables import FEED_PAGES, MATCH_LINES, MATCH_RECORDS, SEQ_RANGES
from fivestack.streaming.ingest import ArchiveIngest
from fivestack.streaming.monitors import (
    DuplicateAlerts,
    HourlyLobbyCounts,
    RangeProgress,
)
from fivestack.streaming.tallies import HeroWinRates, PlayerCounts, UsualFifthPicks


def stream_archive_ingest(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream feed pages into the archive, deduplicating matches without dropping late arrivals."""
    job = ArchiveIngest(
        spark, new_scratch_path(spark, "ingest"), SEQ_RANGES.load(spark, dataset)
    )
    blocks = job.catch_up(FEED_PAGES.stream(spark, FEED_PAGES.path(dataset)))
    return with_line_fields(blocks, "match_seq_num").select(
        *BOUNDS, "match_seq_num", "line_text"
    )


def stream_hero_win_rate(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute hero win rates incrementally from a stream of archive blocks."""
    job = HeroWinRates(spark, new_scratch_path(spark, "win-rates"))
    return job.catch_up(stream_match_lines(spark, MATCH_LINES.path(dataset)))


def stream_usual_fifth_pick(spark: SparkSession, dataset: str) -> DataFrame:
    """Maintain a lookup of the most common fifth pick for each four-hero set."""
    job = UsualFifthPicks(spark, new_scratch_path(spark, "fifth-picks"))
    return job.catch_up(MATCH_RECORDS.stream(spark, MATCH_RECORDS.path(dataset)))


def stream_player_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Maintain each account's appearance count and first and last sequence numbers."""
    job = PlayerCounts(spark, new_scratch_path(spark, "player-counts"))
    return job.catch_up(MATCH_RECORDS.stream(spark, MATCH_RECORDS.path(dataset)))


def stream_duplicate_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """Emit an alert for each line whose match ID has already been seen."""
    job = DuplicateAlerts(spark, new_scratch_path(spark, "duplicates"))
    return job.catch_up(stream_match_lines(spark, MATCH_LINES.path(dataset)))


def stream_hourly_lobby_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Maintain match counts per hour and lobby, updating them for late-arriving pages."""
    job = HourlyLobbyCounts(spark, new_scratch_path(spark, "hourly-counts"))
    return job.catch_up(FEED_PAGES.stream(spark, FEED_PAGES.path(dataset)))


def stream_range_progress(spark: SparkSession, dataset: str) -> DataFrame:
    """Track each requested range's match count, next sequence number and completion status."""
    job = RangeProgress(
        spark, new_scratch_path(spark, "progress"), SEQ_RANGES.load(spark, dataset)
    )
    return job.catch_up(FEED_PAGES.stream(spark, FEED_PAGES.path(dataset)))
