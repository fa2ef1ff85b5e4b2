"""Standard reports computed from the raw archive."""

from pyspark.sql import DataFrame, SparkSession

from fivestack.jobs import reports as jobs
from fivestack.jobs import upkeep
from fivestack.operators import accounts, feed, parsing, reports
from fivestack.sources import key_value
from fivestack.sources.scratch import new_scratch_path
from fivestack.sources.tables import FEED_PAGES, MATCH_LINES, MATCH_RECORDS


def win_rate_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute games, wins and win rate per hero from the raw lines."""
    return jobs.win_rate(
        spark, MATCH_LINES.path(dataset), new_scratch_path(spark, "win-rate")
    ).rows


def fifth_pick_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Report games and wins per fifth pick as JSON for each four-hero set."""
    return jobs.fifth_picks(
        spark, MATCH_LINES.path(dataset), new_scratch_path(spark, "fifth-picks")
    ).rows


def player_counts_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Count appearances per identified account from the raw lines."""
    return jobs.player_counts(
        spark, MATCH_LINES.path(dataset), new_scratch_path(spark, "players")
    ).rows


def sanity_check_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Check the archive for duplicate match IDs, which would inflate counts."""
    return jobs.sanity_check(spark, MATCH_LINES.path(dataset)).rows


def all_reports_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Run all three reports and the uniqueness check, parsing the archive only once."""
    return jobs.all_reports(
        spark, MATCH_LINES.path(dataset), new_scratch_path(spark, "reports")
    ).rows


def win_rate_counters(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the records the win-rate report excludes and the bots and leavers it includes."""
    return reports.win_rate_counters(MATCH_LINES.load(spark, dataset))


def fifth_pick_counters(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the records the fifth-pick report excludes and the bots and leavers it includes."""
    return reports.fifth_pick_counters(MATCH_LINES.load(spark, dataset))


def player_counters(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row of totals summarizing identified-account coverage in the archive."""
    return reports.player_counters(MATCH_LINES.load(spark, dataset))


def parse_matches(spark: SparkSession, dataset: str) -> DataFrame:
    """Parse the win-rate report's fields from the archive lines that pass its validation."""
    lines = MATCH_LINES.load(spark, dataset)
    return parsing.parse_matches(lines, parsing.WIN_RATE).drop("line_text")


def quarantine_malformed(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the lines rejected by the win-rate report, with the rejection reason."""
    return parsing.quarantine_malformed(
        MATCH_LINES.load(spark, dataset), parsing.WIN_RATE
    )


def sanity_check(spark: SparkSession, dataset: str) -> DataFrame:
    """Check the landed feed for duplicate match IDs before it is archived."""
    matches = feed.flatten_match_pages(FEED_PAGES.load(spark, dataset))
    return reports.sanity_check(feed.once_per_seq(matches))


def write_key_value_text(spark: SparkSession, dataset: str) -> DataFrame:
    """Write player counts from the typed records as a key-value text report and read it back."""
    counts = accounts.player_match_counts(MATCH_RECORDS.load(spark, dataset))
    output_path = new_scratch_path(spark, "players")
    key_value.write_key_value_text(counts, "account_id", "matches", output_path)
    return key_value.read_key_value_text(
        spark, output_path, "account_id BIGINT, matches BIGINT"
    )


def convert_archive_to_table(spark: SparkSession, dataset: str) -> DataFrame:
    """Convert the raw lines to nested Parquet so downstream jobs can skip JSON parsing."""
    return upkeep.convert(
        spark, MATCH_LINES.path(dataset), new_scratch_path(spark, "matches")
    ).rows


def quarantine_malformed_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """Quarantine lines rejected by any report, with the report name and reason, for repair."""
    return upkeep.quarantine(
        spark, MATCH_LINES.path(dataset), new_scratch_path(spark, "rejected")
    ).rows
