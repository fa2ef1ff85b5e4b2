"""Data-quality audits of the feed, archive and store."""

from pyspark.sql import DataFrame, SparkSession

from fivestack.operators import audits, feed, ranges
from fivestack.sources.tables import FEED_PAGES, MATCH_LINES, MATCH_RECORDS, SEQ_RANGES


def duplicate_match_ids(spark: SparkSession, dataset: str) -> DataFrame:
    """Find match IDs that fail the uniqueness check, with block and sequence number counts."""
    return audits.duplicate_match_ids(MATCH_LINES.load(spark, dataset))


def block_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Check each block against its name, reporting its span, out-of-range lines and duplicates."""
    return audits.block_audit(MATCH_LINES.load(spark, dataset))


def block_overlaps(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the match IDs shared by each pair of blocks, to trace duplicates to their files."""
    return audits.block_overlaps(MATCH_LINES.load(spark, dataset))


def sequence_gaps(spark: SparkSession, dataset: str) -> DataFrame:
    """Find gaps in the archive's sequence numbers that need a backfill."""
    return audits.sequence_gaps(MATCH_LINES.load(spark, dataset))


def lost_feed_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """Find pagination gaps to retry, where no valid page follows the previous one."""
    return feed.find_pagination_gaps(FEED_PAGES.load(spark, dataset))


def feed_request_stats(spark: SparkSession, dataset: str) -> DataFrame:
    """Report daily request counts, outcomes and the mean interval between requests."""
    return feed.compute_request_stats(FEED_PAGES.load(spark, dataset))


def conflicting_feed_copies(spark: SparkSession, dataset: str) -> DataFrame:
    """Find matches with conflicting duplicates in the feed, and the pages to compare."""
    return feed.find_conflicting_duplicates(FEED_PAGES.load(spark, dataset))


def range_coverage_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Report where the requested ranges miss feed matches or would archive them twice."""
    matches = feed.extract_feed_matches(FEED_PAGES.load(spark, dataset))
    return ranges.find_coverage_errors(matches, SEQ_RANGES.load(spark, dataset))


def json_field_census(spark: SparkSession, dataset: str) -> DataFrame:
    """Count occurrences of each field name and JSON type to detect schema drift in the feed."""
    return audits.field_census(MATCH_LINES.load(spark, dataset))


def match_shape_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Find stored matches that are not regular ten-player games, with the checks they fail."""
    return audits.find_roster_violations(MATCH_RECORDS.load(spark, dataset))


def reconcile_feed_archive_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the feed-to-archive and archive-to-store backlogs per million sequence numbers."""
    tables = (FEED_PAGES, MATCH_LINES, MATCH_RECORDS)
    return audits.reconcile(*[table.load(spark, dataset) for table in tables])
