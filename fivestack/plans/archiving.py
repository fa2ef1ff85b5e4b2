"""Queries that ingest the feed into the archive and load the archive into the typed store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fivestack.functions import times
from fivestack.jobs import archiving, upkeep
from fivestack.operators import feed, ranges
from fivestack.operators.parsing import parse_matches, with_line_fields
from fivestack.sources.archive import BOUNDS
from fivestack.sources.scratch import new_scratch_path
from fivestack.sources.tables import FEED_PAGES, MATCH_LINES, MATCH_RECORDS, SEQ_RANGES

FIRST_RUN_TIME = datetime(2024, 7, 5)
LOAD_START = datetime(2024, 3, 4)


def _feed_input_paths(dataset: str) -> tuple[str, str]:
    return FEED_PAGES.path(dataset), SEQ_RANGES.path(dataset)


def flatten_feed_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """Flatten feed pages into matches, flagging the occurrence that archiving would keep."""
    return archiving.flatten_feed(
        spark, FEED_PAGES.path(dataset), new_scratch_path(spark, "feed")
    ).rows


def flatten_match_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """List all feed matches, including duplicates, in one pass and without writing any files."""
    return feed.flatten_match_pages(FEED_PAGES.load(spark, dataset))


def once_per_seq(spark: SparkSession, dataset: str) -> DataFrame:
    """Deduplicate feed matches by sequence number, keeping the first occurrence."""
    return feed.once_per_seq(flatten_match_pages(spark, dataset))


def select_seq_ranges(spark: SparkSession, dataset: str) -> DataFrame:
    """Join each occurrence of a match in the feed to the requested ranges that contain it."""
    matches = feed.extract_feed_matches(FEED_PAGES.load(spark, dataset))
    return ranges.select_seq_ranges(matches, SEQ_RANGES.load(spark, dataset))


def range_progress(spark: SparkSession, dataset: str) -> DataFrame:
    """Report each requested range's ingestion progress and the next sequence number to fetch."""
    matches = feed.extract_feed_matches(FEED_PAGES.load(spark, dataset))
    return ranges.range_progress(matches, SEQ_RANGES.load(spark, dataset))


def pending_ranges(spark: SparkSession, dataset: str) -> DataFrame:
    """Save the unfinished ranges as the next run's worklist and return them."""
    return archiving.save_pending(
        spark, *_feed_input_paths(dataset), new_scratch_path(spark, "worklist")
    ).rows


def archive_ranges_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the feed as gzip blocks partitioned by requested range, then read them back."""
    job = archiving.archive_ranges(
        spark, *_feed_input_paths(dataset), new_scratch_path(spark, "archive")
    )
    id_columns = ("match_seq_num", "match_id")
    return with_line_fields(job.rows, *id_columns).select(
        *BOUNDS, *id_columns, "line_text"
    )


def archive_resume_job(
    spark: SparkSession, dataset: str, first_run_time: datetime = FIRST_RUN_TIME
) -> DataFrame:
    """Return the worklist after an initial archive run and a second run that resumes it."""
    pages_path, ranges_path = _feed_input_paths(dataset)
    worklist = new_scratch_path(spark, "worklist")
    archive = new_scratch_path(spark, "archive")
    archiving.start_worklist(spark, ranges_path, worklist)
    archiving.resume_archive(
        spark, pages_path, worklist, archive, landed_before=first_run_time
    )
    resumed = archiving.resume_archive(spark, pages_path, worklist, archive)
    return resumed.rows.select("range_ord", "finished_in_run", "matches")


def feed_to_win_rate_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Archive the feed pages, validate the archive and compute hero win rates from it."""
    return archiving.feed_to_win_rate(
        spark, *_feed_input_paths(dataset), new_scratch_path(spark, "chain")
    ).rows


def compact_archive(spark: SparkSession, dataset: str) -> DataFrame:
    """Deduplicate and compact the archive into blocks of equal span, then read them back."""
    job = upkeep.compact(
        spark, MATCH_LINES.path(dataset), new_scratch_path(spark, "compacted")
    )
    id_columns = ("match_id", "match_seq_num")
    return with_line_fields(job.rows, *id_columns).select(
        *id_columns, *BOUNDS, "line_text"
    )


def write_range_blocks(spark: SparkSession, dataset: str) -> DataFrame:
    """Export the typed records as gzip blocks, then parse the exported blocks."""
    job = upkeep.export(
        spark, MATCH_RECORDS.path(dataset), new_scratch_path(spark, "exported")
    )
    return parse_matches(job.rows).drop("line_text")


def upsert_match_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Upsert the archive into the typed store and return each match with its merge action."""
    store = new_scratch_path(spark, "store")
    upkeep.create_store(spark, MATCH_RECORDS.path(dataset), store)
    return upkeep.merge_into_store(spark, MATCH_LINES.path(dataset), store).rows


def merge_fifth_pick_tallies(
    spark: SparkSession, dataset: str, load_start: datetime = LOAD_START
) -> DataFrame:
    """Merge a new batch into the stored fifth-pick counts, replaying it to exercise idempotency."""
    matches = MATCH_RECORDS.load(spark, dataset)
    start = F.col("start_time")
    is_new = start >= times.timestamp_literal(load_start)
    table = upkeep.fifth_pick_counts_table(spark, new_scratch_path(spark, "tallies"))
    upkeep.add_load(table, matches.filter(start.isNull() | ~is_new), "history")
    batch = matches.filter(is_new)
    load_id = f"since-{load_start:%Y-%m-%d}"
    upkeep.add_load(table, batch, load_id)
    return upkeep.add_load(table, batch, load_id).rows


def archive_inventory_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Report which ranges are filled, empty or not reached after one run, and where it stopped."""
    job = archiving.take_inventory(
        spark, *_feed_input_paths(dataset), new_scratch_path(spark, "inventory")
    )
    return job.rows


def download_plan_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Split the requested but unfetched sequence numbers evenly across four collectors."""
    return archiving.plan_downloads(
        spark, *_feed_input_paths(dataset), new_scratch_path(spark, "plan")
    ).rows
