"""Jobs that write compact summaries (sketches, Bloom filters) or query them instead of raw data."""

from pyspark.sql import SparkSession

from fivestack.jobs.result import JobResult, finish_job
from fivestack.operators import feed, membership, parsing, sketches
from fivestack.sources import files
from fivestack.sources.archive import scan_match_lines
from fivestack.sources.scratch import materialized
from fivestack.sources.tables import FEED_PAGES, MATCH_RECORDS, write_table


def summarise_days(spark: SparkSession, records: str, summary: str) -> JobResult:
    """Write daily sketches for estimating distinct active accounts over any date range."""
    sketches_df = write_table(
        sketches.build_daily_account_sketches(MATCH_RECORDS.read(spark, records)),
        summary,
    )
    return finish_job("summarise_days", sketches_df, {"days": sketches_df.count()})


def summarise_ids(spark: SparkSession, archive: str, summary: str) -> JobResult:
    """Write a Bloom filter of the archive's match ids."""
    files.require_absent(spark, summary)
    valid_df = parsing.parse_matches(scan_match_lines(spark, archive), parsing.SANITY)
    with materialized(valid_df.select("match_id"), "archived-ids") as ids_df:
        id_count = ids_df.count()
        bloom_df = write_table(membership.build_bloom_filter(ids_df, id_count), summary)
    return finish_job("summarise_ids", bloom_df, {"accepted_lines": id_count})


def screen_pages(
    spark: SparkSession, pages: str, summary: str, output: str
) -> JobResult:
    """Flag match ids as definitely new or possibly archived, without reading the archive."""
    matches_df = feed.extract_feed_matches(FEED_PAGES.read(spark, pages), "match_id")
    ids_df = matches_df.select("match_id").dropna().distinct()
    bloom_df = spark.read.schema(membership.BLOOM_FILTER_SCHEMA).parquet(summary)
    flagged_df = write_table(
        membership.probe_bloom_filter(ids_df, bloom_df, "maybe_archived"), output
    )
    counters = {"maybe_archived": flagged_df.filter("maybe_archived").count()}
    return finish_job("screen_pages", flagged_df, counters)
