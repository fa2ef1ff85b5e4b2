"""Jobs that archive landed feed pages by sequence range."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fivestack.functions import times
from fivestack.jobs.reports import write_report
from fivestack.jobs.result import JobResult, finish_job
from fivestack.operators import feed, parsing, planning, reports
from fivestack.operators.ranges import (
    select_block_lines,
    pending_ranges,
    compute_progress_from_table,
    select_seq_ranges,
)
from fivestack.sources import files
from fivestack.sources.archive import BOUNDS, read_range_blocks, write_range_blocks
from fivestack.sources.range_list import (
    RANGE_COLUMNS,
    open_worklist,
    read_ranges,
    save_worklist,
)
from fivestack.sources.scratch import materialize, materialized
from fivestack.sources.tables import FEED_PAGES, write_table


def flatten_feed(spark: SparkSession, pages: str, output: str) -> JobResult:
    """Flatten feed pages into a ``matches`` table and record invalid pages in ``bad_pages``."""
    files.require_absent(spark, output)
    pages_df = FEED_PAGES.read(spark, pages)
    with materialized(feed.page_listings(pages_df), "page-listings") as listings_df:
        bad_pages_df = write_table(feed.bad_pages(listings_df), f"{output}/bad_pages")
        flagged_df = feed.mark_first_copies(
            feed.flatten_match_pages(pages_df), listings_df
        )
        matches_df = write_table(flagged_df, f"{output}/matches")
    count_exprs = [
        F.count_if(flag).alias(f"{flag}_pages") for flag in ("bad_status", "unreadable")
    ]
    return finish_job(
        "flatten_feed", matches_df, bad_pages_df.agg(*count_exprs).first().asDict()
    )


def archive_ranges(
    spark: SparkSession, pages: str, ranges: str, archive: str
) -> JobResult:
    """Write one gzip block per requested range, even if incomplete, leaving other blocks unchanged.

    Unparseable pages and elements are skipped. A range with no matches gets an empty block.
    """
    ranges_df = read_ranges(spark, ranges)
    write_range_blocks(
        select_block_lines(FEED_PAGES.read(spark, pages), ranges_df),
        archive,
        wanted=ranges_df,
    )
    return finish_job(
        "archive_ranges",
        read_range_blocks(spark, archive),
        {"ranges": ranges_df.count()},
    )


def start_worklist(spark: SparkSession, ranges: str, worklist: str) -> JobResult:
    """Create a worklist from a range list, with every range pending."""
    files.require_absent(spark, worklist)
    worklist_df = save_worklist(read_ranges(spark, ranges), worklist).read()
    return finish_job(
        "start_worklist", worklist_df, {"pending_ranges": worklist_df.count()}
    )


def save_pending(
    spark: SparkSession, pages: str, ranges: str, worklist: str
) -> JobResult:
    """Save the ranges not yet completed by the landed pages as the next run's worklist."""
    matches_df = feed.extract_feed_matches(FEED_PAGES.read(spark, pages))
    pending_df = pending_ranges(matches_df, read_ranges(spark, ranges))
    worklist_df = save_worklist(pending_df, worklist).read().select(*RANGE_COLUMNS)
    return finish_job(
        "save_pending", worklist_df, {"pending_ranges": worklist_df.count()}
    )


def _filter_page_range(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter pages to the min/max ``page_id`` range in ``wanted``, so the scan can skip the rest."""
    min_page_id, max_page_id = wanted.agg(F.min("page_id"), F.max("page_id")).first()
    return pages.filter(
        F.col("page_id").between(F.lit(min_page_id), F.lit(max_page_id))
    )


def resume_archive(
    spark: SparkSession,
    pages: str,
    worklist: str,
    archive: str,
    landed_before: datetime | None = None,
) -> JobResult:
    """Archive a worklist's pending ranges in order, up to the end of the available feed.

    The first range that the feed has not passed gets a partial block and ends the run; the next
    run overwrites that block. Ranges are marked finished only after their blocks are written, so
    an interrupted run is safe to retry. Finished ranges are never reprocessed. If the run stops
    within a range, the counters report that range and the next sequence number to fetch.
    """
    worklist_table = open_worklist(spark, worklist)
    run_id = worklist_table.version()
    pages_df = FEED_PAGES.read(spark, pages)
    if landed_before:
        pages_df = pages_df.filter(
            F.col("fetched_at") < times.timestamp_literal(landed_before)
        )

    pending_df = (
        worklist_table.read()
        .filter(F.col("finished_in_run").isNull())
        .select(*RANGE_COLUMNS)
    )
    deduplicated_df = feed.once_per_seq(feed.extract_feed_matches(pages_df))
    finished_in_run = F.when(F.col("checkpointed"), run_id).alias("finished_in_run")
    with (
        materialized(deduplicated_df, "feed-numbers") as seq_df,
        materialized(
            compute_progress_from_table(seq_df, pending_df).filter("reached"), "reached"
        ) as reached_df,
    ):
        partial_range = reached_df.filter("NOT checkpointed").first()
        for finished in (True, False) if partial_range else (True,):
            ranges_df = reached_df.filter(F.col("checkpointed") == finished)
            lines_df = select_block_lines(
                _filter_page_range(pages_df, select_seq_ranges(seq_df, ranges_df)),
                ranges_df,
            )
            write_range_blocks(lines_df, archive, wanted=ranges_df, finished=finished)
        reached_count = worklist_table.upsert(
            reached_df.select(*RANGE_COLUMNS, finished_in_run, "matches")
        ).count()
    counters = {
        "run": run_id,
        "ranges_reached": reached_count,
        "ranges_finished": reached_count - bool(partial_range),
    }
    if partial_range:
        counters |= {
            f"stopped_{name}": partial_range[name] for name in (*BOUNDS, "next_seq")
        }
    return finish_job("resume_archive", worklist_table.read(), counters)


def feed_to_win_rate(
    spark: SparkSession, pages: str, ranges: str, output: str
) -> JobResult:
    """Archive the feed, validate the written archive, and report hero win rates from it.

    Writes ``archive`` and ``win_rate`` under ``output``. Overlapping blocks appear as duplicate
    ids in the counters, but each sequence number counts only once towards the win rates.
    """
    files.require_absent(spark, output)
    blocks_df = archive_ranges(spark, pages, ranges, f"{output}/archive").rows
    lines_df = parsing.parse_lines(
        blocks_df, parsing.SANITY, parsing.SEQUENCED_WIN_RATE
    )
    with materialized(lines_df.drop(*blocks_df.columns), "parsed-blocks") as parsed_df:
        validation = reports.check_match_id_uniqueness(
            parsing.project_to_profile(parsed_df, parsing.SANITY)
        ).first()
        flagged_df = parsing.project_to_profile(parsed_df, parsing.SEQUENCED_WIN_RATE)
        deduplicated_df = (
            flagged_df.filter("NOT malformed")
            .distinct()
            .union(flagged_df.filter("malformed"))
        )
        result = write_report(reports.WIN_RATE, deduplicated_df, f"{output}/win_rate")
    validation_counters = {
        f"archive_{name}": validation[name] for name in ("malformed", "duplicate_ids")
    }
    win_rates_df = reports.WIN_RATE.rows(result.rows)
    return finish_job(
        "feed_to_win_rate", win_rates_df, {**validation_counters, **result.counters}
    )


def take_inventory(
    spark: SparkSession, pages: str, ranges: str, output: str
) -> JobResult:
    """Archive the ranges in order and report each as filled, empty, stopped or not reached.

    Writes ``archive`` and ``worklist`` under ``output``, so a later run can resume from them.
    """
    archive = f"{output}/archive"
    worklist = f"{output}/worklist"
    save_worklist(read_ranges(spark, ranges), worklist)
    result = resume_archive(spark, pages, worklist, archive)
    is_pending = F.col("finished_in_run").isNull()
    stopped_range_ord = (
        result.rows.filter(is_pending).agg(F.min("range_ord")).first()[0]
    )
    is_stopped = F.col("range_ord") == F.lit(stopped_range_ord)
    has_block = F.format_string("block=matches_%d-%d", *BOUNDS).isin(
        files.list_names(spark, archive)
    )
    state = F.when(is_stopped, "stopped").when(is_pending, "not_reached")
    line_counts_df = read_range_blocks(spark, archive).groupBy(*BOUNDS).count()
    inventory_df = result.rows.join(line_counts_df, list(BOUNDS), "left").select(
        *RANGE_COLUMNS,
        state.when(F.col("count") > 0, "filled").otherwise("empty").alias("state"),
        F.when(has_block, F.coalesce("count", F.lit(0))).alias("line_count"),
        F.when(is_stopped, F.lit(result.counters.get("stopped_next_seq")))
        .cast("long")
        .alias("next_seq"),
    )
    return finish_job(
        "take_inventory",
        inventory_df,
        {**result.counters, "all_finished": int(stopped_range_ord is None)},
    )


def plan_downloads(
    spark: SparkSession, pages: str, ranges: str, output: str, collectors: int = 4
) -> JobResult:
    """Split the unfetched parts of the requested ranges evenly into one file per collector."""
    files.require_absent(spark, output)
    unfetched_df = planning.find_unfetched_ranges(
        FEED_PAGES.read(spark, pages), read_ranges(spark, ranges)
    )
    assignments_df = materialize(
        planning.split_ranges_evenly(unfetched_df, collectors), "shares"
    )
    range_bounds = F.when(F.col("numbers") > 0, F.array(*BOUNDS))
    ranges_json = F.to_json(
        F.struct(F.sort_array(F.collect_list(range_bounds)).alias("ranges"))
    )
    all_collectors_df = assignments_df.unionByName(
        spark.range(collectors).toDF("collector"), allowMissingColumns=True
    )
    documents_df = all_collectors_df.groupBy("collector").agg(
        ranges_json.alias("document")
    )
    documents_df.write.partitionBy("collector").text(output, compression="none")
    files.change_suffix(spark, output, ".txt", ".json")
    return finish_job(
        "plan_downloads",
        assignments_df,
        {"collectors": collectors, "runs": assignments_df.count()},
    )
