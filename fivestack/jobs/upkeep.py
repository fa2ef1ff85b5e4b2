"""Maintenance jobs that convert, clean and merge archived match data."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fivestack import schema
from fivestack.functions import times
from fivestack.jobs.result import JobResult, finish_job
from fivestack.operators import fifth_pick, parsing, reports, versions
from fivestack.sources import files
from fivestack.sources.archive import (
    BLOCK_SIZE,
    read_range_blocks,
    scan_match_lines,
    write_range_blocks,
)
from fivestack.sources.keyed_table import KeyedTable
from fivestack.sources.scratch import materialized
from fivestack.sources.tables import MATCH_RECORDS, replace_partition, write_table


def convert(spark: SparkSession, archive: str, output: str) -> JobResult:
    """Convert raw lines to a typed, nested table, skipping lines with type mismatches."""
    scan_metrics = Observation()
    lines_df = scan_match_lines(spark, archive).observe(
        scan_metrics, F.count("*").alias("lines")
    )
    output_df = write_table(parsing.parse_matches(lines_df).drop("line_text"), output)
    valid_count = output_df.count()
    counters = {
        "converted_lines": valid_count,
        "malformed_match_lines": scan_metrics.get["lines"] - valid_count,
    }
    return finish_job("convert", output_df, counters)


def quarantine(spark: SparkSession, archive: str, output: str) -> JobResult:
    """Write the lines each analysis job rejects to a quarantine table, with the reason."""
    profiles = parsing.REPORT_PROFILES
    rejected_df = parsing.quarantine_malformed(
        scan_match_lines(spark, archive), *profiles
    )
    output_df = write_table(rejected_df, output)
    count_exprs = [
        F.count_if(F.col("job") == p.name).alias(f"rejected_by_{p.name}")
        for p in profiles
    ]
    return finish_job(
        "quarantine", output_df, output_df.agg(*count_exprs).first().asDict()
    )


def compact(
    spark: SparkSession, archive: str, output: str, block_size: int = BLOCK_SIZE
) -> JobResult:
    """Compact an archive into evenly sized blocks, keeping only the latest line for each match.

    Writes the ``blocks`` and ``quarantine`` directories under ``output``. The new blocks are read
    back, and the job fails unless they pass the uniqueness check.
    """
    files.require_absent(spark, output)
    lines_df = parsing.parse_lines(scan_match_lines(spark, archive), parsing.COMPACT)
    with materialized(lines_df, "parsed-lines") as parsed_df:
        rejected_df = write_table(
            parsing.select_rejected_lines(parsed_df, parsing.COMPACT),
            f"{output}/quarantine",
        )
        latest_df = versions.get_latest_lines(
            parsing.select_accepted_matches(parsed_df, parsing.COMPACT)
        )
        write_range_blocks(
            versions.with_block_bounds(latest_df, block_size), f"{output}/blocks"
        )

    blocks_df = read_range_blocks(spark, f"{output}/blocks")
    check_result = reports.sanity_check(blocks_df).first()
    if check_result["malformed"] or not check_result["passed"]:
        raise RuntimeError(
            f"the compacted archive in {output} is unsound: {check_result}"
        )
    return finish_job(
        "compact", blocks_df, {"malformed_match_lines": rejected_df.count()}
    )


def export(
    spark: SparkSession, records: str, output: str, block_size: int = BLOCK_SIZE
) -> JobResult:
    """Export typed records as an archive of evenly sized gzip blocks that any job can read."""
    files.require_absent(spark, output)
    matches_df = MATCH_RECORDS.read(spark, records)
    epoch_df = matches_df.withColumn(
        "start_time", times.epoch_seconds(F.col("start_time"))
    )
    lines_df = epoch_df.withColumn(
        "line_text", F.to_json(F.struct(*matches_df.columns))
    )
    write_range_blocks(versions.with_block_bounds(lines_df, block_size), output)
    return finish_job(
        "export",
        read_range_blocks(spark, output),
        {"exported_lines": matches_df.count()},
    )


def match_store(spark: SparkSession, store: str) -> KeyedTable:
    """Return the store's table, which holds the latest version of each match and its players."""
    return KeyedTable(
        spark, f"{store}/matches", schema.MATCH_RECORDS_SCHEMA, ["match_id"]
    )


def create_store(spark: SparkSession, records: str, store: str) -> JobResult:
    """Create a match store from a table of typed records, without modifying the source table."""
    table = match_store(spark, store)
    if table.version():
        raise FileExistsError(f"there is already a match store at {store}")
    stored_df = table.replace(
        versions.get_latest_matches(MATCH_RECORDS.read(spark, records))
    )
    return finish_job("create_store", stored_df, {"matches": stored_df.count()})


def merge_into_store(spark: SparkSession, archive: str, store: str) -> JobResult:
    """Upsert archived lines into a match store, keeping the latest version of each match.

    Only new or changed matches are written, so the upsert is idempotent. Rejected lines go to the
    store's ``quarantine`` directory. The result summarises every stored match, with the ``action``
    that this merge applied to it.
    """
    table = match_store(spark, store)
    profile = parsing.STORE
    existing_df = table.read()
    lines_df = parsing.parse_lines(scan_match_lines(spark, archive), profile)
    text_if_rejected = F.when(~parsing.is_accepted(profile), F.col("line_text"))
    with materialized(
        lines_df.withColumn("line_text", text_if_rejected), "incoming-lines"
    ) as parsed_df:
        rejected_df = parsing.select_rejected_lines(parsed_df, profile)
        replace_partition(
            rejected_df, f"{store}/quarantine", "version", table.version() + 1
        )
        counters = {"malformed_match_lines": rejected_df.count()}
        start_time = times.from_epoch_seconds(F.col("start_time"))
        incoming_df = parsing.select_accepted_matches(parsed_df, profile).withColumn(
            "start_time", start_time
        )
        changes_df = table.upsert(versions.compute_upserts(existing_df, incoming_df))
    count_exprs = [
        F.count_if(F.col("action") == action).alias(action)
        for action in ("inserted", "updated")
    ]
    counters |= changes_df.agg(*count_exprs).first().asDict()
    return finish_job(
        "merge_into_store", versions.summarize_merge(existing_df, changes_df), counters
    )


def fifth_pick_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the fifth-pick counts table. Each row records its last load and the games it added."""
    schema_ddl = f"{fifth_pick.PICK_COUNTS_SCHEMA}, last_load STRING, last_added BIGINT"
    return KeyedTable(spark, path, schema_ddl, fifth_pick.PICK_KEYS)


def add_load(table: KeyedTable, matches: DataFrame, load_id: str) -> JobResult:
    """Add the fifth-pick counts of ``matches`` to ``table`` unless ``load_id`` was already applied.

    The update is incremental: earlier matches are not reread. The new totals and the load id are
    committed atomically.
    """
    is_new_load = not table.has_applied(load_id)
    if is_new_load:
        join_keys = list(fifth_pick.PICK_KEYS)
        stored_df = table.read().select(
            *join_keys, F.struct("games", "wins").alias("stored")
        )
        total_cols = [
            (F.col(name) + F.coalesce(f"stored.{name}", F.lit(0))).alias(name)
            for name in ("games", "wins")
        ]
        audit_cols = [
            F.lit(load_id).alias("last_load"),
            F.col("games").alias("last_added"),
        ]
        joined_df = fifth_pick.fifth_pick_counts(matches).join(
            stored_df, join_keys, "left"
        )
        table.upsert(
            joined_df.select(*join_keys, *total_cols, *audit_cols), label=load_id
        )
    added_games = F.when(F.col("last_load") == load_id, F.col("last_added")).otherwise(
        0
    )
    result_df = (
        table.read()
        .withColumn("added_games", added_games)
        .drop("last_load", "last_added")
    )
    return finish_job("add_load", result_df, {"loads_applied": int(is_new_load)})


def merge_tallies(
    spark: SparkSession, records: str, tallies: str, load_id: str
) -> JobResult:
    """Merge a load of typed records into the fifth-pick counts table, at most once per load id."""
    return add_load(
        fifth_pick_counts_table(spark, tallies),
        MATCH_RECORDS.read(spark, records),
        load_id,
    )
