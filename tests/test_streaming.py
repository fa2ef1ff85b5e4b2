"""Streams give the batch answer, whatever the arrival order, the batch size and the restarts."""

import json
import os
import random
import re
import time

import pytest
from pyspark.errors import StreamingQueryException

from fivestack.operators.parsing import with_line_fields
from fivestack.plans import archiving_sql, streams, streams_sql
from fivestack.sources.archive import read_range_blocks, stream_match_lines
from fivestack.sources.tables import FEED_PAGES, MATCH_LINES, MATCH_RECORDS, SEQ_RANGES
from fivestack.streaming import ingest, monitors, tallies
from fivestack.streaming.job import BatchLog
from tests import samples
from tests.compare import assert_same_rows, run_sql, collect_tuples

ARCHIVED_KEYS_SQL = f"""
SELECT start_seq, limit_seq, match_seq_num FROM ({archiving_sql.ARCHIVE_RANGES_JOB})"""

CASES = {
    tallies.HeroWinRates: (MATCH_LINES, streams_sql.STREAM_HERO_WIN_RATE),
    tallies.UsualFifthPicks: (MATCH_RECORDS, streams_sql.STREAM_USUAL_FIFTH_PICK),
    tallies.PlayerCounts: (MATCH_RECORDS, streams_sql.STREAM_PLAYER_COUNTS),
    monitors.DuplicateAlerts: (MATCH_LINES, streams_sql.STREAM_DUPLICATE_ALERTS),
    monitors.HourlyLobbyCounts: (FEED_PAGES, streams_sql.STREAM_HOURLY_LOBBY_COUNTS),
    monitors.RangeProgress: (FEED_PAGES, streams_sql.STREAM_RANGE_PROGRESS),
    ingest.ArchiveIngest: (FEED_PAGES, ARCHIVED_KEYS_SQL),
}


def crash_after_writing(job):
    """Make a job fail once a batch is in its tables but before Spark has recorded that."""
    write_batch = job.write_batch

    def write_and_crash(batch, batch_id):
        write_batch(batch, batch_id)
        raise RuntimeError("simulated crash")

    job.write_batch = write_and_crash
    return job


@pytest.mark.parametrize("kind", CASES, ids=lambda kind: kind.__name__)
def test_restarts_and_a_crash_lose_and_repeat_nothing(spark, hostile, tmp_path, kind):
    source, sql = CASES[kind]
    rows = samples.read_rows(hostile, source.name)
    random.Random(2).shuffle(rows)
    needs_ranges = kind in (monitors.RangeProgress, ingest.ArchiveIngest)

    def new_job():
        ranges = [SEQ_RANGES.load(spark, hostile)] if needs_ranges else []
        return kind(spark, str(tmp_path / "job"), *ranges)

    def land(*parts):
        for part in parts:
            path = tmp_path / "in" / f"{part}.parquet"
            samples.write_table(path, source.name, rows[part::4])
            months_old = time.time() - part * 30 * 86400
            os.utime(path, (months_old, months_old))
        return source.stream(spark, str(tmp_path / "in"), files_per_batch=1)

    new_job().catch_up(land(0))
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        crash_after_writing(new_job()).catch_up(land(1))
    new_job().catch_up(land(2, 3))
    result = new_job().catch_up(land())
    if kind is ingest.ArchiveIngest:
        result = with_line_fields(result, "match_seq_num").drop("line_text")
    assert_same_rows(result, run_sql(hostile, sql))


def test_ingested_lines_are_copies_of_feed_matches(spark, dataset):
    landed = run_sql(dataset, archiving_sql.FLATTEN_FEED_PAGES)["line_text"].to_pylist()
    copies = {json.dumps(json.loads(text)) for text in landed}
    rows = collect_tuples(streams.stream_archive_ingest(spark, dataset))
    assert_same_rows([row[:3] for row in rows], run_sql(dataset, ARCHIVED_KEYS_SQL))
    assert all(json.dumps(json.loads(row[3])) in copies for row in rows)


def test_repeated_and_unreadable_pages_add_no_files(spark, table, tmp_path):
    ranges = table("seq_ranges", samples.ranges((0, 10)))
    first = samples.make_page(1, [samples.match(3), samples.match(12)])

    def ingest_pages(name, pages):
        samples.write_table(tmp_path / "in" / name, "feed_pages", pages)
        landing = str(tmp_path / "in")
        folder = str(tmp_path / "job")
        ingest.incremental_ingest(spark, landing, ranges, folder).awaitTermination()
        return sorted((tmp_path / "job").rglob("*.gz"))

    files = ingest_pages("a.parquet", [first])
    again = [first | {"page_id": 2}, samples.make_page(3, [], body="<html>")]
    assert len(files) == 1 and ingest_pages("b.parquet", again) == files
    assert read_range_blocks(spark, str(tmp_path / "job" / "archive")).count() == 1


def test_win_rates_follow_text_blocks_and_count_rejected_lines(spark, tmp_path):
    job = tallies.HeroWinRates(spark, str(tmp_path / "job"))
    for block, (radiant_win, expected) in enumerate([(True, 1.0), (False, 0.5)]):
        lines = [samples.match(1, [7], [], radiant_win=radiant_win), "oops"]
        samples.write_blocks(
            tmp_path / "in", [samples.line(one, f"{block}.gz") for one in lines]
        )
        rates = job.catch_up(stream_match_lines(spark, str(tmp_path / "in")))
        assert collect_tuples(rates) == [(7, block + 1, 1, expected)]
    assert job.counters().first()["malformed_match_lines"] == 2


def test_state_is_kept_on_disk_without_changing_the_session(spark, hostile, tmp_path):
    before = spark.conf.getAll
    job = tallies.PlayerCounts(spark, str(tmp_path))
    job.catch_up(MATCH_RECORDS.stream(spark, MATCH_RECORDS.path(hostile)))
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.getAll == before


def test_an_old_and_a_new_number_read_only_their_own_buckets(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id BIGINT", "id", bucket_bits=4)
    log.append(spark.range(160), 0)
    log.append(spark.range(3, 4), 1)
    near = log.earlier_near(1, spark.sql("SELECT explode(array(0L, 159L, 999L)) AS id"))
    assert {re.search(r"bucket=(\d+)", path)[1] for path in near.inputFiles()} == {
        "0",
        "9",
    }
    assert_same_rows(near, [(number,) for number in (*range(16), *range(144, 160))])
