"""Test writing range blocks and resuming from a saved worklist."""

import gzip
import json
from pathlib import Path

import pytest

from fivestack.cli import main
from fivestack.jobs import archiving, reports
from fivestack.operators import feed
from fivestack.operators.ranges import select_seq_ranges
from fivestack.sources.archive import BOUNDS, read_range_blocks, stream_match_lines
from fivestack.sources.range_list import open_worklist
from fivestack.sources.tables import FEED_PAGES, SEQ_RANGES
from fivestack.streaming.monitors import DuplicateAlerts
from fivestack.streaming.tallies import HeroWinRates
from tests import samples
from tests.compare import assert_same_rows, collect_tuples


class Site:
    """Paths for an archiving test, with helpers to write inputs and inspect outputs."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.pages = str(folder / "pages")
        self.ranges = str(folder / "ranges.json")
        self.worklist = str(folder / "worklist")
        self.archive = str(folder / "archive")

    def land(self, page_id: int, *seq_nums: int, **fields) -> None:
        page = samples.make_page(
            page_id, [samples.match(seq) for seq in seq_nums], **fields
        )
        samples.write_table(
            Path(self.pages) / f"{page_id}.parquet", "feed_pages", [page]
        )

    def want(self, *bounds) -> None:
        Path(self.ranges).write_text(json.dumps({"ranges": bounds}))

    def files(self, start: int, limit: int) -> list[Path]:
        return sorted(Path(self.archive).glob(f"block=matches_{start}-{limit}/*.gz"))

    def block(self, start: int, limit: int) -> list[int]:
        text = b"".join(
            gzip.decompress(part.read_bytes()) for part in self.files(start, limit)
        )
        return sorted(json.loads(line)["match_seq_num"] for line in text.splitlines())

    def resume(self, spark) -> list[tuple]:
        rows = archiving.resume_archive(
            spark, self.pages, self.worklist, self.archive
        ).rows
        return [row[3:] for row in sorted(collect_tuples(rows))]


@pytest.fixture
def site(spark, tmp_path) -> Site:
    return Site(tmp_path)


def test_archived_matches_preserve_numbers_not_representable_as_doubles(table):
    numbers = [
        "1e400",
        "-2.5E-999",
        "0.12345678901234567890123",
        "12345678901234567890.5",
        "1.5",
    ]
    string_fields = r'"name":"a\\\":1e400,\\","long":"' + "x" * 100_000 + '"'
    lines = [
        f'{{"match_seq_num":{seq},{string_fields},"x":[{number},-7,true,{{"y":{number}}}]}}'
        for seq, number in enumerate(numbers)
    ]
    # Synthetic malformed JSON, which must stay unparseable after its numbers are wrapped.
    malformed = [
        f'{{"match_seq_num":9,"x":1e400,{suffix}}}'
        for suffix in ("1.5:2", '"y":01.5', '"y":1.')
    ]
    pages = [
        samples.make_page(page_id, [])
        | {"body": f'{{"result":{{"matches":[{line}]}}}}'}
        for page_id, line in enumerate(
            [*lines, *malformed, '{"match_seq_num":1e1}', "1e400"]
        )
    ]
    flattened = feed.flatten_match_pages(table("feed_pages", pages))
    assert_same_rows(
        flattened.select("match_seq_num", "line_text"), list(enumerate(lines))
    )


def test_rewriting_range_overwrites_only_its_block(site):
    site.land(1, 0, 9, 10, 20)
    site.want((0, 10), (5, 20))
    assert main(["archive-ranges", site.pages, site.ranges, site.archive]) == 0
    original_files = site.files(0, 10)
    site.land(2, 7, 9)
    site.want((5, 20))
    assert main(["archive-ranges", site.pages, site.ranges, site.archive]) == 0
    assert site.files(0, 10) == original_files
    assert (site.block(0, 10), site.block(5, 20)) == ([0, 9], [7, 9, 10])


def test_resume_overwrites_partial_block_and_skips_finished_block(spark, site):
    site.want((0, 10), (10, 20), (2, 4), (20, 99))
    archiving.start_worklist(spark, site.ranges, site.worklist)
    site.land(1, 1, 3, 11)
    assert site.resume(spark) == [(1, 2), (None, 1), (None, 0), (None, 0)]
    finished_files = site.files(0, 10)
    assert site.block(10, 20) == [11] and not site.files(2, 4)

    site.land(2, 2, 11, 12, 25)
    after_second_run = site.resume(spark)
    assert after_second_run == [(1, 2), (2, 2), (2, 2), (None, 1)]
    assert site.files(0, 10) == finished_files and site.block(10, 20) == [11, 12]
    assert site.resume(spark) == after_second_run


def test_resumed_blocks_match_single_run(spark, hostile, site):
    pages = FEED_PAGES.path(hostile)
    ranges = SEQ_RANGES.path(hostile)
    archiving.start_worklist(spark, ranges, site.worklist)
    worklist = archiving.resume_archive(spark, pages, site.worklist, site.archive).rows
    single_run = archiving.archive_ranges(
        spark, pages, ranges, str(site.folder / "at-once")
    ).rows
    expected = single_run.join(
        worklist.filter("matches > 0"), list(BOUNDS), "left_semi"
    )
    assert not expected.isEmpty()
    assert_same_rows(read_range_blocks(spark, site.archive), expected)


def test_range_stays_pending_when_block_write_fails(spark, site, monkeypatch):
    def fail_write(*args, **kwargs):
        raise OSError("simulated full disk")

    site.want((0, 10))
    site.land(1, 1, 11)
    archiving.start_worklist(spark, site.ranges, site.worklist)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(archiving, "write_range_blocks", fail_write)
        site.resume(spark)
    assert collect_tuples(open_worklist(spark, site.worklist).read()) == [
        (0, 0, 10, None, 0)
    ]
    assert site.resume(spark) == [(1, 1)]


def test_resume_fails_on_missing_or_corrupt_worklist(site):
    site.want((0, 10))
    site.land(1, 1, 11)
    resume_args = ["resume-archive", site.pages, site.worklist, site.archive]
    assert main(resume_args) == 1
    assert main(["start-worklist", site.ranges, site.worklist]) == 0
    for part in Path(site.worklist).rglob("*.parquet"):
        part.write_text("damage made up for this test")
    assert main(resume_args) == 1
    assert not Path(site.archive).exists()


def test_resume_processes_only_saved_pending_ranges(spark, site):
    site.want((0, 10), (10, 20), (2, 4))
    site.land(1, 1, 3, 11)
    pending = archiving.save_pending(spark, site.pages, site.ranges, site.worklist).rows
    assert collect_tuples(pending) == [(1, 10, 20), (2, 2, 4)]
    site.land(2, 20)
    assert site.resume(spark) == [(1, 1), (1, 1)] and not site.files(0, 10)


def test_pipeline_reports_duplicates_and_counts_each_match_once(spark, site):
    site.want((0, 10), (2, 10))
    site.land(1, 1, 3, 11)
    output = site.folder / "chain"
    result = archiving.feed_to_win_rate(spark, site.pages, site.ranges, str(output))
    assert result.counters["archive_duplicate_ids"] == 1 and result.passed
    assert (1, 2, 2, 1.0) in collect_tuples(result.rows)
    assert min((output / "win_rate").glob("part-*")).read_text().startswith("1\t1.0\n")


def test_flatten_reports_bad_pages_and_keeps_parseable_matches(spark, site):
    site.land(1, 1)
    site.land(2, 2, http_status=500)
    site.land(3, body="<html>")
    site.land(4, body=None, http_status=None)
    site.land(5)
    result = archiving.flatten_feed(spark, site.pages, str(site.folder / "flat"))
    assert result.counters == {"bad_status_pages": 2, "unreadable_pages": 2}
    assert_same_rows(result.rows.select("match_seq_num"), [(1,), (2,)])
    bad_pages = spark.read.parquet(str(site.folder / "flat" / "bad_pages"))
    assert_same_rows(bad_pages.select("page_id"), [(2,), (3,), (4,)])


@pytest.mark.parametrize("max_broadcast_cells", [0, 10**6])
def test_range_join_is_exact_across_range_sizes(spark, table, max_broadcast_cells):
    min_long, max_long = -(2**63), 2**63 - 1
    edges = [
        min_long,
        -(2**40),
        -257,
        -1,
        0,
        1,
        255,
        256,
        65_537,
        2**32,
        2**56 + 3,
        max_long,
    ]
    bounds = [(start, limit) for start in edges for limit in edges]
    seq_nums = {
        min(max_long, max(min_long, edge + delta))
        for edge in edges
        for delta in (-1, 0, 1)
    }
    records = spark.createDataFrame(
        [(seq,) for seq in seq_nums], "match_seq_num BIGINT"
    )
    ranges = table("seq_ranges", samples.ranges(*bounds))
    joined = select_seq_ranges(records, ranges, max_broadcast_cells=max_broadcast_cells)
    expected = [(a, b, seq) for a, b in bounds for seq in seq_nums if a <= seq < b]
    assert_same_rows(joined.drop("range_ord"), expected)


def test_writes_readable_block_for_every_range(spark, regular, site):
    archiving.archive_ranges(
        spark, FEED_PAGES.path(regular), SEQ_RANGES.path(regular), site.archive
    )
    bounds = set(collect_tuples(SEQ_RANGES.load(spark, regular).select(*BOUNDS)))
    assert all(site.files(*pair) for pair in bounds)
    assert {bool(site.block(*pair)) for pair in bounds} == {False, True}


def test_rerun_without_matches_empties_existing_block(spark, site):
    site.want((0, 10))
    site.land(1, 1)
    archiving.archive_ranges(spark, site.pages, site.ranges, site.archive)
    site.land(1, 50)
    assert archiving.archive_ranges(
        spark, site.pages, site.ranges, site.archive
    ).rows.isEmpty()
    assert site.files(0, 10) and site.block(0, 10) == []


def test_resume_writes_block_for_empty_finished_range_and_reports_stop_position(
    spark, site
):
    site.want((0, 10), (10, 20), (20, 30))
    site.land(1, 12, 14)
    archiving.start_worklist(spark, site.ranges, site.worklist)
    counters = archiving.resume_archive(
        spark, site.pages, site.worklist, site.archive
    ).counters
    assert site.files(0, 10) and site.block(0, 10) == [] and not site.files(20, 30)
    stop_position = {
        "stopped_start_seq": 10,
        "stopped_limit_seq": 20,
        "stopped_next_seq": 15,
    }
    assert counters == {
        "run": 1,
        "ranges_reached": 2,
        "ranges_finished": 1,
        **stop_position,
    }


def test_streams_count_resumed_block_once(spark, site):
    site.want((0, 10), (10, 20))
    archiving.start_worklist(spark, site.ranges, site.worklist)
    jobs = [
        job_cls(spark, str(site.folder / job_cls.__name__))
        for job_cls in (HeroWinRates, DuplicateAlerts)
    ]
    for page_id, seq_nums in enumerate([(1, 11), (12,), (13, 25)]):
        site.land(page_id, *seq_nums)
        site.resume(spark)
        rates, alerts = (
            job.catch_up(stream_match_lines(spark, site.archive)) for job in jobs
        )
    assert (1, 4, 4, 1.0) in collect_tuples(rates) and alerts.isEmpty()
    assert_same_rows(
        rates, reports.win_rate(spark, site.archive, str(site.folder / "rates")).rows
    )
