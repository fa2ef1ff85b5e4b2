"""Test that conversion, compaction and merge jobs are idempotent and safe to interrupt."""

import pytest

from fivestack.cli import main
from fivestack.jobs import upkeep
from fivestack.sources import files
from fivestack.sources.tables import MATCH_LINES, MATCH_RECORDS
from tests import samples
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import line, match


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a runner that makes a job fail after writing its data but before committing it."""

    def fail(*args):
        raise OSError("simulated stop")

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="simulated stop"
        ):
            patch.setattr(files, "create_marker", fail)
            job(*args)

    return run


def test_convert_counts_converted_and_malformed_lines(spark, tmp_path):
    lines = [line(match(1)), line("{}"), line('{"match_id":"1"}'), line("")]
    archive = samples.write_blocks(tmp_path / "archive", lines)
    result = upkeep.convert(spark, archive, str(tmp_path / "table"))
    assert result.counters == {"converted_lines": 2, "malformed_match_lines": 2}
    assert_same_rows(result.rows.select("match_id"), [(1,), (None,)])


def test_compaction_passes_sanity_check_and_is_idempotent(spark, hostile, tmp_path):
    first = upkeep.compact(spark, MATCH_LINES.path(hostile), str(tmp_path / "first"))
    rejected = spark.read.parquet(str(tmp_path / "first" / "quarantine"))
    assert rejected.count() == first.counters["malformed_match_lines"] > 0
    blocks_dir = str(tmp_path / "first" / "blocks")
    assert main(["sanity-check", blocks_dir]) == 0
    second = upkeep.compact(spark, blocks_dir, str(tmp_path / "second"))
    assert second.counters["malformed_match_lines"] == 0
    assert_same_rows(second.rows, first.rows)


def test_merge_upserts_full_records_and_quarantines_invalid_lines(spark, tmp_path):
    stored = [match(1), match(2, match_seq_num=9), match(3)]
    incoming = [
        match(1, accounts=[5], match_seq_num=7),
        match(2, accounts=[6]),
        match(4),
    ]
    dataset = samples.write_dataset(
        tmp_path / "in",
        match_records=stored,
        match_lines=[*map(line, incoming), line("{}")],
    )
    store = str(tmp_path / "store")
    upkeep.create_store(spark, MATCH_RECORDS.path(dataset), store)
    result = upkeep.merge_into_store(spark, MATCH_LINES.path(dataset), store)
    assert result.counters == {"inserted": 1, "updated": 1, "malformed_match_lines": 1}
    expected = samples.make_arrow_table(
        "match_records", [incoming[0], *stored[1:], incoming[2]]
    )
    assert_same_rows(upkeep.match_store(spark, store).read(), expected)
    rejected = spark.read.parquet(f"{store}/quarantine").select("line_text", "reason")
    assert collect_tuples(rejected) == [("{}", "missing_field")]


def test_merge_is_atomic_and_idempotent(spark, hostile, tmp_path, stop_before_commit):
    store = str(tmp_path / "store")
    lines_path = MATCH_LINES.path(hostile)
    table = upkeep.match_store(spark, store)
    initial_rows = collect_tuples(
        upkeep.create_store(spark, MATCH_RECORDS.path(hostile), store).rows
    )
    stop_before_commit(upkeep.merge_into_store, spark, lines_path, store)
    assert_same_rows(table.read(), initial_rows)

    upkeep.merge_into_store(spark, lines_path, store)
    merged_rows = collect_tuples(table.read())
    assert len(merged_rows) > len(initial_rows)
    assert upkeep.merge_into_store(spark, lines_path, store).counters["inserted"] == 0
    assert_same_rows(table.read(), merged_rows)
    with pytest.raises(FileExistsError):
        upkeep.create_store(spark, MATCH_RECORDS.path(hostile), store)


def test_add_load_applies_each_load_exactly_once(
    spark, table, tmp_path, stop_before_commit
):
    counts_table = upkeep.fifth_pick_counts_table(spark, str(tmp_path / "tallies"))
    matches = table("match_records", [match(1)])

    def read_game_counts() -> set[int]:
        return {
            count for (count,) in collect_tuples(counts_table.read().select("games"))
        }

    upkeep.add_load(counts_table, matches, "week_1/a")
    stop_before_commit(upkeep.add_load, counts_table, matches, "week 2")
    assert read_game_counts() == {1}
    for load_id in ("week 2", "week 2", "week_1/a"):
        upkeep.add_load(counts_table, matches, load_id)
    assert read_game_counts() == {2}


@pytest.mark.parametrize("job", [upkeep.convert, upkeep.compact])
def test_archive_is_scanned_once(spark, tmp_path, monkeypatch, job):
    archive = samples.write_blocks(tmp_path / "archive", [line(match(1)), line("oops")])
    lines = upkeep.scan_match_lines(spark, archive)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_lines = lines.mapInArrow(count_rows, lines.schema)
    monkeypatch.setattr(upkeep, "scan_match_lines", lambda *args: instrumented_lines)
    result = job(spark, archive, str(tmp_path / "out"))
    assert (rows_read.value, result.counters["malformed_match_lines"]) == (2, 1)
