"""Test that the CLI exposes every job, stream and query."""

from pathlib import Path

import pytest

from fivestack import cli
from fivestack.plans import heroes_sql, streams_sql
from fivestack.plans.catalog import QUERIES
from fivestack.sources.tables import FEED_PAGES, SEQ_RANGES
from fivestack.streaming.monitors import RangeProgress
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("command", [*cli.JOBS, *cli.STREAMS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert (
        exc_info.value.code == 0 and "positional arguments" in capsys.readouterr().out
    )


def test_docs_list_every_command_and_query():
    root = Path(__file__).parents[1]
    text = (root / "README.md").read_text() + (root / "docs" / "queries.md").read_text()
    assert [
        name for name in (*cli.JOBS, *cli.STREAMS, *QUERIES) if f"`{name}`" not in text
    ] == []


def test_query_command_writes_parquet(spark, hostile, tmp_path):
    command = ["query", "hero_matchups", hostile, "--output", str(tmp_path / "out")]
    assert cli.main(command) == 0
    actual = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(actual, run_sql(hostile, heroes_sql.HERO_MATCHUPS))
    assert cli.main(command) == 1


def test_stream_command_processes_available_data_and_exits(spark, hostile, tmp_path):
    paths = [FEED_PAGES.path(hostile), str(tmp_path), SEQ_RANGES.path(hostile)]
    assert cli.main(["stream-range-progress", *paths]) == 0
    job = RangeProgress(spark, str(tmp_path), SEQ_RANGES.load(spark, hostile))
    assert_same_rows(job.read(), run_sql(hostile, streams_sql.STREAM_RANGE_PROGRESS))
