"""CLI tests for the report jobs, using six matches with hand-computed expected results."""

import json
from pathlib import Path

import pytest

from fivestack.cli import main
from fivestack.jobs import reports
from fivestack.plans import reports_sql
from tests import samples
from tests.compare import assert_same_rows, run_sql
from tests.samples import ANONYMOUS_ACCOUNT, match

ANONYMOUS = ANONYMOUS_ACCOUNT
CORE_HEROES = (1, 2, 3, 4)

COMMON_COUNTERS = {
    "malformed_match_lines": 2,
    "coop_bot_games": 1,
    "tournament_games": 1,
    "bot_games": 2,
    "abandoned_games": 2,
}


def make_sample_matches() -> list[dict]:
    records = [
        match(1, (4, 3, 2, 1, 9), accounts=[101, *[ANONYMOUS] * 4, 3_000_000_000]),
        match(2, (*CORE_HEROES, 10), accounts=[101], lobby_type=2, radiant_win=False),
        match(
            3,
            (*CORE_HEROES, 9),
            accounts=[101, *[ANONYMOUS] * 4, *[None] * 5],
            lobby_type=4,
        ),
        match(4, (*CORE_HEROES, 9), lobby_type=1),
        match(
            5,
            (*CORE_HEROES, 9),
            accounts=[102, ANONYMOUS, None, None, ANONYMOUS, 103],
            radiant_win=False,
        ),
        match(1, CORE_HEROES, accounts=[101]),
    ]
    for player_index, status in ((1, 2), (6, 2), (7, 1)):
        records[1]["players"][player_index]["leaver_status"] = status
    return records


def write_archive(directory: Path, records: list[dict]) -> str:
    """Write the records and two synthetic malformed lines across one gzipped and one plain block."""
    block_names = ["matches_0-9.gz", "matches_9-20"]
    rows = [
        samples.line(row, block_names[i % 2])
        for i, row in enumerate([*records, "", '{"cut'])
    ]
    return samples.write_blocks(directory, rows)


def read_text_lines(directory: Path) -> list[str]:
    return [
        line
        for part_file in sorted(directory.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


@pytest.fixture
def archive(spark, tmp_path) -> str:
    return write_archive(tmp_path / "archive", make_sample_matches())


@pytest.fixture
def run(archive, tmp_path, capsys):
    """Provide a function that runs a report command and returns its output lines and printed counters."""

    def run_command(command: str):
        assert main([command, archive, str(tmp_path / command)]) == 0
        return read_text_lines(tmp_path / command), json.loads(capsys.readouterr().out)

    return run_command


def test_win_rate(run):
    lines, counters = run("win-rate")
    winners = [f"{h}\t0.6" for h in CORE_HEROES]
    losers = [f"{h}\t0.4" for h in range(20, 25)]
    assert lines == [*winners, "9\t0.6666667", "10\t0.0", *losers]
    assert counters == COMMON_COUNTERS


def test_fifth_picks(run):
    lines, counters = run("fifth-picks")
    report = dict(line.split("\t") for line in lines)
    assert list(report) == sorted(report) and len(lines) == 18
    assert (
        report["1.2.3.4"]
        == '{"totals":{"0":1,"10":1,"9":2},"victories":{"0":1,"10":0,"9":1}}'
    )
    assert report["1.2.3.10"] == '{"totals":{"4":1},"victories":{"4":0}}'
    assert report["0.1.2.3"] == '{"totals":{"4":1},"victories":{"4":1}}'
    assert report["20.21.22.23"] == '{"totals":{"24":4},"victories":{"24":2}}'
    assert counters == COMMON_COUNTERS | {"other_lobby_type": 1}


def test_player_counts_stop_at_the_first_bot(run):
    lines, counters = run("player-counts")
    assert lines == ["101\t4", "102\t1", "3000000000\t1"]
    assert counters == {
        "malformed_match_lines": 2,
        "nonanonymous_player_total": 3,
        "nonanonymous_matches": 6,
        "unique_nonanonymous_matches": 3,
    }


def test_all_reports_output_matches_individual_reports(run, tmp_path):
    _, summary = run("all-reports")
    all_reports_dir = tmp_path / "all-reports"
    commands = {
        "win_rate": "win-rate",
        "fifth_pick": "fifth-picks",
        "players": "player-counts",
    }
    for name, command in commands.items():
        lines, counters = run(command)
        assert read_text_lines(all_reports_dir / name) == lines
        assert all(
            summary[f"{name}.{counter}"] == value for counter, value in counters.items()
        )
    assert summary["sanity.duplicate_ids"] == 1 and summary["sanity.passed"] is False
    assert [
        json.loads(line) for line in read_text_lines(all_reports_dir / "summary")
    ] == [summary]


def test_sanity_check_fails_on_duplicate_ids_but_not_malformed_lines(
    archive, tmp_path, capsys
):
    assert main(["sanity-check", archive]) == 1
    assert json.loads(capsys.readouterr().out) == {"malformed": 2, "duplicate_ids": 1}
    assert (
        main(
            [
                "sanity-check",
                write_archive(tmp_path / "unique", make_sample_matches()[:5]),
            ]
        )
        == 0
    )


@pytest.mark.parametrize(
    "command", ["win-rate", "fifth-picks", "player-counts", "all-reports"]
)
def test_fails_without_overwriting_existing_output(archive, tmp_path, command):
    output_dir = tmp_path / "taken"
    output_dir.mkdir()
    (output_dir / "keep").write_text("mine")
    assert main([command, archive, str(output_dir)]) == 1
    assert [path.name for path in output_dir.iterdir()] == ["keep"]


def test_fails_on_missing_archive(spark, tmp_path):
    assert main(["win-rate", str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 1
    assert not (tmp_path / "out").exists()


def test_text_archive_and_table_produce_same_reports(spark, dataset, tmp_path):
    archive = samples.write_blocks(
        tmp_path / "archive", samples.read_rows(dataset, "match_lines")
    )
    result = reports.all_reports(spark, archive, str(tmp_path / "out"))
    assert_same_rows(result.rows, run_sql(dataset, reports_sql.ALL_REPORTS_JOB))
