"""Tests for leagues, parties and download planning on synthetic data with hand-computed results."""

import json
from datetime import date, datetime

import pytest

from fivestack.jobs import archiving
from fivestack.plans.catalog import QUERIES
from fivestack.sources.tables import FEED_PAGES, SEQ_RANGES
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import line, match, make_page, ranges, write_dataset


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_dataset(tmp_path / "in", **tables)
    )


def test_standings_normalize_team_names_and_use_latest_record(run):
    def make_league_line(match_id, radiant, dire, **overrides):
        defaults = {
            "lobby_type": 2,
            "leagueid": 7,
            "radiant_name": radiant,
            "dire_name": dire,
        }
        return line(match(match_id, **defaults | overrides))

    lines = [
        make_league_line(1, "\u00e9 a", "b"),
        make_league_line(2, " e\u0301\t a", "c"),
        make_league_line(3, "b", "c"),
        line("{"),
    ]
    lines += [
        make_league_line(3, "d", "e", match_seq_num=9),
        make_league_line(4, "b", "b "),
        make_league_line(5, 5, "b"),
    ]
    lines += [make_league_line(6, "b", "c", leagueid="7")]
    losers = [(7, name, 1, 0, 1, 3) for name in "bce"]
    expected = [(7, "\u00e9 a", 2, 2, 2, 1), (7, "d", 1, 1, 1, 2), *losers]
    assert_same_rows(run("league_standings_job", match_lines=lines * 2), expected)


def test_picks_and_bans_count_once_per_draft(run):
    turns = [{"hero_id": hero, "is_pick": False} for hero in (1, 2, 2, "3", 0, 2**31)]
    turns += [7, {"hero_id": 4, "is_pick": True}, {"hero_id": 5, "is_pick": 0}]
    drafts = [
        match(n, (1, 1), (), lobby_type=2, picks_bans=t)
        for n, t in enumerate([turns, [], "[]"])
    ]
    result_df = run("tournament_pick_ban_rates", match_lines=list(map(line, drafts)))
    assert_same_rows(result_df, [(1, 2, 1, 2, 1.0), (2, 0, 1, 1, 0.5)])


def test_peak_concurrency_includes_prior_day_starts_and_excludes_end_time(run):
    day_start = 20 * 86400
    intervals = [
        (1, day_start + 9),
        (day_start, 5),
        (day_start + 5, 5),
        (day_start + 10, 9),
        (day_start + 10, 9),
        (day_start, 0),
        (0, 9),
    ]
    lines = [
        line(match(n, cluster=3, start_time=s, duration=d))
        for n, (s, d) in enumerate(intervals)
    ]
    assert sorted(
        collect_tuples(run("peak_concurrent_matches", match_lines=lines))
    ) == [
        (3, date(1970, 1, 1), 1, 1, datetime(1970, 1, 1, 0, 0, 1)),
        (3, date(1970, 1, 21), 4, 2, datetime(1970, 1, 21)),
    ]


def test_parties_are_connected_components_of_frequent_teammates_per_team(run):
    teammate_pairs = [(1, 5), (5, 2), (2, 4), (4, 3), (8, 9)] * 3
    records = [
        match(n, accounts=pair, lobby_type=2) for n, pair in enumerate(teammate_pairs)
    ]
    records += [match(50, accounts=[1, 2, 3, 4, 5, 8, 9])] * 2 + [
        match(51, accounts=[1, 2, 3])
    ]
    expected = [(5, 2, 2, 2, 1.0), (2, 5, 2, 0, 0.0), (1, 1, 2, 1, 0.5)]
    assert_same_rows(
        run("premade_party_impact", match_records=[*records, match(52, [1])]), expected
    )


def test_inventory_distinguishes_empty_from_unfetched_ranges(run):
    requested_ranges = ranges((0, 5), (5, 8), (8, 20), (0, 5), (30, 40))
    result_df = run(
        "archive_inventory_job",
        feed_pages=[make_page(1, [match(1), match(9)])],
        seq_ranges=requested_ranges,
    )
    assert [row[3:] for row in sorted(collect_tuples(result_df))] == [
        ("filled", 1, None),
        ("empty", 0, None),
        ("stopped", 1, 10),
        ("not_reached", 1, None),
        ("not_reached", None, None),
    ]


@pytest.mark.parametrize(
    "bounds, expected",
    [
        (
            [(0, 9), (7, 12), (9, 1), (2**40, 2**40 + 1)],
            [[[0, 3]], [[7, 9]], [[9, 11]], [[11, 12], [2**40, 2**40 + 1]]],
        ),
        ([(3, 7)], [[], [], [], []]),
    ],
)
def test_unfetched_ranges_are_split_evenly_into_one_file_per_worker(
    spark, tmp_path, bounds, expected
):
    pages = [
        make_page(1, [match(4)], 3),
        make_page(2, [match(6)], 5),
        make_page(3, [], 7),
    ]
    dataset = write_dataset(
        tmp_path / "in", feed_pages=pages, seq_ranges=ranges(*bounds)
    )
    paths = FEED_PAGES.path(dataset), SEQ_RANGES.path(dataset), str(tmp_path / "out")
    result_df = archiving.plan_downloads(spark, *paths).rows
    assert_same_rows(
        result_df,
        [
            (worker, start, end, end - start)
            for worker, worker_ranges in enumerate(expected)
            for start, end in worker_ranges
        ],
    )
    written_plans = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("out/*/*.json"))
    ]
    assert written_plans == [{"ranges": worker_ranges} for worker_ranges in expected]
