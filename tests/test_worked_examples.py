"""Test ties and boundary cases against hand-computed results. All input data is synthetic."""

from datetime import date, datetime

from fivestack.operators import audits, feed, fifth_pick, heroes, ranges, timelines
from tests import samples
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import line, match, make_page


def numbered(*seq_nums) -> list[dict]:
    return [{"match_seq_num": seq_num} for seq_num in seq_nums]


def test_range_progress_and_coverage(table):
    matches = feed.extract_feed_matches(
        table("feed_pages", [make_page(1, numbered(0, 9, 9, 10, 20))])
    )
    progress_ranges = table(
        "seq_ranges", samples.ranges((0, 10), (11, 20), (9, 21), (5, 5), (30, 40))
    )
    assert sorted(collect_tuples(ranges.range_progress(matches, progress_ranges))) == [
        (0, 0, 10, 2, 10, True, True),
        (1, 11, 20, 0, 11, True, True),
        (2, 9, 21, 3, 21, False, False),
        (3, 5, 5, 0, 5, True, False),
        (4, 30, 40, 0, 30, False, False),
    ]
    coverage_ranges = table("seq_ranges", samples.ranges((0, 10), (0, 10), (9, 20)))
    assert collect_tuples(ranges.find_coverage_errors(matches, coverage_ranges)) == [
        (0, 4, 1, 1)
    ]


def test_duplicate_ids(table):
    lines = [
        line(match(1), "a"),
        line(match(1), "a"),
        line(match(1, match_seq_num=8), "b"),
    ]
    lines += [line(match(2)), line('{"match_id":"2"}'), line("{}"), line("{}")]
    lines += [line('{"match_id":4294967296}')] * 2
    duplicates = audits.duplicate_match_ids(table("match_lines", lines))
    assert_same_rows(duplicates, [(1, 3, 2, 2), (2**32, 2, 1, 0)])


def test_block_audit_and_gaps(table):
    lines = [
        line(record, "matches_10-20.gz")
        for record in [*numbered(9, 10, 10, 19, 20), "oops"]
    ]
    archive = table(
        "match_lines", lines + [line(record, "misc") for record in numbered(22, 2**40)]
    )
    assert sorted(collect_tuples(audits.block_audit(archive))) == [
        ("matches_10-20.gz", 10, 20, 6, 1, 1, 9, 20, 2),
        ("misc", None, None, 2, 0, 0, 22, 2**40, None),
    ]
    gaps = [(11, 19, 8), (21, 22, 1), (23, 2**40, 2**40 - 23)]
    assert_same_rows(audits.sequence_gaps(archive), gaps)


def test_pagination_gaps(table):
    pages = [
        make_page(1, numbered(1, 4)),
        make_page(2, numbered(7), 5),
        make_page(3, [], 8, body="<html>"),
    ]
    pages += [
        make_page(4, numbered(20), 15),
        make_page(5, [], 21),
        make_page(6, [], 21),
    ]
    assert_same_rows(
        feed.find_pagination_gaps(table("feed_pages", pages)),
        [(8, 1, False), (21, 2, True)],
    )


def test_request_stats_and_conflicting_duplicates(table):
    first = [{"match_seq_num": 1, "x": 1}, {"match_seq_num": 2, "x": 1}]
    second = [{"x": 1, "match_seq_num": 1}, {"match_seq_num": 2, "x": 2}]
    timeout = make_page(
        4, [], body=None, http_status=None, fetched_at=datetime(2024, 7, 1, 0, 0, 9)
    )
    pages = table(
        "feed_pages",
        [make_page(1, first), make_page(2, second), make_page(3, []), timeout],
    )
    assert collect_tuples(feed.compute_request_stats(pages)) == [
        (date(2024, 7, 1), 4, 1, 1, 1, 4, 3.0)
    ]
    assert collect_tuples(feed.find_conflicting_duplicates(pages)) == [(2, 2, 2, 1, 2)]


def test_rejects_body_with_trailing_text_that_mimics_json_wrapper(table):
    valid_page = make_page(1, numbered(1))
    suffixes = ["", '],"closed":true} junk', '],"seal":0} junk']
    pages = [
        valid_page | {"page_id": n, "body": valid_page["body"] + suffix}
        for n, suffix in enumerate(suffixes)
    ]
    assert collect_tuples(feed.extract_feed_matches(table("feed_pages", pages))) == [
        (0, 0, 1)
    ]


def test_backtest_breaks_ties_by_lowest_hero_id(table):
    cutoff = datetime(2024, 3, 1)
    training = [match(1, (1, 2, 3, 4, fifth), ()) for fifth in (5, 5, 6, 6, 7)]
    holdout = [match(2, (1, 2, 3, 4, 6), (), start_time=cutoff, radiant_win=False)]
    holdout += [match(3, (1, 2, 3, 4, 7), (), start_time=cutoff)]
    actual = fifth_pick.backtest(
        table("match_records", training + holdout), cutoff, min_games=2
    )
    expected = [
        ("followed", 4, 0, 0.0),
        ("ignored", 2, 1, 0.5),
        ("no_advice", 4, 4, 1.0),
    ]
    assert_same_rows(actual, expected)


def test_itemset_at_exactly_min_support_is_frequent(table):
    teams = [
        (1, 2, 10, 11, 12),
        (1, 2, 13, 14, 15),
        (1, 16, 17, 18, 19),
        (20, 21, 22, 23, 24),
    ]
    records = [match(i, team, (), radiant_win=i > 0) for i, team in enumerate(teams)]
    rules = fifth_pick.mine_association_rules(table("match_records", records), one_in=2)
    assert_same_rows(rules, [("1", 2, 2, 1, 2 / 3, 4 / 3), ("2", 1, 2, 1, 1.0, 4 / 3)])


def test_clean_games_use_only_latest_match_version(table):
    records = [match(1), match(1), match(1, radiant_win=False)]
    records += [match(2), match(2, accounts=[None], match_seq_num=9)]
    records += [match(3, lobby_type=2), match(3, radiant_win=False, match_seq_num=9)]
    rates = heroes.clean_game_win_rate(table("match_records", records))
    assert_same_rows(
        rates.filter("hero_id IN (1, 20)"), [(1, 2, 1, 0.5), (20, 2, 2, 1.0)]
    )


def test_skill_tags_use_only_strictly_earlier_results(table):
    records = [match(n, accounts=[7], radiant_win=n < 6) for n in range(11)]
    records += [
        match(50, accounts=[7], match_seq_num=1),
        match(60),
        match(70, lobby_type=4),
    ]
    tags = timelines.assign_skill_tags(table("match_records", records))
    assert sorted(collect_tuples(tags.filter("match_id NOT BETWEEN 2 AND 9"))) == [
        (0, 0, 1, 0.5, "normal"),
        (1, 1, 1, 6 / 11, "normal"),
        (10, 10, 1, 0.55, "high"),
        (50, 1, 1, 6 / 11, "normal"),
        (60, 60, 0, None, "unknown"),
    ]
