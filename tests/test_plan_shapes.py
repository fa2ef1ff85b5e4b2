"""Regression tests for physical plan properties that affect performance at scale."""

import re

import pytest

from fivestack.operators import histories, parsing, reports
from fivestack.plans.catalog import QUERIES
from fivestack.sources.tables import MATCH_LINES
from tests.compare import get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "report",
    [reports.WIN_RATE, reports.FIFTH_PICK, reports.PLAYERS],
    ids=lambda report: report.profile.name,
)
def test_report_and_counters_use_one_parse_and_one_shuffle(spark, regular, report):
    parsed_df = parsing.parse_and_flag_lines(
        MATCH_LINES.load(spark, regular), report.profile
    )
    plan = get_physical_plan(report.tally(parsed_df))
    assert (plan.count("FileScan"), plan.count("from_json("), count_shuffles(plan)) == (
        1,
        1,
        1,
    )
    assert "partial_count" in plan and "block_name" not in plan


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("hero_win_rate", "account_id"),
        ("fifth_pick_counts", "account_id"),
        ("player_match_counts", "hero_id"),
        ("player_streaks", "hero_id"),
        ("player_sessions", "hero_id"),
    ],
)
def test_query_shuffles_once_and_prunes_unused_player_fields(
    spark, regular, name, unread
):
    plan = get_physical_plan(QUERIES[name](spark, regular))
    assert count_shuffles(plan) == 1
    assert (
        "players:array<struct<" in plan
        and unread not in plan
        and "leaver_status" not in plan
    )


@pytest.mark.parametrize(
    "name", ["hero_win_rate", "fifth_pick_counts", "hero_matchups", "hero_weekly_trend"]
)
def test_lobby_filter_is_pushed_down_to_single_scan(spark, regular, name):
    plan = get_physical_plan(QUERIES[name](spark, regular))
    assert plan.count("FileScan") == 1
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(lobby_type", plan)


def test_fifth_pick_report_is_sorted_without_extra_shuffle(spark, regular):
    report_df = QUERIES["fifth_pick_report"](spark, regular)
    assert count_shuffles(get_physical_plan(report_df.orderBy("team_key"))) == 2


@pytest.mark.parametrize(
    "name", ["top_players_per_hero", "top_lineups", "best_fifth_picks"]
)
def test_leaderboards_apply_window_group_limit_before_shuffle(spark, regular, name):
    assert re.search(
        r"WindowGroupLimit.*Partial", get_physical_plan(QUERIES[name](spark, regular))
    )


@pytest.mark.parametrize(
    "name",
    ["player_streaks", "player_sessions", "hero_experience_curve", "match_skill_tags"],
)
def test_skewed_accounts_add_no_source_scans_to_final_plan(
    spark, regular, monkeypatch, name
):
    baseline_scans = get_physical_plan(QUERIES[name](spark, regular)).count(
        "match_records.parquet"
    )
    monkeypatch.setattr(histories, "MAX_ORDINARY_ROWS", 100)
    plan = get_physical_plan(QUERIES[name](spark, regular))
    assert "/busy-" in plan and plan.count("match_records.parquet") == baseline_scans


def test_skewed_account_history_is_sorted_once(spark):
    history_df = spark.range(100).selectExpr(
        "id % 3 AS account_id", "id AS match_seq_num", "1 AS games"
    )
    totals_df = histories.add_preceding_totals(
        history_df, ["account_id"], {"earlier": history_df["games"]}, busy=True
    )
    # The other two sorts process only one row per sequence bucket.
    assert get_physical_plan(totals_df).count("Sort [") == 3
