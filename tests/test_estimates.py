"""Test that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from fivestack.operators import membership, sketches
from fivestack.plans import estimates, heroes_sql
from fivestack.plans.common_sql import FEED_CTES, PARSED_CTES
from fivestack.sources.tables import MATCH_RECORDS
from tests import brute_force
from tests.compare import assert_same_rows, run_sql, collect_tuples
from tests.samples import EPOCH, read_rows


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_players_per_hero(spark, dataset):
    hero_accounts = defaultdict(list)
    for record in read_rows(dataset, "match_records"):
        for player in brute_force.identified(record):
            if player["hero_id"] is not None:
                hero_accounts[player["hero_id"]].append(player["account_id"])
    rows = collect_tuples(estimates.approx_players_per_hero(spark, dataset))
    assert_same_rows(
        [row[:2] for row in rows],
        [(hero, len(ids)) for hero, ids in hero_accounts.items()],
    )
    assert all(
        is_close(estimate, len(set(hero_accounts[hero]))) for hero, _, estimate in rows
    )


def test_rolling_active_players(spark, dataset):
    accounts_by_day = {}
    for record in read_rows(dataset, "match_records"):
        if record["start_time"] and record["start_time"] > EPOCH:
            for player in brute_force.identified(record):
                accounts_by_day.setdefault(record["start_time"].date(), set()).add(
                    player["account_id"]
                )
    rows = collect_tuples(estimates.approx_rolling_active_players(spark, dataset))
    assert sorted(row[0] for row in rows) == sorted(accounts_by_day)
    for day, *counts in rows:
        for window_days, estimate in zip((1, 7, 28), counts, strict=True):
            daily_accounts = [
                accounts_by_day.get(day - timedelta(days=lag), ())
                for lag in range(window_days)
            ]
            assert is_close(estimate, len(set().union(*daily_accounts)))


def test_match_count_quantiles(spark, dataset):
    lobbies = defaultdict(Counter)
    for record in read_rows(dataset, "match_records"):
        for account in brute_force.counted(record):
            lobbies[record["lobby_type"]][account] += 1
    lobbies.pop(None, None)
    rows = collect_tuples(estimates.approx_match_count_quantiles(spark, dataset))
    expected = [
        (lobby, pct, len(lobbies[lobby])) for lobby in lobbies for pct in (50, 90, 99)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for lobby, pct, num_accounts, estimate in rows:
        counts = list(lobbies[lobby].values())
        assert estimate in counts
        assert (
            sum(count <= estimate for count in counts)
            >= (pct / 100 - 0.005) * num_accounts
        )
        assert (
            sum(count < estimate for count in counts)
            <= (pct / 100 + 0.005) * num_accounts
        )


def test_heavy_team_keys(spark, dataset):
    games = Counter(
        key for key, _ in brute_force.picks(read_rows(dataset, "match_records"))
    )
    num_teams = games.total() // 5
    rows = collect_tuples(estimates.approx_heavy_team_keys(spark, dataset))
    assert {key for key in games if games[key] >= 0.004 * num_teams} <= {
        row[0] for row in rows
    }
    for key, estimate, total in rows:
        assert total == num_teams and games[key] >= 0.002 * num_teams
        assert abs(estimate - games[key]) <= 0.001 * num_teams


def test_sampled_win_rate(spark, regular):
    sample = {
        row[0]: row[1:]
        for row in collect_tuples(estimates.sampled_hero_win_rate(spark, regular))
    }
    for hero, games, _, rate in collect_tuples(
        run_sql(regular, heroes_sql.HERO_WIN_RATE)
    ):
        sampled_games, sampled_rate = sample.get(hero, (0, rate))
        assert abs(sampled_games - games / 10) <= 5 + 1.6 * math.sqrt(games)
        assert abs(sampled_rate - rate) * math.sqrt(sampled_games) <= 2.5


def test_samples_by_match_id_regardless_of_row_order(spark, hostile):
    matches = MATCH_RECORDS.load(spark, hostile)
    sample = sketches.sample_matches(matches.repartition(5), 0.3)
    ids = sketches.sample_matches(matches, 0.3).select("match_id")
    assert not sample.isEmpty()
    assert_same_rows(sample, matches.join(ids, "match_id", "left_semi"))


def test_known_match_screen(spark, dataset):
    feed_ids, archived_ids = (
        {row[0] for row in collect_tuples(run_sql(dataset, sql))} - {None}
        for sql in (
            f"WITH {FEED_CTES} SELECT match_id FROM feed",
            f"WITH {PARSED_CTES} SELECT match_id FROM parsed",
        )
    )
    rows = collect_tuples(estimates.approx_known_match_screen(spark, dataset))
    assert sorted(match_id for match_id, _ in rows) == sorted(feed_ids)
    flagged_ids = {match_id for match_id, maybe_archived in rows if maybe_archived}
    assert feed_ids & archived_ids <= flagged_ids
    assert len(flagged_ids - archived_ids) <= 5 + 0.02 * len(feed_ids - archived_ids)


def test_bloom_filter_meets_documented_false_positive_rate(spark):
    ids = spark.range(400_000).toDF("match_id")
    is_member = F.col("match_id") % 2 == 0
    bloom = membership.build_bloom_filter(ids.filter(is_member), 200_000)
    probed = membership.probe_bloom_filter(ids, bloom, "hit")
    hit_rates = dict(
        collect_tuples(probed.groupBy(is_member).agg(F.avg(F.col("hit").cast("int"))))
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 1 / 200
