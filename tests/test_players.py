"""Tests for per-account match histories, using inputs at the boundary conditions of each rule."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fivestack.operators import histories, suspicion, timelines
from fivestack.plans import players, players_sql
from tests.compare import assert_same_rows, run_sql, collect_tuples
from tests.samples import match

START_TIME = datetime(2024, 3, 10)


def time_after_start(seconds: int) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


@pytest.fixture(params=["ordinary", "busy"])
def either_kind_of_account(request, monkeypatch):
    if request.param == "busy":
        monkeypatch.setattr(histories, "MAX_ORDINARY_ROWS", 0)


@pytest.mark.parametrize(
    "name",
    ["player_streaks", "player_sessions", "hero_experience_curve", "match_skill_tags"],
)
def test_results_match_reference_sql_with_skewed_accounts(
    spark, hostile, monkeypatch, name
):
    monkeypatch.setattr(histories, "MAX_ORDINARY_ROWS", 50)
    expected = run_sql(hostile, getattr(players_sql, name.upper()))
    assert_same_rows(getattr(players, name)(spark, hostile), expected)


@pytest.mark.usefixtures("either_kind_of_account")
def test_streak_spans_multiple_sequence_buckets(table):
    outcomes = "LWWWWWWWWWLLWLLLL"
    step = 2**histories.STRETCH_BITS // 3
    records = [
        match(i, accounts=[1], match_seq_num=(i - 4) * step, radiant_win=outcome == "W")
        for i, outcome in enumerate(outcomes)
    ]
    streaks_df = timelines.compute_streaks(table("match_records", records * 2))
    assert collect_tuples(streaks_df) == [(1, len(outcomes), 9, 4, -4)]


@pytest.mark.usefixtures("either_kind_of_account")
def test_session_ends_when_inactivity_exceeds_30_minutes(table):
    intervals = [
        (1, 0, 100),
        (2, 1900, 100),
        (3, 3801, 900_000),
        (4, 5000, 0),
        (3, 905_601, 9),
    ]
    records = [
        match(
            match_id,
            accounts=[1],
            start_time=time_after_start(start),
            duration=duration,
        )
        for match_id, start, duration in intervals
    ]
    assert_same_rows(
        timelines.sessionize(table("match_records", records)),
        [
            (1, time_after_start(0), time_after_start(2000), 2),
            (1, time_after_start(3801), time_after_start(905_610), 2),
        ],
    )


@pytest.mark.usefixtures("either_kind_of_account")
def test_flags_suspicious_accounts_without_false_positives(table):
    day, hour = 86400, 3600
    schedules = {
        "shared": [(d * day + s, d % 2 == 0) for d in range(15) for s in (0, 600)],
        "automated": [(h * hour, h % 2 == 0) for h in range(72)],
        "boosted": [(d * day, d % 20 > 0) for d in range(60)],
        "keen": [(d * day + n * 1800, n % 2 == 0) for d in range(30) for n in range(8)],
        "lucky": [(d * day, True) for d in range(8)],
    }
    records = [
        match(
            account * 1000 + i,
            accounts=[account],
            start_time=time_after_start(start),
            radiant_win=won,
        )
        for account, schedule in enumerate(schedules.values())
        for i, (start, won) in enumerate(schedule)
    ]
    flagged_df = suspicion.suspicious_accounts(table("match_records", records * 2))
    assert_same_rows(
        flagged_df,
        [
            (0, 30, 0.5, 1.0, 16 / 30, True, False, False),
            (1, 72, 0.0, 24.0, 0.5, False, True, False),
            (2, 60, 0.0, 1.0, 0.95, False, False, True),
        ],
    )


def test_suspicious_accounts_are_unique_and_have_a_reason(spark, dataset):
    rows = collect_tuples(players.suspicious_accounts(spark, dataset))
    assert len({row[0] for row in rows}) == len(rows)
    assert all(any(row[-3:]) and None not in row[-3:] for row in rows)


@pytest.fixture(params=[0, 100], ids=["all ordinary", "one busy"])
def crowd(spark, table, monkeypatch, request):
    """Return 80 accounts per core and their matches (20 wins each), targeting 10 accounts per task."""
    monkeypatch.setattr(histories, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(histories, "MAX_ORDINARY_ROWS", 50)
    accounts = range(80 * spark.sparkContext.defaultParallelism)
    records = [
        match(
            offset * 20 + day,
            accounts=accounts[offset : offset + 5],
            start_time=time_after_start(day * 86400),
        )
        for offset in accounts[::5]
        for day in range(20)
    ]
    duplicates = [match(0, accounts=[0], start_time=START_TIME)] * request.param
    return accounts, table("match_records", records + duplicates)


def max_accounts_per_task(df) -> int:
    partition_accounts = set(
        collect_tuples(df.select(F.spark_partition_id(), "account_id"))
    )
    return max(Counter(partition_id for partition_id, _ in partition_accounts).values())


def test_sessionize_limits_accounts_per_task(crowd):
    accounts, matches_df = crowd
    sessions_df = timelines.sessionize(matches_df)
    intervals = [
        (time_after_start(day * 86400), time_after_start(day * 86400 + 1800))
        for day in range(20)
    ]
    assert_same_rows(
        sessions_df,
        [(account, *interval, 1) for account in accounts for interval in intervals],
    )
    assert max_accounts_per_task(sessions_df) <= 30


def test_suspicious_account_detection_limits_accounts_per_task(crowd):
    accounts, matches_df = crowd
    flagged_df = suspicion.suspicious_accounts(matches_df)
    boosted_metrics = (20, 0.0, 1.0, 1.0, False, False, True)
    assert_same_rows(flagged_df, [(account, *boosted_metrics) for account in accounts])
    assert max_accounts_per_task(flagged_df) <= 30


def test_compute_streaks_limits_accounts_per_task(crowd):
    accounts, matches_df = crowd
    streaks_df = timelines.compute_streaks(matches_df)
    assert_same_rows(streaks_df, [(account, 20, 20, 0, 20) for account in accounts])
    assert max_accounts_per_task(streaks_df) <= 30


def record_task_row_counts(
    monkeypatch, module, func_name: str
) -> tuple[list[int], list[int]]:
    """Patch ``func_name`` to record the row count of each non-empty input and output partition."""
    original_func = getattr(module, func_name)
    row_counts = ([], [])

    def wrapper(input_df, *args):
        output_df = original_func(input_df, *args)
        for df, partition_sizes in zip((input_df, output_df), row_counts):
            rows = collect_tuples(df.select(F.spark_partition_id(), "*"))
            partition_sizes.extend(
                Counter(partition_id for partition_id, *_ in rows).values()
            )
        return output_df

    monkeypatch.setattr(module, func_name, wrapper)
    return row_counts


def test_suspicious_account_detection_limits_rows_per_task_with_skewed_accounts(
    spark, crowd, monkeypatch
):
    accounts, matches_df = crowd
    monkeypatch.setattr(histories, "MAX_ORDINARY_ROWS", 10)
    input_counts, output_counts = record_task_row_counts(
        monkeypatch, suspicion, "_habits"
    )
    original_conf = spark.conf.getAll
    flagged_df = suspicion.suspicious_accounts(matches_df)
    boosted_metrics = (20, 0.0, 1.0, 1.0, False, False, True)
    assert_same_rows(flagged_df, [(account, *boosted_metrics) for account in accounts])
    assert max(input_counts) <= histories.ROWS_PER_TASK and max(output_counts) <= 30
    assert spark.conf.getAll == original_conf


def test_compute_streaks_limits_rows_per_task_with_skewed_accounts(crowd, monkeypatch):
    accounts, matches_df = crowd
    monkeypatch.setattr(histories, "MAX_ORDINARY_ROWS", 10)
    input_counts, output_counts = record_task_row_counts(
        monkeypatch, timelines, "_streaks"
    )
    streaks_df = timelines.compute_streaks(matches_df)
    assert_same_rows(streaks_df, [(account, 20, 20, 0, 20) for account in accounts])
    assert max(input_counts) <= histories.ROWS_PER_TASK and max(output_counts) <= 30
