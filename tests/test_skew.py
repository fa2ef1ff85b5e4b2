"""Test that skewed keys are split across tasks without changing the results."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fivestack.models import ratings
from fivestack.operators import audits, graph, heroes, histories, teammates, timelines
from fivestack.operators.matches import account_games
from fivestack.plans import audits_sql
from fivestack.session import scoped_settings
from fivestack.sources import scratch
from fivestack.sources.archive import read_range_blocks, write_range_blocks
from fivestack.sources.scratch import materialize
from fivestack.sources.tables import MATCH_LINES, write_table
from fivestack.streaming import monitors
from tests import brute_force, samples
from tests.compare import assert_same_rows, get_physical_plan, run_sql, collect_tuples


@pytest.fixture
def as_if_large(spark):
    """Lower Spark's size thresholds so that a few thousand rows count as a large input."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with scoped_settings(spark, settings):
        yield


def record_plans(monkeypatch) -> list[str]:
    """Capture the final physical plan of every intermediate table written after this call."""
    plans = []

    def record_plan_and_write(df, *args):
        df.collect()
        plans.append(get_physical_plan(df))
        return write_table(df, *args)

    monkeypatch.setattr(scratch, "write_table", record_plan_and_write)
    return plans


@pytest.mark.usefixtures("as_if_large")
def test_part_file_count_scales_with_block_size(spark, tmp_path):
    start = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 20 + 1)
    lines = spark.range(30_000, numPartitions=6).select(
        start.alias("start_seq"),
        (start + 1).alias("limit_seq"),
        F.when(start == 0, F.md5(F.col("id").cast("string")))
        .otherwise("{}")
        .alias("line_text"),
    )
    write_range_blocks(lines, str(tmp_path))
    part_counts = {
        block.name: len(list(block.glob("*.gz"))) for block in tmp_path.glob("block=*")
    }
    assert part_counts["block=matches_0-1"] > 1 and min(part_counts.values()) == 1
    assert_same_rows(read_range_blocks(spark, str(tmp_path)), lines)


def test_tiling_does_not_change_block_overlaps(spark, hostile):
    overlaps = audits.block_overlaps(
        MATCH_LINES.load(spark, hostile), blocks_per_tile=2
    )
    assert_same_rows(overlaps, run_sql(hostile, audits_sql.BLOCK_OVERLAPS))


def test_alerts_for_hot_key_are_numbered_consecutively(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(monitors, "_ALERTS_PER_PIECE", 7)
    job = monitors.DuplicateAlerts(spark, str(tmp_path / "job"))
    for name in ("a.parquet", "b.parquet"):
        lines = [samples.line('{"match_id":1}')] * 50
        samples.write_table(tmp_path / "in" / name, "match_lines", lines)
        alerts = job.catch_up(MATCH_LINES.stream(spark, str(tmp_path / "in")))
    assert_same_rows(alerts, [(1, occurrence) for occurrence in range(2, 101)])


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_for_hot_account_are_split_across_tasks(spark):
    df = spark.range(90_000).select(
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.col("id") % 999 + 1)
        .alias("account_id"),
        (F.col("id") * 1000).alias("match_seq_num"),
    )

    def count_preceding_rows(history, skewed):
        counts = histories.add_preceding_totals(
            history, ["account_id"], {"earlier": F.lit(1)}, skewed
        )
        return counts.withColumn("task", F.spark_partition_id())

    rows = collect_tuples(histories.apply_per_account(df, count_preceding_rows))
    hot_key_rows = [row for row in rows if row[0] == 0]
    assert (
        len(rows) == 90_000
        and len({partition_id for *_, partition_id in hot_key_rows}) > 4
    )
    assert all(
        preceding == seq_num // 3000 for _, seq_num, preceding, _ in hot_key_rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_graph_operators_use_skew_join_for_hub_node(spark, monkeypatch):
    spokes = spark.range(1, 20_000, numPartitions=4).select(F.lit(0).cast("long"), "id")
    symmetric_edges = spokes.union(spokes.select(spokes.columns[::-1])).toDF(
        "node", "neighbour"
    )
    edges = materialize(symmetric_edges, "edges")
    plans = record_plans(monkeypatch)
    components = graph.connected_components(edges)
    assert collect_tuples(components.drop("node").distinct()) == [(0, 20_000)]
    assert any("skew=true" in plan for plan in plans)

    plans.clear()
    nearest_sources = graph.find_nearest_sources(edges, spark.range(5, 6).toDF("node"))
    assert_same_rows(
        nearest_sources.groupBy("hops").count(), [(0, 1), (1, 1), (2, 19_998)]
    )
    assert any("skew=true" in plan for plan in plans)


def test_community_detection_does_not_broadcast(table, monkeypatch):
    groups = [(1, 2, 3), (4, 5)]
    records = [samples.match(i, accounts=group) for i, group in enumerate(groups * 3)]
    plans = record_plans(monkeypatch)
    communities = teammates.detect_communities(table("match_records", records))
    assert_same_rows(
        communities, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2)]
    )
    assert any("/labels" in plan for plan in plans)
    assert not any(
        "Broadcast" in plan for plan in [*plans, get_physical_plan(communities)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_weekly_ratings_use_skew_join_for_hot_account(table, monkeypatch):
    weeks = [datetime(2024, 1, 1), datetime(2024, 1, 8)]
    records = [
        samples.match(i, accounts=[0, i + 1], start_time=weeks[i % 2])
        for i in range(9000)
    ]
    plans = record_plans(monkeypatch)
    actual = ratings.weekly_ratings(table("match_records", records).repartition(6))
    assert_same_rows(actual, brute_force.compute_weekly_ratings(records))
    assert "skew=true" in plans[-1]


@pytest.mark.usefixtures("as_if_large")
def test_win_rate_uses_skew_join_for_conflicting_rows_of_same_version(table):
    hot_key_records = [
        samples.match(0, radiant=(1, 2, 3, 4, 100 + i)) for i in range(3000)
    ]
    stale_records = [samples.match(0, radiant=(1, 2, 3, 4, 99), match_seq_num=-1)]
    records = (
        hot_key_records + stale_records + [samples.match(i) for i in range(1, 6001)]
    )
    rates = heroes.clean_game_win_rate(table("match_records", records).repartition(6))
    games = {row["hero_id"]: row["games"] for row in rates.collect()}
    assert (games[1], games[5], games[100], games.get(99), len(games)) == (
        6001,
        6000,
        1,
        None,
        3010,
    )
    assert "skew=true" in get_physical_plan(rates)


@pytest.mark.usefixtures("as_if_large")
def test_skill_tagging_splits_tied_seq_nums_of_hot_account_across_tasks(
    table, monkeypatch
):
    monkeypatch.setattr(histories, "MAX_ORDINARY_ROWS", 1000)
    tied_records = [
        samples.match(i, accounts=[7], match_seq_num=6000) for i in range(6000, 9000)
    ]
    records = tied_records + [samples.match(i, accounts=[7]) for i in range(6000)]
    matches = table("match_records", records)
    skills = timelines.assign_skill_tags(matches).select("match_id", "skill")
    assert_same_rows(
        skills, [(i, (min(i, 6000) + 5) / (min(i, 6000) + 10)) for i in range(9000)]
    )
    forms = histories.apply_per_account(account_games(matches), timelines.forms_before)
    rows = collect_tuples(forms.select("match_seq_num", F.spark_partition_id()))
    assert len({partition_id for seq_num, partition_id in rows if seq_num == 6000}) > 4


def test_sparse_weeks_do_not_each_rewrite_all_ratings(table, monkeypatch):
    def make_match(week, game):
        start = datetime(2024, 1, 1) + timedelta(weeks=week)
        accounts = [(10 * game + week + slot) % 1200 for slot in range(10)]
        return samples.match(1000 * week + game, accounts=accounts, start_time=start)

    records = [make_match(week, game) for week in (0, 7) for game in range(120)]
    records += [make_match(week, 0) for week in range(1, 7)]
    row_counts = []

    def write_and_count_rows(df, *args):
        written = write_table(df, *args)
        row_counts.append(written.count())
        return written

    monkeypatch.setattr(scratch, "write_table", write_and_count_rows)
    actual = ratings.weekly_ratings(table("match_records", records))
    assert_same_rows(actual, brute_force.compute_weekly_ratings(records))
    assert row_counts.count(1200) == 3
