"""Tests that validate the models against their defining equations or on held-out matches."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product, repeat

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fivestack.models import (
    audiences,
    draft,
    embeddings,
    features,
    hero_matrix,
    strength,
    styles,
)
from fivestack.plans import models
from fivestack.plans.models import CUTOFF
from tests import brute_force
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import match, read_rows


def collect_ranked_lists(df) -> dict:
    """Collect ``(key, rank, value)`` rows into a list per key, asserting that ranks are 1..n."""
    values_by_key = defaultdict(list)
    for key, rank, value in sorted(collect_tuples(df)):
        values_by_key[key].append(value)
        assert rank == len(values_by_key[key])
    return values_by_key


def test_strengths_solve_the_bradley_terry_equations(spark, dataset):
    wins, heroes = Counter(), set()
    for record in read_rows(dataset, "match_records"):
        teams = sorted(brute_force.get_full_teams(record), key=lambda team: not team[1])
        if len(teams) == 2:
            wins.update(product(teams[0][0], teams[1][0]))
            heroes.update(teams[0][0], teams[1][0])
    strengths = dict(collect_tuples(models.hero_strength_ratings(spark, dataset)))
    assert strengths.keys() == heroes
    assert sum(map(math.log, strengths.values())) == pytest.approx(0, abs=1e-9)
    for i in heroes:
        opponents = heroes - {i}
        expected = sum(
            (wins[i, j] + wins[j, i] + 1) * strengths[i] / (strengths[i] + strengths[j])
            for j in opponents
        )
        assert sum(wins[i, j] + 0.5 for j in opponents) == pytest.approx(
            expected, rel=1e-10
        )


def test_strengths_stay_finite_when_one_team_always_wins(table):
    matches_df = table("match_records", [match(i) for i in range(2000)])
    strengths = dict(collect_tuples(strength.hero_strengths(matches_df)))
    assert strengths[1] / strengths[20] == pytest.approx(2000.5 / 0.5)


def test_strengths_are_correct_with_distributed_aggregation(table):
    matches_df = table("match_records", [match(i, radiant_win=i > 0) for i in range(3)])
    strengths = dict(
        collect_tuples(strength.hero_strengths(matches_df, max_local_cells=0))
    )
    assert strengths[1] / strengths[20] == pytest.approx(2.5 / 1.5)


def test_weekly_ratings_match_reference_implementation(spark, dataset):
    expected = brute_force.compute_weekly_ratings(read_rows(dataset, "match_records"))
    assert_same_rows(models.player_weekly_ratings(spark, dataset), expected)


def test_draft_model_scores_all_holdout_drafts_and_beats_base_rate(
    spark, dataset, regular
):
    drafts = [
        r
        for r in read_rows(dataset, "match_records")
        if len(brute_force.get_full_teams(r)) == 2
    ]
    train, holdout = brute_force.split(drafts, CUTOFF)
    rows = collect_tuples(models.draft_win_model(spark, dataset))
    expected = [(r["match_id"], r["match_seq_num"], r["radiant_win"]) for r in holdout]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 < row[3] < 1 for row in rows)
    if dataset == regular:
        _, _, labels, probabilities = zip(*rows)
        base_rate = sum(record["radiant_win"] for record in train) / len(train)
        assert brute_force.area_under_roc(labels, probabilities) > 0.62
        baseline_loss = brute_force.log_loss(labels, repeat(base_rate))
        assert brute_force.log_loss(labels, probabilities) < baseline_loss


def test_draft_model_avoids_label_leakage_and_handles_unseen_heroes(table):
    train = [match(i, radiant_win=i % 4 > 0) for i in range(40)]
    holdout = [
        match(100, start_time=CUTOFF),
        match(101, radiant=(5, 4, 3, 2, 1), start_time=CUTOFF),
        match(102, radiant=(90, 91, 92, 93, 94), start_time=CUTOFF),
    ]

    def predict_probabilities(records):
        predictions_df = draft.forecast_matches(table("match_records", records), CUTOFF)
        return dict(
            collect_tuples(predictions_df.select("match_id", "win_probability"))
        )

    predictions = predict_probabilities(train + holdout)
    assert predictions[100] == predictions[101] > predictions[102] > 0.5
    flipped_label_predictions = predict_probabilities(
        train + [record | {"radiant_win": False} for record in holdout]
    )
    assert flipped_label_predictions == pytest.approx(predictions, abs=1e-12)
    assert set(predict_probabilities(holdout).values()) == {0.5}


def test_draft_model_runs_in_session_with_observed_metrics(spark, hostile):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert collect_tuples(models.draft_win_model(spark, hostile))


def test_fifth_hero_predictions_are_valid_and_beat_popularity_baseline(
    spark, dataset, regular
):
    train, holdout = brute_force.split(read_rows(dataset, "match_records"), CUTOFF)
    pick_counts = Counter(fifth_hero for _, fifth_hero in brute_force.picks(train))
    popular_heroes = [hero for hero, _ in pick_counts.most_common()]
    predictions = collect_ranked_lists(models.fifth_hero_predictor(spark, dataset))
    assert predictions.keys() == {key for key, _ in brute_force.picks(holdout)}
    hits = baseline_hits = 0
    for key, fifth_hero in brute_force.picks(holdout):
        candidates = [
            hero for hero in popular_heroes if str(hero) not in key.split(".")
        ]
        assert (
            len(set(predictions[key]) & set(candidates))
            == len(predictions[key])
            == min(5, len(candidates))
        )
        hits += fifth_hero in predictions[key]
        baseline_hits += fifth_hero in candidates[:5]
    if dataset == regular:
        assert hits > 1.3 * baseline_hits


def test_recommendations_exclude_played_heroes_and_beat_popularity_baseline(
    spark, dataset, regular
):
    records = read_rows(dataset, "match_records")
    train_pools, holdout_pools = map(
        brute_force.hero_pools, brute_force.split(records, CUTOFF)
    )
    player_counts = Counter(hero for pool in train_pools.values() for hero in pool)
    popular_heroes = sorted(
        player_counts, key=lambda hero: (-player_counts[hero], hero)
    )
    recommendations = collect_ranked_lists(
        models.player_hero_recommendations(spark, dataset)
    )
    active_accounts = {
        account for account, pool in train_pools.items() if pool.total() >= 5
    }
    assert recommendations.keys() <= active_accounts
    hits = baseline_hits = 0
    for account in active_accounts:
        candidates, recommended = [
            hero for hero in popular_heroes if hero not in train_pools[account]
        ], recommendations[account]
        assert (
            len(set(recommended) & set(candidates))
            == len(recommended)
            == min(5, len(candidates))
        )
        hits += sum(hero in holdout_pools[account] for hero in recommended)
        baseline_hits += sum(hero in holdout_pools[account] for hero in candidates[:5])
    if dataset == regular:
        assert hits > 1.15 * baseline_hits


def test_style_clusters_converge_and_reduce_k_means_cost(spark, dataset):
    pools = brute_force.hero_pools(read_rows(dataset, "match_records"))
    rows = collect_tuples(models.player_style_clusters(spark, dataset))
    expected_counts = [
        (account, pool.total()) for account, pool in pools.items() if pool.total() >= 10
    ]
    assert_same_rows([row[:2] for row in rows], expected_counts)
    if rows:
        heroes = sorted({hero for pool in pools.values() for hero in pool})
        vectors = np.array(
            [[pools[row[0]][hero] / row[1] for hero in heroes] for row in rows]
        )
        clusters, distances = (
            np.array([row[index] for row in rows]) for index in (2, 3)
        )
        assert set(clusters) == set(range(6))
        centroids = np.array(
            [vectors[clusters == cluster].mean(axis=0) for cluster in range(6)]
        )
        centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
        assert distances == pytest.approx(
            centroid_distances[np.arange(len(rows)), clusters], abs=1e-9
        )
        assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.98
        assert (distances**2).sum() <= 0.85 * (
            (vectors - vectors.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize("kinds", [1, 3, 6])
def test_style_clusters_use_one_cluster_per_distinct_hero_pool(table, kinds):
    heroes = [1] * 200 + list(range(1, kinds + 1))
    records = [
        match(1, [hero], [], [account]) for account, hero in enumerate(heroes)
    ] * 10
    rows = collect_tuples(styles.style_clusters(table("match_records", records)))
    assert len({cluster for _, _, cluster, _ in rows}) == kinds
    assert [distance for *_, distance in rows] == pytest.approx(
        [0] * len(heroes), abs=1e-9
    )


def test_abandonment_model_counts_training_games_and_beats_base_rate(
    spark, dataset, regular
):
    train, holdout = (
        [
            (player["account_id"], player["leaver_status"] == 2)
            for record in records
            for player in brute_force.identified(record)
            if player["leaver_status"] is not None
        ]
        for records in brute_force.split(read_rows(dataset, "match_records"), CUTOFF)
    )
    game_counts = Counter(a for a, _ in train)
    abandon_counts = Counter(a for a, abandoned in train if abandoned)
    rows = collect_tuples(models.abandonment_risk_model(spark, dataset))
    assert_same_rows(
        [row[:3] for row in rows],
        [(a, n, abandon_counts[a]) for a, n in game_counts.items()],
    )
    risk_by_account = {row[0]: row[3] for row in rows}
    assert all(0 < risk < 1 for risk in risk_by_account.values())
    if dataset == regular:
        labels, risks = zip(
            *[
                (abandoned, risk_by_account[a])
                for a, abandoned in holdout
                if a in risk_by_account
            ]
        )
        assert brute_force.area_under_roc(labels, risks) > 0.73
        baseline_loss = brute_force.log_loss(
            labels, repeat(abandon_counts.total() / game_counts.total())
        )
        assert brute_force.log_loss(labels, risks) < baseline_loss


def test_every_picked_hero_has_an_embedding(spark, dataset):
    pick_counts = Counter(
        hero for _, hero in brute_force.picks(read_rows(dataset, "match_records"))
    )
    rows = collect_tuples(models.hero_embeddings(spark, dataset))
    assert_same_rows([row[:2] for row in rows], list(pick_counts.items()))
    vectors = {row[0]: np.array(row[2]) for row in rows}
    for hero, _, vector, substitutes, similarities in rows:
        cosine_similarities = {
            other: vectors[other] @ vector for other in vectors.keys() - {hero}
        }
        assert np.linalg.norm(vector) == pytest.approx(1)
        assert similarities == pytest.approx(
            [cosine_similarities[other] for other in substitutes]
        )
        assert similarities == pytest.approx(
            sorted(cosine_similarities.values(), reverse=True)[:3]
        )


def test_substitutes_have_the_same_role(table):
    # Each team has one hero from each of five roles: heroes 10-13, heroes 20-23, and so on.
    rng = np.random.default_rng(0)
    drafts = (rng.integers(4, size=(1500, 2, 5)) + [10, 20, 30, 40, 50]).tolist()
    matches_df = table(
        "match_records", [match(i, *teams) for i, teams in enumerate(drafts)]
    )
    rows = collect_tuples(
        embeddings.hero_embeddings(matches_df).select("hero_id", "substitutes")
    )
    assert len(rows) == 20
    assert all(
        substitute // 10 == hero // 10
        for hero, substitutes in rows
        for substitute in substitutes
    )


def test_fifth_hero_predictor_returns_no_rows_without_training_data(spark, hostile):
    assert models.fifth_hero_predictor(
        spark, hostile, CUTOFF - timedelta(days=30000)
    ).isEmpty()


@pytest.fixture
def weighted_rows(spark):
    rows = [("a", [1, 2], [1.0, 2.0]), ("b", [2, 3, 9], [1.0, 1.0, 4.0]), ("c", [], [])]
    rows.append(("d", [1, 2, 3, 4], [1.0] * 4))
    return spark.createDataFrame(
        rows, "name STRING, heroes ARRAY<INT>, weights ARRAY<DOUBLE>"
    )


@pytest.mark.parametrize("max_dense", [1, 100])
def test_pair_products_are_independent_of_dense_threshold(weighted_rows, max_dense):
    expected = Counter()
    for _, heroes, weights in collect_tuples(weighted_rows):
        for (hero, hero_weight), (partner, partner_weight) in product(
            zip(heroes, weights), repeat=2
        ):
            expected[hero, partner] += hero_weight * partner_weight
    products_df = hero_matrix.pair_products(weighted_rows, max_dense)
    assert_same_rows(products_df, [(*pair, value) for pair, value in expected.items()])


@pytest.mark.parametrize("max_dense", [1, 100])
def test_best_partners_are_independent_of_dense_threshold(
    spark, weighted_rows, max_dense
):
    entries = [(0, hero, 0.0) for hero in (1, 2, 3, 4)] + [
        (1, 3, 3.0),
        (2, 4, 2.0),
        (3, 4, -2.0),
    ]
    affinities_df = spark.createDataFrame(
        entries, "hero_id INT, partner_id INT, fit DOUBLE"
    )
    result_df = hero_matrix.best_partners(
        weighted_rows, "name", affinities_df, lambda sums: sums["fit"], 2, max_dense
    )
    assert_same_rows(
        result_df.select("name", "picks.partner_id", "picks.fit"),
        [
            ("a", [4, 3], [4.0, 3.0]),
            ("b", [1, 4], [0.0, 0.0]),
            ("c", [1, 2], [0.0, 0.0]),
            ("d", [], []),
        ],
    )


@pytest.fixture(scope="module")
def many_heroes() -> list[dict]:
    """Build matches with heroes 1-5000 in fixed teams, plus one where hero 9000 replaces 4995."""
    drafts = np.arange(1, 5001).reshape(-1, 2, 5).tolist()
    drafts = drafts * 3 + [[[4991, 4992, 4993, 4994, 9000], drafts[0][0]]]
    return [match(i, *teams, radiant_win=i % 7 > 1) for i, teams in enumerate(drafts)]


def test_strengths_cover_all_heroes_in_large_catalog(table, many_heroes):
    strengths_df = strength.hero_strengths(table("match_records", many_heroes))
    hero_ids, strengths = np.array(sorted(collect_tuples(strengths_df))).T
    wins = 0.5 * (1 - np.eye(5001, dtype=np.float32))
    for record in many_heroes:
        teams = sorted(brute_force.get_full_teams(record), key=lambda team: not team[1])
        wins[np.ix_(*(np.searchsorted(hero_ids, list(team[0])) for team in teams))] += 1
    expected = (
        (wins + wins.T) * strengths[:, None] / (strengths[:, None] + strengths)
    ).sum(axis=1)
    assert np.allclose(wins.sum(axis=1, dtype=float), expected, rtol=1e-10, atol=0)


def test_embeddings_find_substitute_for_rarest_hero_in_large_catalog(
    table, many_heroes
):
    rows = collect_tuples(
        embeddings.hero_embeddings(table("match_records", many_heroes))
    )
    assert len(rows) == 5001 and np.allclose(
        [np.linalg.norm(row[2]) for row in rows], 1
    )
    assert max(rows)[3][0] == 4995


def test_recommendations_include_rarest_hero_in_large_catalog(table):
    pools = [[hero, hero + 1] * 3 for hero in range(1, 5001, 2)] + [
        [9000, 9001],
        [9000] * 5,
    ]
    records = [
        match(1, [hero], [], [account])
        for account, pool in enumerate(pools)
        for hero in pool
    ]
    recommendations = collect_ranked_lists(
        audiences.recommend_heroes(table("match_records", records), CUTOFF)
    )
    assert len(recommendations) == 2501 and recommendations[2501] == [9001, 1, 2, 3, 4]


@pytest.mark.parametrize("max_local_cells", [0, 100])
def test_local_and_distributed_sparse_matrix_products_match(spark, max_local_cells):
    entries_df = spark.createDataFrame(
        [(7, 3, 2.0), (3, 9, 1.0), (7, 9, -1.0)], "a INT, b INT, x DOUBLE"
    )
    result = hero_matrix.SparseMatrix(entries_df, max_local_cells).times(
        np.arange(6.0).reshape(3, 2)
    )
    assert result.tolist() == [[4, 5], [-4, -3], [0, 0]]


@pytest.mark.parametrize("max_dense", [1, 100])
def test_hero_vectors_are_independent_of_dense_threshold(weighted_rows, max_dense):
    vectors = dict(features.hero_vectors(weighted_rows, max_dense).collect())
    assert vectors["b"].toArray().tolist() == [0, 1, 1, 0, 4, 0]
    assert not vectors["c"].toArray().any()
