"""Tests for the teammate graph algorithms against a pure-Python breadth-first search."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from fivestack.operators import graph, teammates
from fivestack.plans import players
from fivestack.sources.scratch import Steps, materialize
from tests import brute_force
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import match, read_rows


@pytest.fixture(params=[1, 5], ids=["one task", "five tasks"])
def long_chains(spark, request):
    """Build a 300-node path with a triangle and a side branch, plus a disconnected pair."""
    links = [(i, i + 1) for i in range(-150, 149)] + [
        (0, 2),
        (40, 500),
        (500, 501),
        (900, 901),
    ]
    edges = links + [link[::-1] for link in links]
    adjacency = defaultdict(set)
    for node, neighbour in edges:
        adjacency[node].add(neighbour)
    edges_df = spark.createDataFrame(edges, "node BIGINT, neighbour BIGINT")
    return materialize(edges_df.repartition(request.param), "edges"), adjacency


def test_connected_components_match_bfs(spark, dataset):
    adjacency = brute_force.build_teammate_graph(read_rows(dataset, "match_records"))
    expected = brute_force.find_connected_components(adjacency)
    assert_same_rows(players.teammate_components(spark, dataset), expected)


def test_hop_counts_match_bfs(spark, dataset):
    records = read_rows(dataset, "match_records")
    tournament_matches = [record for record in records if record["lobby_type"] == 2]
    sources = {
        p["account_id"]
        for record in tournament_matches
        for p in brute_force.identified(record)
    }
    expected = brute_force.nearest_sources(
        brute_force.build_teammate_graph(records), sources
    )
    assert_same_rows(players.hops_from_tournament_players(spark, dataset), expected)


def test_connected_components_handle_long_paths(long_chains):
    edges_df, adjacency = long_chains
    assert_same_rows(
        graph.connected_components(edges_df),
        brute_force.find_connected_components(adjacency),
    )


def test_nearest_sources_handle_long_paths_and_break_ties_by_id(spark, long_chains):
    edges_df, adjacency = long_chains
    sources = [-130, -90, -50, -10, 30, 70, 110, 7000]
    sources_df = spark.createDataFrame([(source,) for source in sources], "node BIGINT")
    expected = brute_force.nearest_sources(adjacency, sources)
    assert_same_rows(graph.find_nearest_sources(edges_df, sources_df), expected)


def test_communities_recover_cliques_connected_by_hub_and_bridge(table):
    cliques = [list(range(start, start + 4)) for start in range(10, 200, 10)]
    teams = [pair for clique in cliques for pair in combinations(clique, 2)] * 8
    teams += [(1, clique[0]) for clique in cliques] * 3 + [(13, 23)] * 4
    records = [match(i, accounts=team) for i, team in enumerate(teams)]
    expected = [(account, clique[0], 4) for clique in cliques for account in clique]
    assert_same_rows(
        teammates.detect_communities(table("match_records", records)),
        [(1, 1, 1), *expected],
    )


def test_communities_split_the_largest_component(spark, regular):
    adjacency = brute_force.build_teammate_graph(read_rows(regular, "match_records"))
    components = {
        account: component
        for account, component, _ in brute_force.find_connected_components(adjacency)
    }
    rows = collect_tuples(players.player_communities(spark, regular))
    assert sorted(row[0] for row in rows) == sorted(
        a for a in adjacency if adjacency[a]
    )
    sizes = Counter(community for _, community, _ in rows)
    assert all(sizes[community] == size for _, community, size in rows)
    assert all(
        components[account] == components[community] for account, community, _ in rows
    )
    assert max(sizes.values()) < max(Counter(components.values()).values()) / 5


@pytest.mark.parametrize(
    "links",
    [
        [(i, i + 1, i + 1) for i in range(24)],
        [
            (i, j, 1)
            for i in range(0, 12, 2)
            for j in range(1, 12, 2)
            if (i * j + i) % 5
        ],
    ],
    ids=["a chain that needs over twenty steps", "two sides that could swap labels"],
)
def test_label_propagation_runs_until_convergence(spark, links):
    edges = links + [(neighbour, node, weight) for node, neighbour, weight in links]
    edges_df = spark.createDataFrame(
        edges, "node BIGINT, neighbour BIGINT, weight BIGINT"
    )
    result_df = graph.label_propagation(materialize(edges_df.coalesce(1), "edges"))
    labels = dict(collect_tuples(result_df.drop("group_size")))
    label_weights = defaultdict(Counter)
    for node, neighbour, weight in edges:
        label_weights[node][labels[neighbour]] += weight
    assert all(
        weights[labels[node]] == max(weights.values())
        for node, weights in label_weights.items()
    )


def test_nearest_sources_prune_edges_on_each_iteration(spark, monkeypatch):
    links = [(node, node // 2) for node in range(2, 64)]
    edges = links + [link[::-1] for link in links]
    edges_df = spark.createDataFrame(edges, "node BIGINT, neighbour BIGINT")
    edge_counts = []

    class CountingSteps(Steps):
        def advance(self, df):
            state_df = super().advance(df)
            edge_counts.extend(
                [state_df.count()] if "neighbour" in state_df.columns else []
            )
            return state_df

    monkeypatch.setattr(graph, "Steps", CountingSteps)
    result_df = graph.find_nearest_sources(edges_df, spark.range(1, 2).toDF("node"))
    assert_same_rows(
        result_df, [(node, node.bit_length() - 1, 1) for node in range(1, 64)]
    )
    assert len(edge_counts) > 1 and edge_counts == sorted(
        set(edge_counts), reverse=True
    )
