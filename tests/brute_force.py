"""Python reference implementations over typed match records, for results SQL cannot express."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pandas as pd

from fivestack.schema import ANONYMOUS_ACCOUNT
from tests.samples import EPOCH


def get_non_null_players(record):
    return [player for player in record["players"] or [] if player]


def identified(record):
    return [
        p
        for p in get_non_null_players(record)
        if p["account_id"] not in (None, ANONYMOUS_ACCOUNT)
    ]


def counted(record):
    for player in record["players"] or []:
        if player is None or player["account_id"] is None:
            return
        if player["account_id"] != ANONYMOUS_ACCOUNT:
            yield player["account_id"]


def filter_by_side(players, is_radiant):
    players_with_slot = [
        player for player in players if player["player_slot"] is not None
    ]
    return [
        player
        for player in players_with_slot
        if (player["player_slot"] & 128 == 0) == is_radiant
    ]


def get_full_teams(record):
    """Return ``(heroes, won)`` for each side with five players and five distinct valid heroes."""
    if record["lobby_type"] not in (0, 2) or record["radiant_win"] is None:
        return []
    teams = []
    for first_slot in (0, 128):
        slots = range(first_slot, first_slot + 5)
        heroes = [
            p["hero_id"]
            for p in get_non_null_players(record)
            if p["player_slot"] in slots
        ]
        if (
            len(heroes) == 5
            and len({hero for hero in heroes if hero and hero > 0}) == 5
        ):
            teams.append(
                (tuple(sorted(heroes)), record["radiant_win"] == (first_slot == 0))
            )
    return teams


def picks(records):
    """Yield ``(team_key, fifth_hero)`` for every hero of every full team."""
    for record in records:
        for heroes, _ in get_full_teams(record):
            for fifth_hero in heroes:
                yield ".".join(
                    str(hero) for hero in heroes if hero != fifth_hero
                ), fifth_hero


def split(records, cutoff):
    timestamped = [record for record in records if record["start_time"]]
    before_cutoff = [record for record in timestamped if record["start_time"] < cutoff]
    return before_cutoff, [
        record for record in timestamped if record["start_time"] >= cutoff
    ]


def hero_pools(records):
    pools = defaultdict(Counter)
    for record in records:
        for player in identified(record):
            if (player["hero_id"] or 0) > 0:
                pools[player["account_id"]][player["hero_id"]] += 1
    return pools


def build_teammate_graph(records):
    """Map each account to the accounts it teamed with in at least three distinct matches."""
    match_ids_by_pair = defaultdict(set)
    graph = {p["account_id"]: set() for record in records for p in identified(record)}
    for record in records:
        for is_radiant in (True, False):
            accounts = {
                player["account_id"]
                for player in filter_by_side(identified(record), is_radiant)
            }
            for pair in combinations(sorted(accounts), 2):
                match_ids_by_pair[pair].add(record["match_id"])
    for (account_a, account_b), match_ids in match_ids_by_pair.items():
        if len(match_ids) >= 3:
            graph[account_a].add(account_b)
            graph[account_b].add(account_a)
    return graph


def compute_shortest_distances(graph, source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in graph.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def find_connected_components(graph):
    rows, visited = [], set()
    for node in sorted(graph):
        if node not in visited:
            component = compute_shortest_distances(graph, node)
            visited |= component.keys()
            rows += [(member, node, len(component)) for member in component]
    return rows


def nearest_sources(graph, sources):
    nearest_by_node = {}
    for source in sources:
        for node, hops in compute_shortest_distances(graph, source).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (hops, source)), (hops, source)
            )
    return [(node, *nearest) for node, nearest in nearest_by_node.items()]


def compute_weekly_ratings(records):
    records_by_week = defaultdict(list)
    for record in records:
        start = record["start_time"]
        if record["lobby_type"] in (0, 2) and record["radiant_win"] is not None:
            if start and start > EPOCH:
                records_by_week[start.date() - timedelta(days=start.weekday())].append(
                    record
                )
    ratings, games = {}, Counter()
    for week in sorted(records_by_week):
        residuals_by_account = defaultdict(list)
        for record in records_by_week[week]:
            sides = {
                is_radiant: filter_by_side(get_non_null_players(record), is_radiant)
                for is_radiant in (True, False)
            }
            if not all(sides.values()):
                continue
            mean_ratings = {
                is_radiant: sum(ratings.get(p["account_id"], 1500) for p in side)
                / len(side)
                for is_radiant, side in sides.items()
            }
            for is_radiant in sides:
                expected = 1 / (
                    1
                    + 10
                    ** ((mean_ratings[not is_radiant] - mean_ratings[is_radiant]) / 400)
                )
                for player in filter_by_side(identified(record), is_radiant):
                    won = record["radiant_win"] == is_radiant
                    residuals_by_account[player["account_id"]].append(won - expected)
        for account, residuals in residuals_by_account.items():
            rating_delta = (
                32 * min(len(residuals), 10) * sum(residuals) / len(residuals)
            )
            ratings[account] = ratings.get(account, 1500) + rating_delta
            games[account] += len(residuals)
    return [(account, games[account], rating) for account, rating in ratings.items()]


def area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    rank_sum = sum(rank for rank, label in zip(ranks, labels) if label)
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def log_loss(labels, probabilities):
    losses = [
        -math.log(p if label else 1 - p) for label, p in zip(labels, probabilities)
    ]
    return sum(losses) / len(losses)
