"""Build and analyze the graph of regular teammates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.functions.numbers import bit_mask, games_and_wins, win_rate
from fivestack.functions.players import is_radiant
from fivestack.functions.teams import side_accounts
from fivestack.operators import graph
from fivestack.operators.matches import explode_identified_players
from fivestack.schema import PUBLIC_LOBBY, TEAM_SIZE, TOURNAMENT_LOBBY
from fivestack.sources.scratch import materialize

MIN_MATCHES_TOGETHER = 3


def _group_accounts_by_side(matches: DataFrame) -> DataFrame:
    """Return the sorted, distinct identified ``accounts`` and ``won`` flag per match and side."""

    def build_side_struct(radiant: bool) -> Column:
        accounts = side_accounts(
            F.col("players.player_slot"), F.col("players.account_id"), radiant
        )
        won = F.col("radiant_win").eqNullSafe(radiant)
        return F.struct(accounts.alias("accounts"), won.alias("won"))

    with_sides = matches.withColumn(
        "parties", F.array(build_side_struct(True), build_side_struct(False))
    )
    return with_sides.select("match_id", F.inline_outer("parties"))


def regular_teammates(
    matches: DataFrame, min_matches: int = MIN_MATCHES_TOGETHER
) -> DataFrame:
    """Find pairs of accounts on the same side in at least ``min_matches`` distinct matches.

    Pairs are generated within one side of one row, ten for a full team, never across an account's
    matches. The cost is therefore linear in the number of matches, regardless of account skew.
    """
    following_accounts = F.slice("accounts", F.col("place") + 2, F.size("accounts"))
    return (
        _group_accounts_by_side(matches)
        .select("*", F.posexplode("accounts").alias("place", "account_a"))
        .withColumn("account_b", F.explode(following_accounts))
        .groupBy("account_a", "account_b", "match_id")
        .agg(F.bool_or("won").alias("won"))
        .groupBy("account_a", "account_b")
        .agg(F.count("*").alias("matches"), F.count_if("won").alias("wins"))
        .filter(F.col("matches") >= min_matches)
    )


def teammate_edges(matches: DataFrame) -> DataFrame:
    """Materialize regular teammates as ``(node, neighbour, matches)`` edges in both directions."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in (("account_a", "account_b"), ("account_b", "account_a"))
    ]
    edges = regular_teammates(matches).select(F.inline(F.array(*directions)), "matches")
    return materialize(edges, "teammate-edges")


def _account_nodes(matches: DataFrame) -> DataFrame:
    return (
        explode_identified_players(matches)
        .select(F.col("account_id").alias("node"))
        .distinct()
    )


def _label_accounts_with_groups(
    nodes: DataFrame, groups: DataFrame, prefix: str
) -> DataFrame:
    """Label each account with its group id and size; unmatched nodes become singleton groups."""
    return nodes.join(graph.hint_shuffle_join(groups), "node", "left").select(
        F.col("node").alias("account_id"),
        F.coalesce("group_id", "node").alias(f"{prefix}_id"),
        F.coalesce("group_size", F.lit(1)).alias(f"{prefix}_size"),
    )


def find_teammate_components(matches: DataFrame) -> DataFrame:
    """Label every account with its connected component in the teammate graph."""
    components = graph.connected_components(teammate_edges(matches))
    return _label_accounts_with_groups(_account_nodes(matches), components, "component")


def hops_from_tournament_players(matches: DataFrame) -> DataFrame:
    """Compute each account's distance to the nearest tournament player in the teammate graph."""
    sources = _account_nodes(matches.filter(F.col("lobby_type") == TOURNAMENT_LOBBY))
    nearest = graph.find_nearest_sources(teammate_edges(matches), sources)
    return nearest.toDF("account_id", "hops", "nearest_source")


def detect_communities(matches: DataFrame, min_similarity: float = 0.1) -> DataFrame:
    """Detect communities among accounts with regular teammates, using label propagation.

    Very active accounts co-occur by chance and connect the whole graph, so edges are weighted by
    cosine similarity: shared matches divided by the geometric mean of the two accounts' match
    counts. An account with no edge of at least ``min_similarity`` is a singleton community.
    """
    edges = teammate_edges(matches)
    per_account = explode_identified_players(matches).groupBy("account_id")
    match_counts = materialize(
        per_account.agg(F.count_distinct("match_id").alias("played")), "played"
    )
    similarity = F.col("matches") / F.sqrt(
        F.col("own").cast("double") * F.col("theirs")
    )
    weighted_edges = (
        edges.join(graph.hint_shuffle_join(match_counts.toDF("node", "own")), "node")
        .join(
            graph.hint_shuffle_join(match_counts.toDF("neighbour", "theirs")),
            "neighbour",
        )
        .filter(similarity >= min_similarity)
        .select("node", "neighbour", F.ceil(similarity * 1_000_000).alias("weight"))
    )
    communities = graph.label_propagation(materialize(weighted_edges, "close-edges"))
    return _label_accounts_with_groups(
        edges.select("node").distinct(), communities, "community"
    )


def _largest_party_size(edges: Column) -> Column:
    """Return the size of a side's largest connected component; edges are two-player bitmasks."""

    def merge_edge(component: Column, edge: Column) -> Column:
        return F.when(
            component.bitwiseAND(edge) != 0, component.bitwiseOR(edge)
        ).otherwise(component)

    repeated_edges = F.flatten(F.array_repeat(edges, TEAM_SIZE - 2))
    sizes = F.transform(
        edges, lambda seed: F.bit_count(F.aggregate(repeated_edges, seed, merge_edge))
    )
    return F.coalesce(F.array_max(sizes), F.lit(1))


def compute_party_impact(matches: DataFrame) -> DataFrame:
    """Compute full public matches' win rates by each side's largest party of regular teammates."""
    sides = F.transform("players.player_slot", is_radiant)
    is_side_full = [
        F.size(F.array_remove(F.array_compact(sides), side)) == TEAM_SIZE
        for side in (True, False)
    ]
    eligible_matches = matches.filter(
        (F.col("lobby_type") == PUBLIC_LOBBY) & is_side_full[0] & is_side_full[1]
    )
    # Use a surrogate key so that rows with duplicate match ids count as separate games.
    games = eligible_matches.dropna(subset="radiant_win").withColumn(
        "match_id", F.monotonically_increasing_id()
    )
    accounts_by_side = materialize(_group_accounts_by_side(games), "parties")
    teammate_pairs = materialize(regular_teammates(matches), "regulars")
    edges = (
        accounts_by_side.select(
            "*", F.posexplode("accounts").alias("seat_a", "account_a")
        )
        .select("*", F.posexplode("accounts").alias("seat_b", "account_b"))
        .filter(F.col("seat_a") < F.col("seat_b"))
        .join(teammate_pairs, ["account_a", "account_b"], "left_semi")
        .select(
            "match_id",
            "won",
            (bit_mask(F.col("seat_a")) + bit_mask(F.col("seat_b"))).alias("link"),
        )
    )
    winner_party_size, loser_party_size = (
        _largest_party_size(F.collect_list(F.when(F.col("won") == won, F.col("link"))))
        for won in (True, False)
    )
    side_rows = F.stack(
        F.lit(2), "winners", "losers", F.lit(True), "losers", "winners", F.lit(False)
    )
    return (
        edges.unionByName(
            accounts_by_side.filter("won").select("match_id"), allowMissingColumns=True
        )
        .groupBy("match_id")
        .agg(winner_party_size.alias("winners"), loser_party_size.alias("losers"))
        .select(side_rows.alias("party_size", "opposing_party_size", "won"))
        .groupBy("party_size", "opposing_party_size")
        .agg(*games_and_wins())
        .select("*", win_rate())
    )
