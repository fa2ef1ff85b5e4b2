"""Account-level counts, profiles and cohorts.

All operators aggregate before shuffling, so an account that appears in a large share of matches
does not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fivestack.functions import players, times
from fivestack.functions.numbers import floor_to_power_of_two, games_and_wins, sums
from fivestack.operators.matches import (
    account_games,
    explode_identified_players,
    keep_dated,
)
from fivestack.operators.ranking import top_n_per_group
from fivestack.operators.tally import tally
from fivestack.schema import ANONYMOUS_ACCOUNT, NO_HERO


def account_tally(matches: DataFrame, counters: Sequence[str] = ()) -> DataFrame:
    """Build a ``tally`` of ``matches`` per identified account listed before a match's first bot."""
    accounts = players.counted_accounts(F.col("players.account_id"))
    key = F.col("entry").alias("account_id")
    return tally(matches, accounts, key, [F.count("entry").alias("matches")], counters)


def counts_from_tally(tallied: DataFrame) -> DataFrame:
    """Extract ``(account_id, matches)`` from an account tally."""
    return tallied.dropna(subset="account_id").select("account_id", "matches")


def player_match_counts(matches: DataFrame) -> DataFrame:
    """Count each identified account's appearances before a match's first bot, in any lobby."""
    return counts_from_tally(account_tally(matches))


def activity_histogram(matches: DataFrame) -> DataFrame:
    """Count accounts and their appearances by match-count bucket (1, 2-3, 4-7, ...)."""
    buckets = (
        player_match_counts(matches)
        .groupBy(floor_to_power_of_two(F.col("matches")).alias("min_matches"))
        .agg(F.count("*").alias("accounts"), F.sum("matches").alias("appearances"))
    )
    # There are at most 63 buckets, so an unpartitioned window is safe.
    running_window = Window.orderBy(F.desc("min_matches"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("appearances").over(running_window) / F.sum("appearances").over(
        full_window
    )
    return buckets.withColumn("share_at_or_above", share)


def first_bot_undercount(matches: DataFrame) -> DataFrame:
    """Find accounts whose appearances are undercounted because a bot is listed before them."""
    accounts = F.col("players.account_id")
    is_counted = F.col("player_pos") < F.col("before_bot")
    return (
        matches.withColumn(
            "before_bot", players.count_players_before_first_bot(accounts)
        )
        .select("before_bot", F.posexplode(accounts).alias("player_pos", "account_id"))
        .filter(players.is_identified(F.col("account_id")))
        .groupBy("account_id")
        .agg(
            F.count_if(is_counted).alias("counted"),
            F.count_if(~is_counted).alias("hidden"),
        )
        .filter(F.col("hidden") > 0)
    )


def account_profiles(matches: DataFrame) -> DataFrame:
    """Summarise each account's games, wins, abandons, hero pool, top hero and active period."""
    hero = F.col("hero_id")
    start = F.col("start_time")
    played_at = F.when(times.is_known_time(start), start)
    per_hero = (
        explode_identified_players(matches, "player_slot", "hero_id", "leaver_status")
        .groupBy("account_id", "hero_id")
        .agg(
            *games_and_wins(
                players.has_won(F.col("player_slot"), F.col("radiant_win"))
            ),
            F.count_if(players.has_abandoned(F.col("leaver_status"))).alias("abandons"),
            F.min(played_at).alias("first_played"),
            F.max(played_at).alias("last_played"),
        )
    )
    top_hero = F.min(F.when(hero > NO_HERO, F.struct(-F.col("games"), hero)))
    return per_hero.groupBy("account_id").agg(
        *sums("games", "wins", "abandons"),
        F.count_if(hero > NO_HERO).alias("heroes"),
        top_hero["hero_id"].alias("top_hero_id"),
        F.min("first_played").alias("first_played"),
        F.max("last_played").alias("last_played"),
    )


def hero_pools(matches: DataFrame) -> DataFrame:
    """Return each account's sorted ``heroes``, ``plays`` per hero and total ``games``.

    A pool has one entry per hero, regardless of the account's match count.
    """
    return (
        explode_identified_players(matches, "hero_id")
        .filter(F.col("hero_id") > NO_HERO)
        .groupBy("account_id", "hero_id")
        .agg(F.count("*").alias("plays"))
        .groupBy("account_id")
        .agg(
            F.sum("plays").alias("games"),
            F.sort_array(F.collect_list(F.struct("hero_id", "plays"))).alias("pool"),
        )
        .select(
            "account_id", "games", F.col("pool.hero_id").alias("heroes"), "pool.plays"
        )
    )


def weekly_population(matches: DataFrame) -> DataFrame:
    """Count bot, anonymous and identified player appearances per week and lobby type."""
    account = F.col("player.account_id")
    identified = players.is_identified(account)
    conditions = {
        "matches": F.coalesce("player_pos", F.lit(0)) == 0,
        "bot_seats": F.col("player").isNotNull() & account.isNull(),
        "anonymous_seats": account == ANONYMOUS_ACCOUNT,
        "identified_seats": identified,
    }
    return (
        keep_dated(matches)
        .filter(F.col("lobby_type").isNotNull())
        .withColumn("week_start", times.week_start(F.col("start_time")))
        .select("*", F.posexplode_outer("players").alias("player_pos", "player"))
        .groupBy(
            "week_start", "lobby_type", F.when(identified, account).alias("account_id")
        )
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .groupBy("week_start", "lobby_type")
        .agg(*sums(*conditions), F.count("account_id").alias("accounts"))
    )


def top_players_per_hero(matches: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` accounts by wins for each hero, breaking ties by fewest games."""
    games = account_games(matches, "hero_id").filter(F.col("hero_id").isNotNull())
    player_stats = games.groupBy("hero_id", "account_id").agg(*games_and_wins())
    order = [F.desc("wins"), "games", "account_id"]
    ranked = top_n_per_group(player_stats, ["hero_id"], order, count, "player_rank")
    return ranked.select("hero_id", "player_rank", "account_id", "games", "wins")


def retention_cohorts(matches: DataFrame) -> DataFrame:
    """Compute weekly retention for account cohorts defined by their first active week."""
    dated = keep_dated(matches).withColumn(
        "week", times.week_start(F.col("start_time"))
    )
    active_weeks = (
        explode_identified_players(dated).select("account_id", "week").distinct()
    )
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    # The whole cohort is active in its first week, so that week has the highest count.
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("account_id"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_accounts"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_size"))
    )
