"""Per-account match history metrics: streaks, sessions, hero experience and form."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fivestack.functions import times
from fivestack.functions.numbers import (
    floor_to_multiple,
    floor_to_power_of_two,
    sums,
    win_rate,
)
from fivestack.operators.histories import apply_per_account, add_preceding_totals
from fivestack.operators.matches import (
    account_games,
    explode_identified_players,
    drop_coop_lobbies,
    keep_decided,
    keep_timed,
)
from fivestack.schema import NO_HERO
from fivestack.sources.scratch import materialize

# Form is a player's win rate, smoothed with a prior of ten games at a 50% win rate.
FORM_PRIOR_GAMES = 10
HIGH_SKILL = 0.55
LOW_SKILL = 0.45

_SALTS = 4096


def _streaks(games: DataFrame, busy: bool) -> DataFrame:
    won, length = F.col("won"), F.col("length")
    results = games.select("account_id", "match_seq_num", "won").distinct()
    increments = {"wins": won.cast("int"), "losses": (~won).cast("int")}
    # Gaps and islands: the count of prior losses is constant within a win streak, and vice versa.
    streak_id = F.when(won, F.col("losses")).otherwise(F.col("wins"))
    return (
        add_preceding_totals(results, ["account_id"], increments, busy, ties=["won"])
        .groupBy("account_id", "won", streak_id)
        .agg(
            F.count("*").alias("length"),
            F.max(F.col("wins") + F.col("losses")).alias("end"),
        )
        .groupBy("account_id")
        .agg(
            F.sum(length).alias("games"),
            F.max(F.when(won, length).otherwise(0)).alias("longest_win_streak"),
            F.max(F.when(~won, length).otherwise(0)).alias("longest_loss_streak"),
            F.max_by(F.when(won, length).otherwise(-length), "end").alias(
                "current_streak"
            ),
        )
    )


def compute_streaks(matches: DataFrame) -> DataFrame:
    """Compute each account's longest win and loss streaks and current streak (negative if losing).

    Results are ordered by sequence number and deduplicated. If duplicates have conflicting
    outcomes, the loss sorts first.
    """
    return apply_per_account(account_games(matches), _streaks)


def _with_session_start(spans: DataFrame, break_seconds: int) -> DataFrame:
    window = Window.partitionBy("account_id").orderBy("start_time")
    latest_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    same_session = F.col("start_time") <= latest_end + F.lit(break_seconds).cast(
        "interval second"
    )
    marked = spans.withColumn(
        "opened", F.when(same_session, None).otherwise(F.col("start_time"))
    )
    return marked.withColumn("session_start", F.max("opened").over(window))


def _aggregate_sessions(spans: DataFrame, busy: bool, break_seconds: int) -> DataFrame:
    if busy:
        # Matches starting in the same break_seconds-wide time bucket always share a session, so the
        # window needs only one row per bucket, and the time range bounds the number of buckets.
        bucket = floor_to_multiple(
            times.epoch_seconds(F.col("start_time")), break_seconds
        )
        spans = spans.withColumn("cell", bucket)
        keys = ["account_id", "cell"]
        bounds = F.min("start_time").alias("start_time"), F.max("end_time").alias(
            "end_time"
        )
        spans = spans.groupBy(*keys, "match_id").agg(*bounds)
        buckets = _with_session_start(spans.groupBy(*keys).agg(*bounds), break_seconds)
        sessionized = spans.join(buckets.select(*keys, "session_start"), keys)
    else:
        sessionized = _with_session_start(spans, break_seconds)
    return sessionized.groupBy("account_id", "session_start").agg(
        F.max("end_time").alias("session_end"),
        F.count_distinct("match_id").alias("matches"),
    )


def sessionize(matches: DataFrame, break_seconds: int = 1800) -> DataFrame:
    """Group each account's matches into sessions, split at gaps longer than ``break_seconds``."""
    spans = explode_identified_players(keep_timed(matches))
    return apply_per_account(
        spans, partial(_aggregate_sessions, break_seconds=break_seconds)
    )


def _outcome_aggregates() -> list[Column]:
    """Return 0/1 aggregates for whether any row of a game was ``won`` and any was ``lost``."""
    won = F.col("won")
    return [
        F.max(won.cast("int")).alias("won"),
        F.max((~won).cast("int")).alias("lost"),
    ]


def _count_prior_hero_games(games: DataFrame, busy: bool) -> DataFrame:
    results = games.groupBy("account_id", "match_seq_num", "hero_id").agg(
        *_outcome_aggregates()
    )
    results = results.withColumn("games", F.col("won") + F.col("lost"))
    prior_counts = add_preceding_totals(
        results, ["account_id", "hero_id"], {"before": F.col("games")}, busy
    )
    return prior_counts.select("hero_id", "before", "games", F.col("won").alias("wins"))


def compute_experience_curve(matches: DataFrame) -> DataFrame:
    """Compute each hero's win rate by player experience with it: games 1, 2-3, 4-7 and so on."""
    games = account_games(matches, "hero_id").filter(F.col("hero_id") > NO_HERO)
    return (
        apply_per_account(games, _count_prior_hero_games)
        .groupBy(
            "hero_id", floor_to_power_of_two(F.col("before") + 1).alias("min_ordinal")
        )
        .agg(*sums("games", "wins"))
        .select("*", win_rate())
    )


def forms_before(games: DataFrame, busy: bool) -> DataFrame:
    """Return one row per account and match, with the account's ``form`` before that match.

    Match IDs that share a sequence number count as one result. A high-volume account may have any
    number of them, so when ``busy`` is set they are salted and joined back instead of being
    collected into an array.
    """
    keys = ["account_id", "match_seq_num"]
    id_aggs = [] if busy else [F.collect_set("match_id").alias("match_ids")]
    increments = {"wins": F.col("won"), "games": F.col("won") + F.col("lost")}
    prior_totals = add_preceding_totals(
        games.groupBy(keys).agg(*_outcome_aggregates(), *id_aggs),
        keys[:1],
        increments,
        busy,
    )
    form = (F.col("wins") + FORM_PRIOR_GAMES / 2) / (F.col("games") + FORM_PRIOR_GAMES)
    forms = prior_totals.withColumn("form", form)
    if busy:
        salted = games.withColumn("salt", F.pmod(F.hash("match_id"), _SALTS))
        salted_ids = materialize(
            salted.select(*keys, "salt", "match_id").distinct(), "busy-seats"
        )
        replicated_forms = forms.join(salted_ids.drop("match_id").distinct(), keys)
        forms = salted_ids.join(replicated_forms, [*keys, "salt"])
    else:
        forms = forms.withColumn("match_id", F.explode("match_ids"))
    return forms.select("match_id", "match_seq_num", "form")


def assign_skill_tags(matches: DataFrame) -> DataFrame:
    """Tag each match ``high``, ``normal``, ``low`` or ``unknown`` by its players' prior form."""
    keys = ["match_id", "match_seq_num"]
    eligible_matches = keep_decided(drop_coop_lobbies(matches)).select(*keys)
    skill = F.round("skill", 6)
    tag = (
        F.when(skill.isNull(), "unknown")
        .when(skill >= HIGH_SKILL, "high")
        .when(skill <= LOW_SKILL, "low")
        .otherwise("normal")
    )
    return (
        apply_per_account(account_games(matches), forms_before)
        .unionByName(eligible_matches, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.count("form").alias("accounts"), F.avg("form").alias("skill"))
        .withColumn("skill_tag", tag)
    )
