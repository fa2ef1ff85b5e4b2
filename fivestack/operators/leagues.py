"""League, draft and server statistics from match fields found only in the raw archive.

Matches are deduplicated to their latest line. A field of the wrong type is treated as null.
"""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fivestack.functions import times
from fivestack.functions.binding import evaluate_once
from fivestack.functions.numbers import games_and_wins
from fivestack.functions.strict_json import parse_scalar_fields
from fivestack.operators.histories import add_preceding_totals
from fivestack.operators.versions import get_latest_lines
from fivestack.schema import NO_HERO, TOURNAMENT_LOBBY
from fivestack.sources.scratch import materialize


def _extract_latest_fields(numbered_lines: DataFrame, *fields: str) -> DataFrame:
    """Extract the top-level ``fields`` of each match's latest line as variant columns."""
    ddl = ", ".join(f"{name} VARIANT" for name in fields)
    parsed = evaluate_once(parse_scalar_fields(F.col("line_text"), ddl)).alias("found")
    return get_latest_lines(numbered_lines).select(parsed).select("found.*")


def _cast_variant_strict(value: Column | str, data_type: str = "BIGINT") -> Column:
    return F.when(
        F.schema_of_variant(value) == data_type,
        F.try_variant_get(value, "$", data_type),
    )


def _normalize_team_name(field: str) -> Column:
    @F.arrow_udf("string")
    def to_nfc(names: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize("NFC", name or "") for name in names.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return F.trim(
        F.regexp_replace(
            to_nfc(_cast_variant_strict(field, "STRING")), r"[ \t\r\n]+", " "
        )
    )


def standings(numbered_lines: DataFrame) -> DataFrame:
    """Rank the named teams in each tournament league by most wins, then by fewest games."""
    name_cols = ("radiant_name", "dire_name")
    matches = _extract_latest_fields(
        numbered_lines, "lobby_type", "leagueid", "radiant_win", *name_cols
    )
    games = matches.filter(
        _cast_variant_strict("lobby_type") == TOURNAMENT_LOBBY
    ).select(
        _cast_variant_strict("leagueid").alias("league_id"),
        _cast_variant_strict("radiant_win", "BOOLEAN").alias("radiant_win"),
        evaluate_once(F.array(*map(_normalize_team_name, name_cols))).alias("teams"),
    )
    teams, side = F.col("teams"), F.col("side")
    opponent_count = F.count_distinct(teams[1 - side]).alias("opponents")
    rank_window = Window.partitionBy("league_id").orderBy(F.desc("wins"), "games")
    return (
        games.dropna()
        .filter((teams[0] != teams[1]) & ~F.array_contains(teams, ""))
        .select("*", F.posexplode(teams).alias("side", "team_name"))
        .groupBy("league_id", "team_name")
        .agg(*games_and_wins((side == 0) == F.col("radiant_win")), opponent_count)
        .withColumn("standing", F.rank().over(rank_window))
    )


def compute_pick_ban_rates(numbered_lines: DataFrame) -> DataFrame:
    """Count the tournament drafts in which each hero was picked, banned, or either (contested)."""

    def get_field(element: Column, name: str, data_type: str) -> Column:
        return _cast_variant_strict(
            F.try_variant_get(element, f"$.{name}", "VARIANT"), data_type
        )

    def extract_hero_ids(elements: Column) -> Column:
        ids = F.transform(
            elements, lambda x: get_field(x, "hero_id", "BIGINT").try_cast("int")
        )
        return F.filter(ids, lambda hero_id: hero_id > NO_HERO)

    array_cols = ("players", "picks_bans")
    players, picks_bans = (
        F.try_variant_get(name, "$", "ARRAY<VARIANT>") for name in array_cols
    )
    bans = F.filter(picks_bans, lambda entry: ~get_field(entry, "is_pick", "BOOLEAN"))
    drafts = (
        _extract_latest_fields(numbered_lines, "lobby_type", *array_cols)
        .filter(_cast_variant_strict("lobby_type") == TOURNAMENT_LOBBY)
        .select(
            extract_hero_ids(players).alias("picks"),
            extract_hero_ids(bans).alias("bans"),
        )
    )
    drafts = materialize(drafts, "drafts").dropna()
    counts = [
        F.count_if(F.array_contains(c, F.col("hero_id"))).alias(c)
        for c in drafts.columns
    ]
    return (
        drafts.withColumn("hero_id", F.explode(F.array_union("picks", "bans")))
        .groupBy("hero_id")
        .agg(*counts, F.count("*").alias("contested"))
        .withColumn("contest_rate", F.try_divide("contested", F.lit(drafts.count())))
    )


def compute_peak_concurrency(numbered_lines: DataFrame) -> DataFrame:
    """Compute peak concurrent matches per server cluster and day, and when the peak first occurred.

    Start and end events are counted per second, then cumulatively summed in bounded time buckets.
    """
    start = F.col("start")
    delta = F.col("change")
    second = F.col("second")
    intervals = _extract_latest_fields(
        numbered_lines, "cluster", "start_time", "duration"
    ).select(
        _cast_variant_strict("cluster").alias("cluster_id"),
        _cast_variant_strict("start_time").alias("start"),
        _cast_variant_strict("duration").try_cast("int").alias("duration"),
    )
    events = F.posexplode(F.array(start, start + F.col("duration"))).alias(
        "is_end", "second"
    )
    deltas = (
        intervals.dropna()
        .filter(start.between(*times.PLAUSIBLE_START) & (F.col("duration") > 0))
        .select("cluster_id", events)
        .withColumn("change", 1 - 2 * F.col("is_end"))
        .groupBy("cluster_id", "second")
        .agg(F.count_if(delta > 0).alias("starts"), F.sum(delta).alias("change"))
    )
    deltas = materialize(deltas, "load-changes")
    running_totals = add_preceding_totals(
        deltas, ["cluster_id"], {"before": delta}, True, position="second"
    )
    concurrency = F.col("before") + delta
    event_time = times.from_epoch_seconds(second)
    return (
        running_totals.filter(F.col("starts") > 0)
        .groupBy("cluster_id", event_time.cast("date").alias("play_date"))
        .agg(
            F.sum("starts").alias("matches"),
            F.max(concurrency).alias("peak_matches"),
            F.max_by(event_time, F.struct(concurrency, -second)).alias("peak_at"),
        )
    )
