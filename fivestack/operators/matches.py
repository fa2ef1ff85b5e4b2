"""Match filters, and transforms that flatten matches to one row per player."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fivestack.functions import players, times


def drop_coop_lobbies(matches: DataFrame) -> DataFrame:
    """Keep matches with a known lobby type other than co-op against bots."""
    return matches.filter(players.is_against_humans(F.col("lobby_type")))


def keep_public_and_tournament(matches: DataFrame) -> DataFrame:
    """Keep matches from public and tournament lobbies."""
    return matches.filter(players.is_competitive(F.col("lobby_type")))


def keep_decided(matches: DataFrame) -> DataFrame:
    """Keep matches with a known winner."""
    return matches.filter(F.col("radiant_win").isNotNull())


def keep_dated(matches: DataFrame) -> DataFrame:
    """Keep matches with a known start time."""
    return matches.filter(times.is_known_time(F.col("start_time")))


def keep_timed(matches: DataFrame) -> DataFrame:
    """Keep matches with a known start time and duration, and add ``end_time``."""
    end_time = F.col("start_time") + F.col("duration").cast("interval second")
    return (
        keep_dated(matches)
        .filter(F.col("duration") >= 0)
        .withColumn("end_time", end_time)
    )


def keep_started_before(matches: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep matches that started before ``cutoff`` (UTC)."""
    return matches.filter(F.col("start_time") < times.timestamp_literal(cutoff))


def mark_history(matches: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep matches with a start time, and flag those before ``cutoff`` as ``is_history``."""
    dated = matches.filter(F.col("start_time").isNotNull())
    return dated.withColumn(
        "is_history", F.col("start_time") < times.timestamp_literal(cutoff)
    )


def _match_columns(matches: DataFrame) -> list[str]:
    return [name for name in matches.columns if name != "players"]


def explode_players(matches: DataFrame) -> DataFrame:
    """Return one row per player with match columns, a 0-based ``player_pos`` and player fields."""
    exploded = matches.select(
        "*", F.posexplode("players").alias("player_pos", "player")
    )
    return exploded.select(*_match_columns(matches), "player_pos", "player.*")


def seats(matches: DataFrame, *fields: str) -> DataFrame:
    """Return one row per player with the given player fields; the rest are pruned from the scan."""
    return matches.select(
        *_match_columns(matches), F.inline(players.player_fields(*fields))
    )


def explode_identified_players(matches: DataFrame, *fields: str) -> DataFrame:
    """Like ``seats``, but keep only identified players and include their ``account_id``."""
    return seats(matches, "account_id", *fields).filter(
        players.is_identified(F.col("account_id"))
    )


def player_outcomes(appearances: DataFrame) -> DataFrame:
    """Add each player's ``side`` and whether they ``won``."""
    slot = F.col("player_slot")
    won = players.has_won(slot, F.col("radiant_win"))
    return appearances.withColumns({"side": players.side_name(slot), "won": won})


def player_status_flags(appearances: DataFrame) -> DataFrame:
    """Add the ``is_bot`` (null leaver status) and ``abandoned`` flags."""
    status = F.col("leaver_status")
    flags = {"is_bot": status.isNull(), "abandoned": players.has_abandoned(status)}
    return appearances.withColumns(flags)


def decided_games(matches: DataFrame, *fields: str) -> DataFrame:
    """Return each player's decided non-co-op games, with ``side``, ``won`` and ``fields``."""
    appearances = seats(
        keep_decided(drop_coop_lobbies(matches)), "player_slot", *fields
    )
    return player_outcomes(appearances.filter(F.col("player_slot").isNotNull()))


def hero_games(matches: DataFrame) -> DataFrame:
    """Return the decided games with a non-null ``hero_id``."""
    return decided_games(matches, "hero_id").filter(F.col("hero_id").isNotNull())


def account_games(matches: DataFrame, *fields: str) -> DataFrame:
    """Return the decided games of identified players, with their ``account_id``."""
    games = decided_games(matches, "account_id", *fields)
    return games.filter(players.is_identified(F.col("account_id")))


def players_before_first_bot(matches: DataFrame) -> DataFrame:
    """Truncate each ``players`` array before the first player without an account."""
    length = players.count_players_before_first_bot(F.col("players.account_id"))
    return matches.withColumn("players", F.slice("players", 1, length))


def identified_appearances(matches: DataFrame) -> DataFrame:
    """Return one row per identified player listed before the first bot, with ``account_id``."""
    accounts = players.counted_accounts(F.col("players.account_id"))
    return matches.select(
        *_match_columns(matches), F.explode(accounts).alias("account_id")
    )
