"""The three standard reports on the raw archive, their counters, and the uniqueness check.

All of them take flagged lines: one row per line, with rejected lines marked ``malformed``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.functions import players
from fivestack.functions.arrays import count_equal, count_nulls, has_no_nulls
from fivestack.functions.numbers import sums, total
from fivestack.operators import accounts, fifth_pick, heroes, parsing, teams
from fivestack.schema import (
    ABANDONED_STATUS,
    ANONYMOUS_ACCOUNT,
    COOP_LOBBY,
    TOURNAMENT_LOBBY,
)


@dataclass(frozen=True)
class Report:
    """Defines how a report turns flagged lines into text rows and counters.

    Attributes:
        profile: The fields that the report reads, and the lines that it accepts.
        line_counters: Returns the per-line increment of each counter.
        aggregate: Aggregates flagged lines, summing the named counters in the same pass.
        rows: Builds the report's rows from the aggregate.
        key: The output key column, written before the tab.
        value: A SQL expression for the output value, written after the tab.
        tally_counters: Returns the counters computed from the aggregate rather than the lines.
    """

    profile: parsing.ParseProfile
    line_counters: Callable[[], dict[str, Column]]
    aggregate: Callable[[DataFrame, Sequence[str]], DataFrame]
    rows: Callable[[DataFrame], DataFrame]
    key: str
    value: str
    tally_counters: Callable[[], list[Column]] = list

    def _amounts(self) -> dict[str, Column]:
        counters = {"malformed_match_lines": F.col("malformed"), **self.line_counters()}
        return {name: increment.cast("long") for name, increment in counters.items()}

    def counter_names(self) -> list[str]:
        """Return the names of the counter columns in the aggregate."""
        return list(self._amounts())

    def tally(self, flagged_lines: DataFrame) -> DataFrame:
        """Compute the single aggregate from which both ``rows`` and ``counters`` are derived."""
        increments = self._amounts()
        return self.aggregate(flagged_lines.withColumns(increments), list(increments))

    def counters(self, aggregated: DataFrame) -> DataFrame:
        """Return the report's counters as a single row."""
        malformed, *others = sums(*self.counter_names())
        return aggregated.agg(malformed, *self.tally_counters(), *others)

    def counters_alone(self, lines: DataFrame) -> DataFrame:
        """Compute the counters from raw lines, skipping ``tally`` if no counter needs it."""
        flagged_lines = parsing.parse_and_flag_lines(lines, self.profile)
        if self.tally_counters():
            return self.counters(self.tally(flagged_lines))
        return self.counters(flagged_lines.withColumns(self._amounts()))


def _lobby_counters() -> dict[str, Column]:
    return {
        "coop_bot_games": F.col("lobby_type") == COOP_LOBBY,
        "tournament_games": F.col("lobby_type") == TOURNAMENT_LOBBY,
    }


def _bot_and_leaver_counters(is_included_lobby: Column) -> dict[str, Column]:
    """Build bot and leaver counters for the included lobbies. These count players, not matches."""
    statuses = F.when(is_included_lobby, F.col("players.leaver_status"))
    return {
        "bot_games": count_nulls(statuses),
        "abandoned_games": count_equal(statuses, ABANDONED_STATUS),
    }


def _win_rate_counters() -> dict[str, Column]:
    return _lobby_counters() | _bot_and_leaver_counters(
        players.is_against_humans(F.col("lobby_type"))
    )


def _fifth_pick_counters() -> dict[str, Column]:
    is_included_lobby = players.is_competitive(F.col("lobby_type"))
    is_other_lobby = players.is_against_humans(F.col("lobby_type")) & ~is_included_lobby
    return (
        _lobby_counters()
        | {"other_lobby_type": is_other_lobby}
        | _bot_and_leaver_counters(is_included_lobby)
    )


def _player_line_counters() -> dict[str, Column]:
    account_ids = F.col("players.account_id")
    has_identified_player = (
        F.array_size(F.array_remove(account_ids, ANONYMOUS_ACCOUNT)) > 0
    )
    return {
        "unique_nonanonymous_matches": has_no_nulls(account_ids) & has_identified_player
    }


def _player_aggregate_counters() -> list[Column]:
    return [
        F.count("account_id").alias("nonanonymous_player_total"),
        total("matches").alias("nonanonymous_matches"),
    ]


WIN_RATE = Report(
    profile=parsing.WIN_RATE,
    line_counters=_win_rate_counters,
    aggregate=heroes.hero_tally,
    rows=heroes.rates_from_tally,
    key="hero_id",
    value="CAST(win_rate AS FLOAT)",
)
FIFTH_PICK = Report(
    profile=parsing.FIFTH_PICK,
    line_counters=_fifth_pick_counters,
    aggregate=teams.roster_tally,
    rows=lambda aggregated: fifth_pick.fifth_pick_report(
        fifth_pick.count_picks_from_rosters(aggregated)
    ),
    key="team_key",
    value="report",
)
PLAYERS = Report(
    profile=parsing.PLAYERS,
    line_counters=_player_line_counters,
    aggregate=accounts.account_tally,
    rows=accounts.counts_from_tally,
    key="account_id",
    value="matches",
    tally_counters=_player_aggregate_counters,
)


def win_rate_counters(lines: DataFrame) -> DataFrame:
    """Count the win rate report's rejected, dropped and flagged lines, bots and leavers."""
    return WIN_RATE.counters_alone(lines)


def fifth_pick_counters(lines: DataFrame) -> DataFrame:
    """Count the fifth pick report's rejected, dropped and flagged lines, bots and leavers."""
    return FIFTH_PICK.counters_alone(lines)


def player_counters(lines: DataFrame) -> DataFrame:
    """Count rejected lines, accounts, appearances, and bot-free lines with an identified player."""
    return PLAYERS.counters_alone(lines)


def check_match_id_uniqueness(flagged_lines: DataFrame) -> DataFrame:
    """Return one row: ``malformed`` lines, ``duplicate_ids``, and ``passed`` if ids are unique."""
    id_counts = flagged_lines.groupBy("match_id").agg(F.count("*").alias("lines"))
    is_rejected = F.col("match_id").isNull()
    return id_counts.agg(
        total(F.when(is_rejected, F.col("lines"))).alias("malformed"),
        F.count_if(~is_rejected & (F.col("lines") > 1)).alias("duplicate_ids"),
    ).withColumn("passed", F.col("duplicate_ids") == 0)


def sanity_check(lines: DataFrame) -> DataFrame:
    """Check match id uniqueness on raw lines. Malformed lines are counted but do not fail it."""
    return check_match_id_uniqueness(
        parsing.parse_and_flag_lines(lines, parsing.SANITY)
    )
