"""Parse raw archive lines into typed matches.

Each job has a profile that defines the fields it reads and which of them are required. A line is
validated as a whole against those fields only, so one job may accept a line that another rejects.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.functions import strict_json
from fivestack.functions.arrays import has_no_nulls
from fivestack.functions.binding import let, evaluate_once
from fivestack.functions.players import is_against_humans, is_competitive
from fivestack.functions.teams import has_regular_slots
from fivestack.functions.times import EPOCH_SECONDS_RANGE
from fivestack.schema import PLAYER_FIELDS, json_fields_ddl


@dataclass(frozen=True)
class ParseProfile:
    """The fields that a job reads. ``flaw`` returns a parsed match's reject reason, or null."""

    name: str
    match_fields: tuple[str, ...]
    player_fields: tuple[str, ...] = ()
    flaw: Callable[[Column], Column] = lambda match: F.lit(None).cast("string")

    @property
    def ddl(self) -> str:
        """The schema of a line, as a DDL string."""
        fields = json_fields_ddl(*self.match_fields)
        if self.player_fields:
            fields += f", players ARRAY<STRUCT<{json_fields_ddl(*self.player_fields)}>>"
        return fields

    @property
    def columns(self) -> list[str]:
        """The top-level field names of the schema."""
        return (
            [*self.match_fields, "players"]
            if self.player_fields
            else [*self.match_fields]
        )


def _outcome_reject_reason(
    match: Column, is_included_lobby: Callable[[Column], Column]
) -> Column:
    players = match["players"]
    has_required_fields = (
        match["radiant_win"].isNotNull()
        & players.isNotNull()
        & has_no_nulls(players["player_slot"])
        & has_no_nulls(players["hero_id"])
    )
    lobby_type = match["lobby_type"]
    return F.when(
        lobby_type.isNull() | (is_included_lobby(lobby_type) & ~has_required_fields),
        "missing_field",
    )


def _win_rate_reject_reason(match: Column) -> Column:
    return _outcome_reject_reason(match, is_against_humans)


def _fifth_pick_reject_reason(match: Column) -> Column:
    has_invalid_slots = ~has_regular_slots(match["players"]["player_slot"])
    reason = _outcome_reject_reason(match, is_competitive)
    return reason.when(
        is_competitive(match["lobby_type"]) & has_invalid_slots, "bad_slot"
    )


def _players_reject_reason(match: Column) -> Column:
    players = match["players"]
    has_missing_fields = (
        match["match_id"].isNull() | players.isNull() | ~has_no_nulls(players)
    )
    return F.when(has_missing_fields, "missing_field")


def _sanity_reject_reason(match: Column) -> Column:
    return F.when(match["match_id"].isNull(), "missing_field")


def _has_missing_ids(match: Column) -> Column:
    return match["match_id"].isNull() | match["match_seq_num"].isNull()


def _compact_reject_reason(match: Column) -> Column:
    reason = F.when(_has_missing_ids(match), "missing_field")
    return reason.when(match["match_seq_num"] < 0, "negative_seq")


def _store_reject_reason(match: Column) -> Column:
    reason = F.when(~match["start_time"].between(*EPOCH_SECONDS_RANGE), "bad_type")
    return reason.when(_has_missing_ids(match), "missing_field")


_ID_FIELDS = ("match_id", "match_seq_num")
_OUTCOME_FIELDS = ("lobby_type", "radiant_win")
_PICK_FIELDS = ("player_slot", "hero_id", "leaver_status")

WIN_RATE = ParseProfile(
    "win_rate", _OUTCOME_FIELDS, _PICK_FIELDS, _win_rate_reject_reason
)
SEQUENCED_WIN_RATE = ParseProfile(
    "win_rate",
    ("match_seq_num", *_OUTCOME_FIELDS),
    _PICK_FIELDS,
    _win_rate_reject_reason,
)
FIFTH_PICK = ParseProfile(
    "fifth_pick", _OUTCOME_FIELDS, _PICK_FIELDS, _fifth_pick_reject_reason
)
PLAYERS = ParseProfile(
    "players", ("match_id",), ("account_id",), _players_reject_reason
)
SANITY = ParseProfile("sanity", ("match_id",), (), _sanity_reject_reason)
SEQUENCED = ParseProfile(
    "numbered",
    _ID_FIELDS,
    (),
    lambda match: F.when(_has_missing_ids(match), "missing_field"),
)
COMPACT = ParseProfile("compact", _ID_FIELDS, (), _compact_reject_reason)
STORE = ParseProfile(
    "store",
    (*_ID_FIELDS, "start_time", "duration", *_OUTCOME_FIELDS),
    PLAYER_FIELDS,
    _store_reject_reason,
)
FULL = ParseProfile("full", (*_ID_FIELDS, *_OUTCOME_FIELDS), PLAYER_FIELDS)

REPORT_PROFILES = (WIN_RATE, FIFTH_PICK, PLAYERS, SANITY)


def _merge_field_names(groups: Iterable[tuple[str, ...]]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(name for group in groups for name in group))


def _parse_single_profile(lines: DataFrame, profile: ParseProfile) -> DataFrame:
    parse_result = strict_json.try_parse_object(F.col("line_text"), profile.ddl)
    parsed = lines.withColumn("match", evaluate_once(parse_result))
    match = F.when(strict_json.succeeded(F.col("match")), F.col("match"))
    return parsed.withColumns({"match": match, "only_for": F.lit(None).cast("string")})


def _parse_multiple_profiles(
    lines: DataFrame, profiles: tuple[ParseProfile, ...]
) -> DataFrame:
    text = F.col("line_text")
    match_fields = _merge_field_names(profile.match_fields for profile in profiles)
    ddl = ParseProfile(
        "all",
        match_fields,
        _merge_field_names(profile.player_fields for profile in profiles),
    ).ddl

    def build_result(match: Column, only_for: str | None) -> Column:
        return F.struct(match.alias("match"), F.lit(only_for).alias("only_for"))

    def parse_for_profile(profile: ParseProfile) -> Column:
        profile_json = F.to_json(strict_json.parse_object_or_null(text, profile.ddl))
        return build_result(
            strict_json.try_parse_object(profile_json, ddl), profile.name
        )

    def resolve_results(shared_parse: Column) -> Column:
        shared_results = F.when(
            strict_json.succeeded(shared_parse),
            F.array(build_result(shared_parse, None)),
        )
        return shared_results.otherwise(F.array(*map(parse_for_profile, profiles)))

    return lines.select(
        "*", F.inline(let(strict_json.try_parse_object(text, ddl), resolve_results))
    )


def parse_lines(lines: DataFrame, *profiles: ParseProfile) -> DataFrame:
    """Parse lines once for all profiles, for ``project_to_profile`` and ``select_rejected_lines``.

    Adds a ``match`` struct with the profiles' merged schema. A line with a type mismatch in any
    field falls back to per-profile parsing and yields one row per profile, named in ``only_for``.
    Its ``match`` is null for the profiles that cannot parse it.
    """
    if len(profiles) == 1:
        return _parse_single_profile(lines, *profiles)
    return _parse_multiple_profiles(lines, profiles)


def _applies_to_profile(profile: ParseProfile) -> Column:
    return F.col("only_for").isNull() | (F.col("only_for") == profile.name)


def is_accepted(profile: ParseProfile) -> Column:
    """Return whether a parsed line's ``match`` is valid for the profile; never null."""
    return F.col("match").isNotNull() & profile.flaw(F.col("match")).isNull()


def select_accepted_matches(parsed: DataFrame, profile: ParseProfile) -> DataFrame:
    """Return the parsed lines that the profile accepts, with its fields as columns."""
    accepted = parsed.filter(_applies_to_profile(profile) & is_accepted(profile))
    fields = [f"match.{name}" for name in profile.columns]
    return accepted.select("*", *fields).drop("match", "only_for")


def parse_matches(lines: DataFrame, profile: ParseProfile = FULL) -> DataFrame:
    """Parse raw lines and return those the profile accepts, with its fields added as columns."""
    return select_accepted_matches(parse_lines(lines, profile), profile)


def project_to_profile(parsed: DataFrame, profile: ParseProfile) -> DataFrame:
    """Select the profile's fields and a ``malformed`` flag; malformed lines have null fields."""
    flagged = parsed.filter(_applies_to_profile(profile)).withColumn(
        "malformed", evaluate_once(~is_accepted(profile))
    )
    is_valid = ~F.col("malformed")
    fields = [
        F.when(is_valid, F.col("match")[name]).alias(name) for name in profile.columns
    ]
    return flagged.select("malformed", *fields)


def parse_and_flag_lines(lines: DataFrame, profile: ParseProfile) -> DataFrame:
    """Parse lines for one profile, keeping rejected ones as ``malformed`` rows to be counted."""
    return project_to_profile(parse_lines(lines, profile), profile)


def select_rejected_lines(parsed: DataFrame, *profiles: ParseProfile) -> DataFrame:
    """Return ``(block_name, line_text, job, reason)`` per parsed line and rejecting profile."""
    text, match = F.col("line_text"), F.col("match")
    validation_results = [
        F.struct(
            F.when(_applies_to_profile(p), p.name).alias("job"),
            p.flaw(match).alias("flaw"),
        )
        for p in profiles
    ]
    reason = (
        F.when(match.isNotNull(), F.col("flaw"))
        .when(strict_json.starts_with_object(text), "bad_type")
        .when(~text.rlike(r"\S") | strict_json.is_json(text), "not_object")
        .otherwise("bad_json")
    )
    return (
        parsed.select("*", F.inline(F.array(*validation_results)))
        .filter(F.col("job").isNotNull() & (match.isNull() | F.col("flaw").isNotNull()))
        .select("block_name", "line_text", "job", reason.alias("reason"))
    )


def quarantine_malformed(lines: DataFrame, *profiles: ParseProfile) -> DataFrame:
    """Return the lines that each profile rejects, unchanged, with the ``job`` and ``reason``."""
    return select_rejected_lines(parse_lines(lines, *profiles), *profiles)


def with_line_fields(lines: DataFrame, *names: str) -> DataFrame:
    """Add top-level JSON fields as columns. A type mismatch nulls only the affected field."""
    text = F.col("line_text")

    def keep_if_object(parse_result: Column) -> Column:
        return F.when(
            strict_json.succeeded(parse_result) | strict_json.starts_with_object(text),
            parse_result,
        )

    fields = let(
        strict_json.try_parse_object(text, json_fields_ddl(*names)), keep_if_object
    )
    parsed = lines.withColumn("found", evaluate_once(fields))
    return parsed.select(*lines.columns, *[f"found.{name}" for name in names])
