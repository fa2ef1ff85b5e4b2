"""DuckDB SQL equivalents of the plans in ``fivestack.plans.reports``."""

from fivestack.plans.common_sql import (
    FEED_CTES,
    GAMES_AND_WINS,
    PARSED_CTES,
    WIN_RATE_AGGREGATES,
    ROSTERS_CTE,
    PLAYER_CTES,
    build_parsed_ctes,
    build_picks_cte,
    build_player_ctes,
)


def _accepted_matches_sql(job: str) -> str:
    return (
        f"WITH {PARSED_CTES}, {build_player_ctes(f'parsed WHERE {job}_reason IS NULL')}"
    )


def _count_subquery(source: str, condition: str, alias: str) -> str:
    return f"(SELECT count(*) FROM {source} WHERE {condition}) AS {alias}"


def _json_map(count: str) -> str:
    entry = f"""'"' || fifth_hero_id || '":' || {count}"""
    return f"'{{' || string_agg({entry}, ',' ORDER BY fifth_hero_id::VARCHAR) || '}}'"


FIFTH_PICK_REPORT_SELECT = f"""
SELECT team_key,
    '{{"totals":' || {_json_map("games")} || ',"victories":' || {_json_map("wins")} || '}}'
        AS report
FROM (SELECT team_key, fifth_hero_id, {GAMES_AND_WINS} FROM picks GROUP BY ALL)
GROUP BY team_key"""

WIN_RATE_JOB = f"{_accepted_matches_sql('win_rate')} SELECT hero_id, {WIN_RATE_AGGREGATES} FROM hero_games GROUP BY 1"

FIFTH_PICK_JOB = f"""
{_accepted_matches_sql("fifth_pick")}, {ROSTERS_CTE}, {build_picks_cte("rosters")} {FIFTH_PICK_REPORT_SELECT}"""

PLAYER_COUNTS_JOB = f"""
{_accepted_matches_sql("players")} SELECT account_id, count(*) AS matches FROM counted GROUP BY 1"""

_UNIQUENESS_CHECK = f"""
per_id AS (SELECT count(*) AS lines FROM parsed WHERE sanity_reason IS NULL GROUP BY match_id)
SELECT *, duplicate_ids = 0 AS passed FROM (
    SELECT {_count_subquery("parsed", "sanity_reason IS NOT NULL", "malformed")},
        {_count_subquery("per_id", "lines > 1", "duplicate_ids")}
)"""

SANITY_CHECK_JOB = f"WITH {PARSED_CTES}, {_UNIQUENESS_CHECK}"

SANITY_CHECK = f"WITH {FEED_CTES}, {build_parsed_ctes('(SELECT line_text FROM first_copies)')}, {_UNIQUENESS_CHECK}"

WRITE_KEY_VALUE_TEXT = f"""
WITH {PLAYER_CTES} SELECT account_id, count(*) AS matches FROM counted GROUP BY 1"""

ALL_REPORTS_JOB = f"""
SELECT 'win_rate' AS job, hero_id::VARCHAR AS report_key, games, wins FROM ({WIN_RATE_JOB})
UNION ALL
SELECT 'players', account_id::VARCHAR, matches, NULL FROM ({PLAYER_COUNTS_JOB})
UNION ALL
SELECT * FROM (
    {_accepted_matches_sql("fifth_pick")}, {ROSTERS_CTE}, {build_picks_cte("rosters")}
    SELECT 'fifth_pick', team_key, {GAMES_AND_WINS} FROM picks GROUP BY team_key
)"""

WIN_RATE_COUNTERS = f"""
{_accepted_matches_sql("win_rate")}
SELECT {_count_subquery("parsed", "win_rate_reason IS NOT NULL", "malformed_match_lines")},
    {_count_subquery("numbered", "lobby_type = 4", "coop_bot_games")},
    {_count_subquery("numbered", "lobby_type = 2", "tournament_games")},
    {_count_subquery("seats", "lobby_type <> 4 AND leaver_status IS NULL", "bot_games")},
    {_count_subquery("seats", "lobby_type <> 4 AND leaver_status = 2", "abandoned_games")}"""

FIFTH_PICK_COUNTERS = f"""
{_accepted_matches_sql("fifth_pick")}
SELECT {_count_subquery("parsed", "fifth_pick_reason IS NOT NULL", "malformed_match_lines")},
    {_count_subquery("numbered", "lobby_type = 4", "coop_bot_games")},
    {_count_subquery("numbered", "lobby_type = 2", "tournament_games")},
    {_count_subquery("numbered", "lobby_type NOT IN (0, 2, 4)", "other_lobby_type")},
    {_count_subquery("seats", "lobby_type IN (0, 2) AND leaver_status IS NULL", "bot_games")},
    {_count_subquery("seats", "lobby_type IN (0, 2) AND leaver_status = 2", "abandoned_games")}"""

PLAYER_COUNTERS = f"""
{_accepted_matches_sql("players")}
SELECT {_count_subquery("parsed", "players_reason IS NOT NULL", "malformed_match_lines")},
    count(DISTINCT account_id) AS nonanonymous_player_total,
    count(*) AS nonanonymous_matches,
    count(DISTINCT row_no) FILTER (row_no NOT IN (SELECT row_no FROM seats WHERE from_first_bot))
        AS unique_nonanonymous_matches
FROM counted"""

PARSE_MATCHES = f"""
WITH {PARSED_CTES}
SELECT block_name, lobby_type, radiant_win, list_transform(players, lambda p:
    CASE WHEN p.kind = 'OBJECT' THEN struct_pack(
        player_slot := p.player_slot, hero_id := p.hero_id, leaver_status := p.leaver_status
    ) END) AS players
FROM parsed WHERE win_rate_reason IS NULL"""

CONVERT_ARCHIVE_TO_TABLE = f"""
WITH {PARSED_CTES}
SELECT block_name, match_id, match_seq_num, lobby_type, radiant_win,
    list_transform(players, lambda p: CASE WHEN p.kind = 'OBJECT' THEN struct_pack(
        account_id := p.account_id, player_slot := p.player_slot, hero_id := p.hero_id,
        leaver_status := p.leaver_status
    ) END) AS players
FROM parsed WHERE well_typed"""

QUARANTINE_MALFORMED_LINES = f"""
WITH {PARSED_CTES}
SELECT * FROM (
    SELECT block_name, line_text, unnest(['win_rate', 'fifth_pick', 'players', 'sanity']) AS job,
        unnest([win_rate_reason, fifth_pick_reason, players_reason, sanity_reason]) AS reason
    FROM parsed
) WHERE reason IS NOT NULL"""

QUARANTINE_MALFORMED = (
    f"SELECT * FROM ({QUARANTINE_MALFORMED_LINES}) WHERE job = 'win_rate'"
)
