"""DuckDB SQL equivalents of the plans in ``fivestack.plans.leagues``."""

from fivestack.plans.common_sql import GAMES_AND_WINS, PARSED_CTES, json_integer

_LATEST_CTES = f"""{PARSED_CTES},
latest AS (
    SELECT * FROM parsed WHERE match_id IS NOT NULL AND match_seq_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY match_seq_num DESC, line_text) = 1
)"""


def _normalize_team_name(field: str) -> str:
    return rf"""CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN trim(regexp_replace(
        nfc_normalize(json_extract_string(doc, '$.{field}')), '[ \t\r\n]+', ' ', 'g'), ' ') END"""


LEAGUE_STANDINGS_JOB = f"""
WITH {_LATEST_CTES},
named AS (
    SELECT {json_integer("json_extract(doc, '$.leagueid')")} AS league_id, radiant_win,
        {_normalize_team_name("radiant_name")} AS radiant, {_normalize_team_name("dire_name")} AS dire
    FROM latest WHERE lobby_type = 2
),
sides AS (
    SELECT league_id, radiant AS team_name, dire AS opponent, radiant_win AS won FROM named
    UNION ALL SELECT league_id, dire, radiant, NOT radiant_win FROM named
)
SELECT *, (rank() OVER (PARTITION BY league_id ORDER BY wins DESC, games))::INT AS standing FROM (
    SELECT league_id, team_name, {GAMES_AND_WINS}, count(DISTINCT opponent) AS opponents FROM sides
    WHERE league_id IS NOT NULL AND won IS NOT NULL
        AND team_name <> '' AND opponent NOT IN ('', team_name)
    GROUP BY league_id, team_name
)"""

TOURNAMENT_PICK_BAN_RATES = f"""
WITH {_LATEST_CTES},
drafts AS (
    SELECT list_transform(players, lambda p: p.hero_id) AS picked, list_transform(
        list_filter(json_extract(doc, '$.picks_bans[*]'),
            lambda t: json_extract(t, '$.is_pick')::VARCHAR = 'false'),
        lambda t: {json_integer("json_extract(t, '$.hero_id')", "INT")}) AS banned
    FROM latest
    WHERE lobby_type = 2 AND players IS NOT NULL AND json_type(doc, '$.picks_bans') = 'ARRAY'
)
SELECT hero_id, count(*) FILTER (list_contains(picked, hero_id)) AS picks,
    count(*) FILTER (list_contains(banned, hero_id)) AS bans, count(*) AS contested,
    count(*) / (SELECT count(*) FROM drafts) AS contest_rate
FROM (SELECT *, unnest(list_distinct(picked || banned)) AS hero_id FROM drafts)
WHERE hero_id > 0 GROUP BY hero_id"""

PEAK_CONCURRENT_MATCHES = f"""
WITH {_LATEST_CTES},
spans AS MATERIALIZED (
    SELECT match_id, {json_integer("json_extract(doc, '$.cluster')")} AS cluster_id, start_time,
        start_time::HUGEINT + duration AS end_time
    FROM latest WHERE start_time BETWEEN 1 AND 4000000000 AND duration > 0
),
loads AS (
    SELECT own.cluster_id, make_timestamp(own.start_time * 1000000) AS start, count(*) AS running
    FROM spans own JOIN spans other ON own.cluster_id = other.cluster_id
        AND other.start_time <= own.start_time AND own.start_time < other.end_time
    GROUP BY own.match_id, own.cluster_id, own.start_time
)
SELECT cluster_id, start::DATE AS play_date, count(*) AS matches, max(running) AS peak_matches,
    first(start ORDER BY running DESC, start) AS peak_at
FROM loads GROUP BY ALL"""
