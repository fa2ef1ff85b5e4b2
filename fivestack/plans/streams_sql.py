"""DuckDB SQL queries that reproduce the final results of ``fivestack.plans.streams``."""

from fivestack.plans.archiving_sql import RANGE_PROGRESS
from fivestack.plans.common_sql import FEED_CTES, PARSED_CTES, PLAYER_CTES, json_integer
from fivestack.plans.heroes_sql import FIFTH_PICK_COUNTS
from fivestack.plans.reports_sql import WIN_RATE_JOB

STREAM_HERO_WIN_RATE = WIN_RATE_JOB

STREAM_USUAL_FIFTH_PICK = f"""
SELECT team_key, (sum(games) OVER (PARTITION BY team_key))::BIGINT AS key_games, fifth_hero_id,
    games, wins
FROM ({FIFTH_PICK_COUNTS})
QUALIFY row_number() OVER (PARTITION BY team_key ORDER BY games DESC, fifth_hero_id) = 1"""

STREAM_PLAYER_COUNTS = f"""
WITH {PLAYER_CTES}
SELECT account_id, count(*) AS matches, min(match_seq_num) AS first_seq,
    max(match_seq_num) AS last_seq
FROM counted GROUP BY 1"""

STREAM_DUPLICATE_ALERTS = f"""
WITH {PARSED_CTES}
SELECT match_id, row_number() OVER (PARTITION BY match_id) AS occurrence
FROM parsed WHERE match_id IS NOT NULL QUALIFY occurrence > 1"""

STREAM_HOURLY_LOBBY_COUNTS = f"""
WITH {FEED_CTES},
starts AS (
    SELECT match_seq_num, {json_integer("json_extract(line_text, '$.start_time')")} AS started,
        {json_integer("json_extract(line_text, '$.lobby_type')", "INT")} AS lobby_type
    FROM feed
)
SELECT make_timestamp((started - started % 3600) * 1000000) AS hour_start,
    CASE lobby_type WHEN 0 THEN 'public' WHEN 2 THEN 'tournament' WHEN 4 THEN 'coop'
        ELSE 'other' END AS lobby,
    count(DISTINCT match_seq_num) AS matches
FROM starts WHERE lobby_type IS NOT NULL AND started BETWEEN 1 AND 4000000000 GROUP BY ALL"""

STREAM_RANGE_PROGRESS = (
    f"SELECT range_ord, matches, next_seq, complete FROM ({RANGE_PROGRESS})"
)
