"""DuckDB SQL equivalents of the plans in ``fivestack.plans.matches``."""

from fivestack.plans.common_sql import ROSTERS_CTE, PLAYER_CTES, build_picks_cte

_STATUS_FLAG_COLUMNS = (
    "leaver_status IS NULL AS is_bot, leaver_status IS NOT DISTINCT FROM 2 AS abandoned"
)

DROP_COOP_LOBBIES = "SELECT * FROM match_records WHERE lobby_type <> 4"

KEEP_PUBLIC_AND_TOURNAMENT = "SELECT * FROM match_records WHERE lobby_type IN (0, 2)"

PLAYERS_BEFORE_FIRST_BOT = f"""
WITH {PLAYER_CTES},
lengths AS (SELECT row_no, count(*) AS length FROM seats WHERE NOT from_first_bot GROUP BY 1)
SELECT * EXCLUDE (row_no, length, players), players[1:coalesce(length, 0)] AS players
FROM numbered LEFT JOIN lengths USING (row_no)"""

EXPLODE_PLAYERS = f"""
WITH {PLAYER_CTES} SELECT * EXCLUDE (row_no, is_present, side, won, from_first_bot) FROM seats"""

PLAYER_OUTCOMES = f"""
WITH {PLAYER_CTES} SELECT match_id, match_seq_num, player_pos, player_slot, side, won FROM seats"""

PLAYER_STATUS_FLAGS = f"""
WITH {PLAYER_CTES} SELECT match_id, match_seq_num, player_pos, leaver_status, {_STATUS_FLAG_COLUMNS} FROM seats"""

PLAYER_APPEARANCES = f"""
WITH {PLAYER_CTES}
SELECT match_id, match_seq_num, lobby_type, player_pos, account_id, player_slot, hero_id, side, won,
    {_STATUS_FLAG_COLUMNS}
FROM seats"""

IDENTIFIED_APPEARANCES = f"""
WITH {PLAYER_CTES} SELECT account_id, match_id, count(*) AS appearances FROM counted GROUP BY ALL"""

TEAM_ROSTERS = f"""
WITH {PLAYER_CTES}, {ROSTERS_CTE} SELECT match_id, match_seq_num, side, heroes, won FROM rosters"""

LEAVE_ONE_OUT = f"""
WITH {PLAYER_CTES}, {ROSTERS_CTE}, {build_picks_cte("rosters")}
SELECT match_id, team_key, fifth_hero_id, won FROM picks"""
