"""DuckDB SQL equivalents of the plans in ``fivestack.plans.heroes``."""

from fivestack.plans.common_sql import (
    HAS_START_TIME,
    GAMES_AND_WINS,
    WIN_RATE_AGGREGATES,
    ROSTERS_CTE,
    PLAYER_CTES,
    TEAM_CTES,
    WEEK_START,
    build_picks_cte,
)
from fivestack.plans.reports_sql import FIFTH_PICK_REPORT_SELECT

HERO_WIN_RATE = f"WITH {PLAYER_CTES} SELECT hero_id, {WIN_RATE_AGGREGATES} FROM hero_games GROUP BY 1"

HERO_RANKING_WITH_NAMES = f"""
WITH bounded AS (
    SELECT hero_id::BIGINT AS hero_id, games, wins, win_rate, CASE WHEN wins = 0 THEN 0 ELSE
        (win_rate + z * z / (2 * games)
            - z * sqrt(win_rate * (1 - win_rate) / games + z * z / (4 * games * games)))
        / (1 + z * z / games) END AS lower_bound
    FROM ({HERO_WIN_RATE}), (SELECT 1.96::DOUBLE AS z)
),
ranked AS (
    SELECT *, (row_number() OVER (ORDER BY lower_bound DESC, hero_id))::INT AS hero_rank
    FROM bounded
)
SELECT hero_id, hero_name, coalesce(games, 0) AS games, coalesce(wins, 0) AS wins, win_rate,
    lower_bound, hero_rank
FROM hero_names FULL JOIN ranked USING (hero_id)"""

HERO_WIN_RATE_CLEAN_GAMES = f"""
WITH {PLAYER_CTES},
latest AS (
    SELECT row_no FROM numbered
    QUALIFY match_seq_num = max(match_seq_num) OVER (PARTITION BY match_id)
),
clean AS (
    SELECT row_no FROM seats WHERE lobby_type = 0 GROUP BY 1
    HAVING count(*) = 10 AND count(*) FILTER (
        account_id IS NOT NULL AND won IS NOT NULL AND hero_id > 0 AND leaver_status <> 2) = 10
)
SELECT hero_id, count(DISTINCT match_id) AS games, count(DISTINCT match_id) FILTER (won) AS wins,
    wins / games AS win_rate
FROM seats JOIN latest USING (row_no) JOIN clean USING (row_no) GROUP BY 1"""

HERO_WIN_RATE_BY_LOBBY_AND_SIDE = f"""
WITH {PLAYER_CTES},
named AS (
    SELECT hero_id, side AS own_side, won,
        CASE lobby_type WHEN 0 THEN 'public' WHEN 2 THEN 'tournament' ELSE 'other' END AS own_lobby
    FROM hero_games
)
SELECT hero_id, coalesce(own_lobby, 'all') AS lobby, coalesce(own_side, 'all') AS side, {WIN_RATE_AGGREGATES}
FROM named GROUP BY hero_id, CUBE (own_lobby, own_side)"""

HERO_WEEKLY_TREND = f"""
WITH {PLAYER_CTES},
weekly AS (
    SELECT hero_id, {WEEK_START} AS week_start, {WIN_RATE_AGGREGATES} FROM hero_games WHERE {HAS_START_TIME} GROUP BY ALL
)
SELECT *, games / sum(games) OVER (PARTITION BY week_start) AS pick_share,
    (SELECT win_rate FROM weekly WHERE hero_id = w.hero_id AND week_start = w.week_start - 7)
        AS previous_win_rate,
    (SELECT sum(wins) / sum(games) FROM weekly
        WHERE hero_id = w.hero_id AND week_start BETWEEN w.week_start - 21 AND w.week_start)
        AS four_week_win_rate
FROM weekly w"""

HERO_PAIR_SYNERGY = f"""
WITH {PLAYER_CTES}, {TEAM_CTES},
own AS (SELECT hero_id, {WIN_RATE_AGGREGATES} FROM members GROUP BY 1),
pairs AS (
    SELECT a.hero_id AS hero_a, b.hero_id AS hero_b, {WIN_RATE_AGGREGATES}
    FROM members a JOIN members b USING (row_no, side, won) WHERE a.hero_id < b.hero_id GROUP BY ALL
)
SELECT pairs.*, pairs.win_rate / nullif((a.win_rate + b.win_rate) / 2, 0) AS lift
FROM pairs JOIN own a ON a.hero_id = hero_a JOIN own b ON b.hero_id = hero_b"""

HERO_MATCHUPS = f"""
WITH {PLAYER_CTES}, {TEAM_CTES},
meetings AS (
    SELECT a.hero_id, b.hero_id AS opponent_id, a.won FROM members a JOIN members b USING (row_no)
    WHERE a.side <> b.side AND a.hero_id <> b.hero_id
)
SELECT hero_id, opponent_id, {WIN_RATE_AGGREGATES} FROM meetings GROUP BY ALL"""

ABANDONMENT_IMPACT = """
SELECT lobby_type,
    len(list_filter(players, lambda p: p.leaver_status = 2 AND p.player_slot & 128 = 0))::INT
        AS radiant_abandons,
    len(list_filter(players, lambda p: p.leaver_status = 2 AND p.player_slot & 128 = 128))::INT
        AS dire_abandons,
    count(*) AS matches, count(*) FILTER (radiant_win) AS radiant_wins,
    radiant_wins / matches AS radiant_win_rate
FROM match_records WHERE lobby_type IS NOT NULL AND radiant_win IS NOT NULL AND players IS NOT NULL
GROUP BY 1, 2, 3"""

TOP_LINEUPS = f"""
WITH {PLAYER_CTES}, {TEAM_CTES},
records AS (
    SELECT lobby_type, array_to_string(heroes, '.') AS lineup, {WIN_RATE_AGGREGATES} FROM teams GROUP BY ALL
)
SELECT lobby_type,
    (row_number() OVER (PARTITION BY lobby_type ORDER BY games DESC, wins DESC, lineup))::INT
        AS lineup_rank,
    lineup, games, wins, win_rate
FROM records QUALIFY lineup_rank <= 100"""

FIFTH_PICK_COUNTS = f"""
WITH {PLAYER_CTES}, {ROSTERS_CTE}, {build_picks_cte("rosters")}
SELECT team_key, fifth_hero_id, {GAMES_AND_WINS} FROM picks GROUP BY ALL"""

FIFTH_PICK_REPORT = f"WITH {PLAYER_CTES}, {ROSTERS_CTE}, {build_picks_cte('rosters')} {FIFTH_PICK_REPORT_SELECT}"

BEST_FIFTH_PICKS = f"""
WITH {PLAYER_CTES}, {TEAM_CTES}, {build_picks_cte("teams")},
records AS (SELECT team_key, fifth_hero_id, {WIN_RATE_AGGREGATES} FROM picks GROUP BY ALL HAVING games >= 3)
SELECT team_key, (row_number() OVER (
        PARTITION BY team_key ORDER BY win_rate DESC, games DESC, fifth_hero_id))::INT AS pick_rank,
    fifth_hero_id, games, wins, win_rate
FROM records QUALIFY pick_rank <= 3"""

FIFTH_PICK_BACKTEST = f"""
WITH {PLAYER_CTES}, {TEAM_CTES}, {build_picks_cte("teams")},
records AS (
    SELECT team_key, fifth_hero_id AS advised, {WIN_RATE_AGGREGATES} FROM picks
    WHERE start_time < TIMESTAMP '2024-03-04' GROUP BY ALL HAVING games >= 3
),
advice AS (
    SELECT team_key, advised FROM records QUALIFY row_number() OVER (
        PARTITION BY team_key ORDER BY win_rate DESC, games DESC, advised) = 1
)
SELECT CASE WHEN advised IS NULL THEN 'no_advice' WHEN advised = fifth_hero_id THEN 'followed'
    ELSE 'ignored' END AS verdict, count(*) AS cases, count(*) FILTER (won) AS wins,
    wins / cases AS win_rate
FROM picks LEFT JOIN advice USING (team_key) WHERE start_time >= TIMESTAMP '2024-03-04'
GROUP BY 1"""

FREQUENT_HERO_SET_RULES = f"""
WITH {PLAYER_CTES}, {TEAM_CTES},
subsets AS (
    SELECT list_filter(heroes, lambda hero, i: (mask >> (i - 1)) & 1 = 1) AS members,
        {GAMES_AND_WINS}
    FROM teams, range(1, 32) AS masks(mask) GROUP BY 1
),
rules AS (
    SELECT *, unnest(members) AS hero_id FROM subsets, (SELECT count(*) AS n FROM teams)
    WHERE len(members) > 1 AND games >= 2 AND games >= n / 500
)
SELECT array_to_string(given.members, '.') AS given_heroes, hero_id, rules.games, rules.wins,
    rules.games / given.games AS confidence, confidence / (single.games / n) AS lift
FROM rules
JOIN subsets given ON given.members = list_filter(rules.members, lambda hero: hero <> hero_id)
JOIN subsets single ON single.members = [hero_id]"""
