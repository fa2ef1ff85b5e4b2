"""DuckDB SQL equivalents of the ``fivestack.plans.players`` plans with fully specified results."""

from fivestack.plans.common_sql import (
    HAS_START_TIME,
    GAMES_AND_WINS,
    IS_IDENTIFIED,
    WIN_RATE_AGGREGATES,
    PLAYER_CTES,
    WEEK_START,
)

_RESULTS = f"""
results AS (SELECT DISTINCT account_id, match_seq_num, won FROM decided WHERE {IS_IDENTIFIED})"""

_LINKS = f"""
identified AS (SELECT * FROM seats WHERE {IS_IDENTIFIED}),
links AS (
    SELECT a.account_id AS account_a, b.account_id AS account_b,
        count(DISTINCT a.match_id) AS matches, count(DISTINCT a.match_id) FILTER (a.won) AS wins
    FROM identified a JOIN identified b USING (row_no, side) WHERE a.account_id < b.account_id
    GROUP BY ALL HAVING matches >= 3
)"""


def _floor_power_of_two(count: str) -> str:
    return f"(1::BIGINT << (length(bin({count})) - 1))"


PLAYER_MATCH_COUNTS = (
    f"WITH {PLAYER_CTES} SELECT account_id, count(*) AS matches FROM counted GROUP BY 1"
)

PLAYER_PROFILES = f"""
WITH {PLAYER_CTES},
plays AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, hero_id) AS plays FROM seats
    WHERE {IS_IDENTIFIED}
)
SELECT account_id, {GAMES_AND_WINS}, count(*) FILTER (leaver_status = 2) AS abandons,
    count(DISTINCT hero_id) FILTER (hero_id > 0) AS heroes,
    first(hero_id ORDER BY plays DESC, hero_id) FILTER (hero_id > 0) AS top_hero_id,
    min(start_time) FILTER ({HAS_START_TIME}) AS first_played,
    max(start_time) FILTER ({HAS_START_TIME}) AS last_played
FROM plays GROUP BY 1"""

PLAYER_ACTIVITY_HISTOGRAM = f"""
SELECT {_floor_power_of_two("matches")} AS min_matches, count(*) AS accounts,
    sum(matches)::BIGINT AS appearances,
    sum(sum(matches)) OVER (ORDER BY min_matches DESC) / sum(sum(matches)) OVER ()
        AS share_at_or_above
FROM ({PLAYER_MATCH_COUNTS}) GROUP BY 1"""

FIRST_BOT_UNDERCOUNT = f"""
WITH {PLAYER_CTES}
SELECT account_id, count(*) FILTER (NOT from_first_bot) AS counted,
    count(*) FILTER (from_first_bot) AS hidden
FROM seats WHERE {IS_IDENTIFIED} GROUP BY 1 HAVING hidden > 0"""

WEEKLY_PLAYER_POPULATION = f"""
WITH {PLAYER_CTES},
weeks AS (
    SELECT row_no, {WEEK_START} AS week_start, lobby_type FROM numbered
    WHERE {HAS_START_TIME} AND lobby_type IS NOT NULL
)
SELECT week_start, weeks.lobby_type, count(DISTINCT row_no) AS matches,
    count(*) FILTER (is_present AND account_id IS NULL) AS bot_seats,
    count(*) FILTER (account_id = 4294967295) AS anonymous_seats,
    count(*) FILTER ({IS_IDENTIFIED}) AS identified_seats,
    count(DISTINCT account_id) FILTER ({IS_IDENTIFIED}) AS accounts
FROM weeks LEFT JOIN seats USING (row_no) GROUP BY 1, 2"""

TOP_PLAYERS_PER_HERO = f"""
WITH {PLAYER_CTES},
records AS (
    SELECT hero_id, account_id, {GAMES_AND_WINS} FROM hero_games WHERE {IS_IDENTIFIED} GROUP BY ALL
)
SELECT hero_id,
    (row_number() OVER (PARTITION BY hero_id ORDER BY wins DESC, games, account_id))::INT
        AS player_rank,
    account_id, games, wins
FROM records QUALIFY player_rank <= 10"""

PLAYER_RETENTION_COHORTS = f"""
WITH {PLAYER_CTES},
active AS (SELECT DISTINCT account_id, {WEEK_START} AS week FROM seats WHERE {IS_IDENTIFIED} AND {HAS_START_TIME}),
joined AS (SELECT account_id, min(week) AS cohort_week FROM active GROUP BY 1),
cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM joined GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_accounts,
    cohort_size, count(*) / cohort_size AS retention
FROM active JOIN joined USING (account_id) JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 4"""

PLAYER_STREAKS = f"""
WITH {PLAYER_CTES}, {_RESULTS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY match_seq_num, won) AS place,
        row_number() OVER (PARTITION BY account_id, won ORDER BY match_seq_num) AS place_in_kind
    FROM results
),
runs AS (
    SELECT account_id, won, count(*) AS length, max(place) AS last_place
    FROM placed GROUP BY account_id, won, place - place_in_kind
)
SELECT account_id, sum(length)::BIGINT AS games,
    coalesce(max(length) FILTER (won), 0) AS longest_win_streak,
    coalesce(max(length) FILTER (NOT won), 0) AS longest_loss_streak,
    arg_max(CASE WHEN won THEN length ELSE -length END, last_place) AS current_streak
FROM runs GROUP BY 1"""

PLAYER_SESSIONS = f"""
WITH {PLAYER_CTES},
spans AS (
    SELECT DISTINCT account_id, match_id, start_time, start_time + to_seconds(duration) AS end_time
    FROM seats WHERE {IS_IDENTIFIED} AND {HAS_START_TIME} AND duration >= 0
),
marked AS (
    SELECT *, start_time > INTERVAL 1800 SECOND + max(end_time) OVER (
        PARTITION BY account_id ORDER BY start_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM spans
),
sittings AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY start_time) AS sitting
    FROM marked
)
SELECT account_id, min(start_time) AS session_start, max(end_time) AS session_end,
    count(DISTINCT match_id) AS matches
FROM sittings GROUP BY account_id, sitting"""

HERO_EXPERIENCE_CURVE = f"""
WITH {PLAYER_CTES},
practised AS (
    SELECT *, rank() OVER (PARTITION BY account_id, hero_id ORDER BY match_seq_num) AS ordinal
    FROM (
        SELECT DISTINCT account_id, hero_id, match_seq_num, won FROM decided
        WHERE {IS_IDENTIFIED} AND hero_id > 0
    )
)
SELECT hero_id, {_floor_power_of_two("ordinal")} AS min_ordinal, {WIN_RATE_AGGREGATES} FROM practised GROUP BY ALL"""

MATCH_SKILL_TAGS = f"""
WITH {PLAYER_CTES}, {_RESULTS},
forms AS (
    SELECT DISTINCT account_id, match_seq_num,
        (count(*) FILTER (won) OVER earlier + 5) / (count(*) OVER earlier + 10) AS form
    FROM results WINDOW earlier AS (
        PARTITION BY account_id ORDER BY match_seq_num
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
entries AS (SELECT DISTINCT match_id, match_seq_num, account_id FROM decided WHERE {IS_IDENTIFIED}),
used AS (
    SELECT DISTINCT match_id, match_seq_num FROM match_records
    WHERE lobby_type <> 4 AND radiant_win IS NOT NULL
)
SELECT match_id, match_seq_num, count(form) AS accounts, avg(form) AS skill,
    CASE WHEN skill IS NULL THEN 'unknown' WHEN round(skill, 6) >= 0.55 THEN 'high'
        WHEN round(skill, 6) <= 0.45 THEN 'low' ELSE 'normal' END AS skill_tag
FROM used LEFT JOIN entries USING (match_id, match_seq_num)
LEFT JOIN forms USING (account_id, match_seq_num) GROUP BY 1, 2"""

REGULAR_TEAMMATES = f"WITH {PLAYER_CTES}, {_LINKS} SELECT * FROM links"

PREMADE_PARTY_IMPACT = f"""
WITH RECURSIVE {PLAYER_CTES}, {_LINKS},
judged AS (
    SELECT row_no, won, account_id FROM seats WHERE lobby_type = 0 AND won IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no) = 10
        AND count(*) OVER (PARTITION BY row_no, won) = 5
),
reach AS (
    SELECT row_no, won, account_id AS origin, account_id FROM judged
    UNION
    SELECT row_no, won, origin, mate.account_id
    FROM reach JOIN judged mate USING (row_no, won)
    JOIN links ON account_a = least(reach.account_id, mate.account_id)
        AND account_b = greatest(reach.account_id, mate.account_id)
),
parties AS (
    SELECT row_no, won, max(size)::INT AS party_size
    FROM (SELECT row_no, won, count(*) AS size FROM reach GROUP BY row_no, won, origin) GROUP BY ALL
)
SELECT party_size, opposing_party_size, {WIN_RATE_AGGREGATES} FROM (
    SELECT own.*, other.party_size AS opposing_party_size
    FROM parties own JOIN parties other ON own.row_no = other.row_no AND own.won <> other.won
) GROUP BY party_size, opposing_party_size"""
