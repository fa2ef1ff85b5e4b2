"""DuckDB SQL equivalents of the plans in ``fivestack.plans.models`` that need no model fitting."""

from fivestack.plans.common_sql import (
    GAMES_AND_WINS,
    IS_IDENTIFIED,
    PLAYER_CTES,
    TEAM_CTES,
    build_picks_cte,
)

SIMILAR_HEROES_BY_PLAYERS = f"""
WITH {PLAYER_CTES},
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY hero_id) AS size
    FROM (SELECT DISTINCT account_id, hero_id FROM seats WHERE {IS_IDENTIFIED} AND hero_id > 0)
),
pairs AS (
    SELECT a.hero_id, b.hero_id AS similar_hero_id, count(*) AS shared_accounts,
        count(*) / (min(a.size + b.size) - count(*)) AS similarity
    FROM audiences a JOIN audiences b USING (account_id) WHERE a.hero_id <> b.hero_id GROUP BY ALL
)
SELECT hero_id,
    (row_number() OVER (PARTITION BY hero_id ORDER BY similarity DESC, similar_hero_id))::INT
        AS similarity_rank,
    similar_hero_id, shared_accounts, similarity
FROM pairs QUALIFY similarity_rank <= 5"""

FIFTH_PICK_FROM_PAIR_RECORDS = f"""
WITH {PLAYER_CTES}, {TEAM_CTES}, {build_picks_cte("teams")},
pairs AS (
    SELECT a.hero_id AS teammate, b.hero_id AS candidate, {GAMES_AND_WINS}
    FROM members a JOIN members b USING (row_no, side, won) GROUP BY ALL
),
options AS (
    SELECT team_key, candidate, unnest(teammates) AS teammate
    FROM (SELECT DISTINCT team_key, teammates FROM picks), (SELECT DISTINCT candidate FROM pairs)
    WHERE NOT list_contains(teammates, candidate)
),
best AS (
    SELECT team_key, candidate AS fifth_hero_id, coalesce(sum(games), 0)::BIGINT AS pair_games,
        coalesce(sum(wins), 0)::BIGINT AS pair_wins, (pair_wins + 10) / (pair_games + 20) AS score
    FROM options LEFT JOIN pairs USING (teammate, candidate) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY team_key ORDER BY score DESC, candidate) = 1
)
SELECT *, EXISTS (
    SELECT 1 FROM picks WHERE team_key = best.team_key AND fifth_hero_id = best.fifth_hero_id
) AS observed
FROM best"""
