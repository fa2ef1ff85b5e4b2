"""DuckDB reference queries for ``fivestack.plans.archiving``.

Where ``line_text`` comes from the feed, the JSON is equivalent but may be serialized differently.
"""

from fivestack.plans.common_sql import (
    FEED_CTES,
    GAMES_AND_WINS,
    IN_RANGE,
    PARSED_CTES,
    WIN_RATE_AGGREGATES,
    ROSTERS_CTE,
    PLAYER_CTES,
    build_parsed_ctes,
    build_picks_cte,
    build_player_ctes,
)

FLATTEN_FEED_PAGES = f"""
WITH {FEED_CTES}
SELECT page_id, match_pos, match_seq_num, match_id,
    row_number() OVER (PARTITION BY match_seq_num ORDER BY page_id, match_pos) = 1 AS first_copy,
    line_text
FROM feed"""

FLATTEN_MATCH_PAGES = f"WITH {FEED_CTES} SELECT * FROM feed"

ONCE_PER_SEQ = f"WITH {FEED_CTES} SELECT * FROM first_copies"

SELECT_SEQ_RANGES = f"""
WITH {FEED_CTES}
SELECT range_ord, start_seq, limit_seq, page_id, match_pos, match_seq_num
FROM seq_ranges JOIN feed ON {IN_RANGE}"""

RANGE_PROGRESS = f"""
WITH {FEED_CTES}
SELECT *, bool_and(complete) OVER (ORDER BY range_ord) AS checkpointed FROM (
    SELECT range_ord, start_seq, limit_seq, count(match_seq_num) AS matches,
        coalesce(max(match_seq_num) + 1, start_seq) AS next_seq,
        coalesce((SELECT max(match_seq_num) FROM feed) >= limit_seq, false) AS complete
    FROM seq_ranges LEFT JOIN first_copies ON {IN_RANGE} GROUP BY range_ord, start_seq, limit_seq
)"""

PENDING_RANGES = f"""
SELECT range_ord, start_seq, limit_seq FROM ({RANGE_PROGRESS}) WHERE NOT checkpointed"""

ARCHIVE_RANGES_JOB = f"""
WITH {FEED_CTES}
SELECT start_seq, limit_seq, match_seq_num, match_id, line_text
FROM (SELECT DISTINCT start_seq, limit_seq FROM seq_ranges) JOIN first_copies ON {IN_RANGE}"""


def _archive_run_sql(ranges: str, seq_nums: str) -> str:
    return f"""
    SELECT *, bool_and(complete) OVER (ORDER BY range_ord) AS finished,
        coalesce(bool_and(complete) OVER (
            ORDER BY range_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS reached
    FROM (
        SELECT range_ord, start_seq, limit_seq,
            (SELECT count(DISTINCT match_seq_num) FROM {seq_nums} WHERE {IN_RANGE}) AS matches,
            EXISTS (SELECT 1 FROM {seq_nums} WHERE match_seq_num >= limit_seq) AS complete
        FROM {ranges}
    )"""


ARCHIVE_RESUME_JOB = f"""
WITH {FEED_CTES},
early AS (
    SELECT match_seq_num FROM feed JOIN feed_pages USING (page_id)
    WHERE fetched_at < TIMESTAMP '2024-07-05'
),
one AS ({_archive_run_sql("seq_ranges", "early")}),
two AS ({_archive_run_sql("one WHERE NOT finished", "feed")})
SELECT range_ord, CASE WHEN one.finished THEN 1 WHEN two.finished THEN 2 END AS finished_in_run,
    CASE WHEN two.reached THEN two.matches WHEN one.reached THEN one.matches ELSE 0 END AS matches
FROM one LEFT JOIN two USING (range_ord)"""

FEED_TO_WIN_RATE_JOB = f"""
WITH {FEED_CTES},
archived AS (
    SELECT line_text FROM first_copies WHERE EXISTS (SELECT 1 FROM seq_ranges WHERE {IN_RANGE})
),
{build_parsed_ctes("archived")}, {build_player_ctes("parsed WHERE win_rate_reason IS NULL")}
SELECT hero_id, {WIN_RATE_AGGREGATES} FROM hero_games GROUP BY 1"""

COMPACT_ARCHIVE = f"""
WITH {PARSED_CTES}
SELECT match_id, match_seq_num, match_seq_num - match_seq_num % 1000000 AS start_seq,
    start_seq + 1000000 AS limit_seq, line_text
FROM parsed WHERE match_id IS NOT NULL AND match_seq_num >= 0
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY match_seq_num DESC, line_text) = 1"""

WRITE_RANGE_BLOCKS = """
SELECT match_seq_num - (match_seq_num % 1000000 + 1000000) % 1000000 AS start_seq,
    start_seq + 1000000 AS limit_seq, match_id, match_seq_num, lobby_type, radiant_win, players
FROM match_records"""

UPSERT_MATCH_STORE = f"""
WITH {PARSED_CTES},
versions AS (
    SELECT match_id, match_seq_num, start_time, duration, lobby_type, radiant_win,
        len(players)::INT AS player_count, false AS incoming
    FROM match_records
    UNION ALL
    SELECT match_id, match_seq_num, make_timestamp(start_time * 1000000), duration, lobby_type,
        radiant_win, len(players)::INT, true
    FROM parsed
    WHERE well_typed AND NOT bad_start_time AND NOT bad_duration
        AND coalesce(start_time, 0) BETWEEN -62135596800 AND 253402300799
        AND match_id IS NOT NULL AND match_seq_num IS NOT NULL
)
SELECT * EXCLUDE (incoming), CASE WHEN bool_and(incoming) OVER (PARTITION BY match_id)
    THEN 'inserted' WHEN incoming THEN 'updated' ELSE 'kept' END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY match_seq_num DESC, incoming DESC,
    start_time DESC NULLS LAST, duration DESC NULLS LAST, lobby_type DESC NULLS LAST,
    radiant_win DESC NULLS LAST, player_count DESC NULLS LAST) = 1"""

MERGE_FIFTH_PICK_TALLIES = f"""
WITH {PLAYER_CTES}, {ROSTERS_CTE}, {build_picks_cte("rosters")}
SELECT team_key, fifth_hero_id, {GAMES_AND_WINS},
    count(*) FILTER (start_time >= TIMESTAMP '2024-03-04') AS added_games
FROM picks GROUP BY ALL"""

ARCHIVE_INVENTORY_JOB = f"""
WITH progress AS ({RANGE_PROGRESS}),
states AS (
    SELECT *, CASE WHEN checkpointed THEN if(matches > 0, 'filled', 'empty')
        WHEN range_ord = min(range_ord) FILTER (NOT checkpointed) OVER () THEN 'stopped'
        ELSE 'not_reached' END AS state
    FROM progress
)
SELECT range_ord, start_seq, limit_seq, state,
    CASE WHEN bool_or(state <> 'not_reached') OVER (PARTITION BY start_seq, limit_seq)
        THEN matches END AS line_count,
    CASE WHEN state = 'stopped' THEN next_seq END AS next_seq
FROM states"""

DOWNLOAD_PLAN_JOB = f"""
WITH {FEED_CTES},
spans AS (
    SELECT start_seq AS low, limit_seq::HUGEINT AS high, true AS is_wish FROM seq_ranges
    UNION ALL
    SELECT start_seq, max(match_seq_num)::HUGEINT + 1, false
    FROM feed JOIN feed_pages USING (page_id) GROUP BY page_id, start_seq
),
cuts AS (SELECT low AS cut FROM spans UNION SELECT high FROM spans),
stretches AS (SELECT cut, lead(cut) OVER (ORDER BY cut) - cut AS size FROM cuts),
unfetched AS (
    SELECT cut, size, sum(size) OVER (ORDER BY cut) - size AS earlier, sum(size) OVER () AS total
    FROM stretches JOIN spans ON low <= cut AND cut < high
    GROUP BY cut, size HAVING bool_and(is_wish)
),
shares AS (
    SELECT collector, cut - earlier AS shift,
        greatest(earlier, (total * collector + 3) // 4) AS first_rank,
        least(earlier + size, (total * (collector + 1) + 3) // 4) AS limit_rank
    FROM unfetched, range(4) AS collectors(collector)
)
SELECT collector::INT AS collector, (shift + min(first_rank))::BIGINT AS start_seq,
    (shift + max(limit_rank))::BIGINT AS limit_seq, sum(limit_rank - first_rank)::BIGINT AS numbers
FROM shares WHERE first_rank < limit_rank GROUP BY collector, shift"""
