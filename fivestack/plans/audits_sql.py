"""DuckDB reference queries for ``fivestack.plans.audits``."""

from fivestack.plans.common_sql import (
    FEED_CTES,
    IS_IDENTIFIED,
    IN_RANGE,
    PARSED_CTES,
    PLAYER_CTES,
)

_BLOCK_NAME_PATTERN = r"^matches_([0-9]{1,18})-([0-9]{1,18})(\.gz)?$"

DUPLICATE_MATCH_IDS = f"""
WITH {PARSED_CTES}
SELECT match_id, count(*) AS occurrences, count(DISTINCT block_name) AS blocks,
    count(DISTINCT match_seq_num) AS seq_nums
FROM parsed WHERE match_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

BLOCK_AUDIT = f"""
WITH {PARSED_CTES},
bounded AS (
    SELECT block_name, match_seq_num AS number,
        TRY_CAST(regexp_extract(block_name, '{_BLOCK_NAME_PATTERN}', 1) AS BIGINT) AS start_seq,
        TRY_CAST(regexp_extract(block_name, '{_BLOCK_NAME_PATTERN}', 2) AS BIGINT) AS limit_seq
    FROM parsed
)
SELECT block_name, start_seq, limit_seq, count(*) AS line_count,
    count(*) - count(number) AS unnumbered, count(number) - count(DISTINCT number) AS repeats,
    min(number) AS min_seq, max(number) AS max_seq,
    CASE WHEN start_seq IS NOT NULL
        THEN count(*) FILTER (number < start_seq OR number >= limit_seq) END AS out_of_range
FROM bounded GROUP BY 1, 2, 3"""

BLOCK_OVERLAPS = f"""
WITH {PARSED_CTES},
holdings AS (
    SELECT *, count(*) OVER (PARTITION BY block_name) AS size
    FROM (SELECT DISTINCT block_name, match_id FROM parsed WHERE match_id IS NOT NULL)
)
SELECT a.block_name AS block_a, b.block_name AS block_b, count(*) AS shared_ids,
    count(*) / min(least(a.size, b.size)) AS share_of_smaller
FROM holdings a JOIN holdings b ON a.match_id = b.match_id AND a.block_name < b.block_name
GROUP BY 1, 2"""

SEQUENCE_GAPS = f"""
WITH {PARSED_CTES}
SELECT match_seq_num + 1 AS start_seq,
    lead(match_seq_num) OVER (ORDER BY match_seq_num) AS limit_seq, limit_seq - start_seq AS missing
FROM (SELECT DISTINCT match_seq_num FROM parsed WHERE match_seq_num IS NOT NULL)
QUALIFY missing > 0"""

LOST_FEED_PAGES = f"""
WITH {FEED_CTES},
sightings AS (
    SELECT match_seq_num, match_seq_num = max(match_seq_num) OVER (PARTITION BY page_id) AS is_last
    FROM feed
),
ends AS (SELECT match_seq_num + 1 AS resume_seq FROM sightings GROUP BY 1 HAVING bool_and(is_last))
SELECT resume_seq,
    (SELECT count(*) FROM feed_pages WHERE start_seq = resume_seq) AS failed_requests,
    resume_seq - 1 = (SELECT max(match_seq_num) FROM feed) AS end_of_history
FROM ends WHERE resume_seq NOT IN (SELECT start_seq FROM feed_pages JOIN feed USING (page_id))"""

FEED_REQUEST_STATS = f"""
WITH {FEED_CTES},
requests AS (
    SELECT *, date_diff('second', TIMESTAMP '1970-01-01', fetched_at) AS landed,
        CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END, '$.result.matches') = 'ARRAY'
            THEN (SELECT count(*) FROM feed WHERE page_id = feed_pages.page_id) END AS listed
    FROM feed_pages
)
SELECT fetched_at::DATE AS landing_date, count(*) AS requests,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS bad_status_pages,
    count(*) - count(listed) AS unreadable_pages, count(*) FILTER (listed = 0) AS empty_pages,
    coalesce(sum(listed), 0)::BIGINT AS matches,
    (max(landed) - min(landed)) / nullif(count(*) - 1, 0) AS mean_seconds_apart
FROM requests GROUP BY 1"""

CONFLICTING_FEED_COPIES = f"""
WITH {FEED_CTES}
SELECT match_seq_num, count(*) AS copies, count(DISTINCT json_normalize(line_text)) AS versions,
    min(page_id) AS first_page_id, max(page_id) AS last_page_id
FROM feed GROUP BY 1 HAVING versions > 1"""

RANGE_COVERAGE_AUDIT = f"""
WITH {FEED_CTES},
held AS (
    SELECT match_seq_num,
        (SELECT count(DISTINCT (start_seq, limit_seq)) FROM seq_ranges WHERE {IN_RANGE}) AS blocks
    FROM first_copies
)
SELECT match_seq_num - (match_seq_num % 1000000 + 1000000) % 1000000 AS start_seq,
    count(*) AS matches, count(*) FILTER (blocks = 0) AS unwanted,
    count(*) FILTER (blocks > 1) AS overlapped
FROM held GROUP BY 1 HAVING unwanted + overlapped > 0"""

JSON_FIELD_CENSUS = f"""
WITH {PARSED_CTES},
objects AS (
    SELECT 'match' AS scope, doc FROM parsed
    UNION ALL
    SELECT 'player', unnest(json_extract(doc, '$.players[*]')) FROM parsed
),
members AS (
    SELECT scope, doc, unnest(list_distinct(json_keys(doc))) AS field_name
    FROM objects WHERE json_type(doc) = 'OBJECT'
)
SELECT scope, field_name,
    CASE json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
        WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
    count(*) AS occurrences
FROM members GROUP BY ALL"""


def _audit_check_sql(name: str, source: str, condition: str) -> str:
    return f"SELECT match_id, match_seq_num, '{name}' AS problem FROM {source} WHERE {condition}"


def _duplicate_check_sql(name: str, field: str, condition: str) -> str:
    duplicate_filter = f"QUALIFY count(*) OVER (PARTITION BY row_no, {field}) > 1"
    return f"{_audit_check_sql(name, 'seats', condition)} {duplicate_filter}"


MATCH_SHAPE_AUDIT = f"""
WITH {PLAYER_CTES}
{_audit_check_sql("no_lobby", "numbered", "lobby_type IS NULL")}
UNION {_audit_check_sql("no_outcome", "numbered", "radiant_win IS NULL")}
UNION {_audit_check_sql("not_ten_players", "numbered", "len(players) IS DISTINCT FROM 10")}
UNION {_audit_check_sql("bad_slot", "seats", "coalesce(player_slot & ~128, -1) NOT BETWEEN 0 AND 4")}
UNION {_audit_check_sql("no_hero", "seats", "hero_id IS NULL OR hero_id < 1")}
UNION {_audit_check_sql("bot_marks_differ", "seats", "(account_id IS NULL) <> (leaver_status IS NULL)")}
UNION {_duplicate_check_sql("repeated_slot", "player_slot", "player_slot IS NOT NULL")}
UNION {_duplicate_check_sql("repeated_hero", "hero_id", "hero_id > 0")}
UNION {_duplicate_check_sql("repeated_account", "account_id", IS_IDENTIFIED)}"""

RECONCILE_FEED_ARCHIVE_STORE = f"""
WITH {PARSED_CTES}, {FEED_CTES},
sightings AS (
    SELECT match_seq_num AS number, 'feed' AS source FROM feed
    UNION SELECT match_seq_num, 'archive' FROM parsed WHERE match_seq_num IS NOT NULL
    UNION SELECT match_seq_num, 'store' FROM match_records
),
numbers AS (
    SELECT number, bool_or(source = 'feed') AS landed, bool_or(source = 'archive') AS archived,
        bool_or(source = 'store') AS loaded
    FROM sightings GROUP BY 1
)
SELECT number - (number % 1000000 + 1000000) % 1000000 AS start_seq,
    count(*) FILTER (landed) AS in_feed, count(*) FILTER (archived) AS in_archive,
    count(*) FILTER (loaded) AS in_store, count(*) FILTER (landed AND NOT archived) AS not_archived,
    count(*) FILTER (archived AND NOT loaded) AS not_stored
FROM numbers GROUP BY 1"""
