"""Common table expressions shared by the DuckDB reference queries."""

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'


def _object_pattern(depth: int) -> str:
    """Build a regular expression that matches balanced braces nested up to ``depth`` levels."""
    inner = f"|{_object_pattern(depth - 1)}" if depth else ""
    return rf'\{{(?:[^{{}}"]|{_JSON_STRING_PATTERN}{inner})*\}}'


def json_integer(value: str, sql_type: str = "BIGINT") -> str:
    """Build SQL to cast an unquoted JSON integer, yielding NULL on overflow or any other value."""
    return (
        f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(CAST({value} AS VARCHAR) AS {sql_type}) END"
    )


def _is_present(value: str) -> str:
    return f"coalesce(json_type({value}), 'NULL') <> 'NULL'"


def _integer_fields(json_object: str, template: str, **types: str) -> str:
    """Build SQL to extract each named integer field, plus a ``bad_<name>`` type mismatch flag."""
    fields = {}
    for name, sql_type in types.items():
        value = f"json_extract({json_object}, '$.{name}')"
        fields[name] = json_integer(value, sql_type)
        fields[f"bad_{name}"] = f"{_is_present(value)} AND {fields[name]} IS NULL"
    return ", ".join(
        template.format(name=name, value=value) for name, value in fields.items()
    )


_MATCH_FIELDS = _integer_fields(
    "doc",
    "{value} AS {name}",
    match_id="BIGINT",
    match_seq_num="BIGINT",
    start_time="BIGINT",
    duration="INT",
    lobby_type="INT",
)
_PLAYER_FIELDS = _integer_fields(
    "p",
    "{name} := {value}",
    account_id="BIGINT",
    player_slot="INT",
    hero_id="INT",
    leaver_status="INT",
)


def any_player(condition: str) -> str:
    """Build a non-null predicate for whether any ``p`` in ``players`` satisfies ``condition``."""
    return f"coalesce(len(list_filter(players, lambda p: {condition})) > 0, false)"


IS_REGULAR_SLOT = "(p.player_slot BETWEEN 0 AND 4 OR p.player_slot BETWEEN 128 AND 132)"


def build_parsed_ctes(source: str) -> str:
    """Build the ``parsed`` CTE: each ``line_text`` with its fields and per-report reject reason."""
    return rf"""
heads AS (
    SELECT *, regexp_extract(line_text, '^[ \t\r\n]*({_object_pattern(6)})', 1) AS head
    FROM {source}
),
documents AS (SELECT *, CASE WHEN json_valid(head) THEN head::JSON END AS doc FROM heads),
fields AS (
    SELECT *, {_MATCH_FIELDS},
        CASE WHEN json_type(doc, '$.radiant_win') = 'BOOLEAN'
            THEN json_extract_string(doc, '$.radiant_win') = 'true' END AS radiant_win,
        coalesce(json_type(doc, '$.radiant_win'), 'NULL') NOT IN ('NULL', 'BOOLEAN') AS bad_outcome,
        CASE WHEN json_type(doc, '$.players') = 'ARRAY' THEN list_transform(
            json_extract(doc, '$.players[*]'),
            lambda p: struct_pack(kind := coalesce(json_type(p), 'NULL'), {_PLAYER_FIELDS})
        ) END AS players
    FROM documents
),
flags AS (
    SELECT *,
        CASE WHEN doc IS NOT NULL THEN NULL
            WHEN regexp_full_match(line_text, '\s*') OR json_valid(line_text) THEN 'not_object'
            ELSE 'bad_json' END AS unreadable,
        coalesce(json_type(doc, '$.players'), 'NULL') NOT IN ('NULL', 'ARRAY')
            OR {any_player("p.kind NOT IN ('NULL', 'OBJECT')")} AS bad_players,
        bad_lobby_type OR bad_outcome
            OR {any_player("p.bad_player_slot OR p.bad_hero_id OR p.bad_leaver_status")}
            AS bad_picks,
        {any_player("p.bad_account_id")} AS bad_accounts,
        radiant_win IS NULL OR players IS NULL
            OR {any_player("p.player_slot IS NULL OR p.hero_id IS NULL")} AS lacks_picks
    FROM fields
),
parsed AS (
    SELECT *,
        coalesce(unreadable, CASE WHEN bad_players OR bad_picks THEN 'bad_type'
            WHEN lobby_type IS NULL OR (lobby_type <> 4 AND lacks_picks) THEN 'missing_field'
            END) AS win_rate_reason,
        coalesce(unreadable, CASE WHEN bad_players OR bad_picks THEN 'bad_type'
            WHEN lobby_type IS NULL OR (lobby_type IN (0, 2) AND lacks_picks) THEN 'missing_field'
            WHEN lobby_type IN (0, 2) AND {any_player("NOT " + IS_REGULAR_SLOT)} THEN 'bad_slot'
            END) AS fifth_pick_reason,
        coalesce(unreadable, CASE WHEN bad_match_id OR bad_players OR bad_accounts THEN 'bad_type'
            WHEN match_id IS NULL OR players IS NULL OR {any_player("p.kind = 'NULL'")}
            THEN 'missing_field' END) AS players_reason,
        coalesce(unreadable, CASE WHEN bad_match_id THEN 'bad_type'
            WHEN match_id IS NULL THEN 'missing_field' END) AS sanity_reason,
        doc IS NOT NULL AND NOT
            (bad_match_id OR bad_match_seq_num OR bad_players OR bad_picks OR bad_accounts)
            AS well_typed
    FROM flags
)"""


PARSED_CTES = build_parsed_ctes("match_lines")

FEED_CTES = f"""
page_lists AS (
    SELECT page_id,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.result.matches[*]') AS elements
    FROM feed_pages
),
page_elements AS (
    SELECT page_id, (generate_subscripts(elements, 1) - 1)::INT AS match_pos, unnest(elements) AS e
    FROM page_lists
),
feed AS (
    SELECT page_id, match_pos, {json_integer("json_extract(e, '$.match_seq_num')")} AS match_seq_num,
        {json_integer("json_extract(e, '$.match_id')")} AS match_id, e::VARCHAR AS line_text
    FROM page_elements WHERE match_seq_num IS NOT NULL
),
first_copies AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY match_seq_num ORDER BY page_id, match_pos) = 1
)"""

IN_RANGE = "start_seq <= match_seq_num AND match_seq_num < limit_seq"
IS_IDENTIFIED = "account_id <> 4294967295"
HAS_START_TIME = "start_time > TIMESTAMP '1970-01-01'"
WEEK_START = "date_trunc('week', start_time)::DATE"
GAMES_AND_WINS = "count(*) AS games, count(*) FILTER (won) AS wins"
WIN_RATE_AGGREGATES = f"{GAMES_AND_WINS}, count(*) FILTER (won) / count(*) AS win_rate"


def build_player_ctes(source: str) -> str:
    """Build CTEs for ``source`` rows (``numbered``), their players (``seats``) and subsets."""
    return f"""
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {source}),
listed AS (
    SELECT row_no, match_id, match_seq_num, start_time, duration, lobby_type, radiant_win,
        (generate_subscripts(players, 1) - 1)::INT AS player_pos, unnest(players) AS player
    FROM numbered
),
seats AS (
    SELECT * EXCLUDE (player), player IS NOT NULL AS is_present, player.account_id AS account_id,
        player.player_slot AS player_slot, player.hero_id AS hero_id,
        player.leaver_status AS leaver_status,
        CASE player.player_slot & 128 WHEN 0 THEN 'radiant' WHEN 128 THEN 'dire' END AS side,
        ((player.player_slot & 128) = 0) = radiant_win AS won,
        bool_or(player.account_id IS NULL) OVER (PARTITION BY row_no ORDER BY player_pos)
            AS from_first_bot
    FROM listed
),
counted AS (SELECT * FROM seats WHERE NOT from_first_bot AND {IS_IDENTIFIED}),
decided AS (SELECT * FROM seats WHERE lobby_type <> 4 AND won IS NOT NULL),
hero_games AS (SELECT * FROM decided WHERE hero_id IS NOT NULL)"""


PLAYER_CTES = build_player_ctes("match_records")

ROSTERS_CTE = f"""
rosters AS (
    SELECT row_no, match_id, match_seq_num, start_time, side, (base = 0) = radiant_win AS won,
        list_sort(list_transform(range(5), lambda i: coalesce(
            list_filter(players, lambda p: p.player_slot = base + i)[-1].hero_id, 0))) AS heroes
    FROM numbered, (VALUES ('radiant', 0), ('dire', 128)) AS sides(side, base)
    WHERE lobby_type IN (0, 2) AND radiant_win IS NOT NULL AND players IS NOT NULL
        AND NOT {any_player("p.hero_id IS NULL OR p.player_slot IS NULL OR NOT " + IS_REGULAR_SLOT)}
)"""

TEAM_CTES = """
teams AS (
    SELECT row_no, lobby_type, start_time, side, won, list(hero_id ORDER BY hero_id) AS heroes
    FROM seats
    WHERE lobby_type IN (0, 2) AND radiant_win IS NOT NULL
        AND (player_slot BETWEEN 0 AND 4 OR player_slot BETWEEN 128 AND 132)
    GROUP BY ALL HAVING count(*) = 5 AND count(DISTINCT hero_id) FILTER (hero_id > 0) = 5
),
members AS (SELECT row_no, side, won, unnest(heroes) AS hero_id FROM teams)"""


def build_picks_cte(source: str) -> str:
    """Build the ``picks`` CTE: five rows per side in ``source``, one per hero as the fifth pick."""
    return f"""
picks AS (
    SELECT *, heroes[place] AS fifth_hero_id,
        list_filter(heroes, lambda hero, i: i <> place) AS teammates,
        array_to_string(list_filter(heroes, lambda hero, i: i <> place), '.') AS team_key
    FROM {source}, range(1, 6) AS places(place)
)"""
