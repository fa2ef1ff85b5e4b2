"""Match record constants and input table schemas.

Timestamps are UTC values stored as TIMESTAMP_NTZ, so results don't depend on the session time zone.
"""

# Values of lobby_type. Any other value is classified as an "other" lobby.
PUBLIC_LOBBY = 0
TOURNAMENT_LOBBY = 2
COOP_LOBBY = 4

# Values of player_slot. DIRE_BIT is set for Dire slots and unset for Radiant slots.
DIRE_BIT = 128
RADIANT_SLOTS = (0, 1, 2, 3, 4)
DIRE_SLOTS = (128, 129, 130, 131, 132)
SLOTS = RADIANT_SLOTS + DIRE_SLOTS
TEAM_SIZE = 5

# Special values: anonymous player (account_id), abandonment (leaver_status), no pick (hero_id).
ANONYMOUS_ACCOUNT = 4294967295
ABANDONED_STATUS = 2
NO_HERO = 0

# SQL types of the match JSON fields. start_time is in epoch seconds.
JSON_FIELD_TYPES = {
    "match_id": "BIGINT",
    "match_seq_num": "BIGINT",
    "start_time": "BIGINT",
    "duration": "INT",
    "lobby_type": "INT",
    "radiant_win": "BOOLEAN",
    "account_id": "BIGINT",
    "player_slot": "INT",
    "hero_id": "INT",
    "leaver_status": "INT",
}
PLAYER_FIELDS = ("account_id", "player_slot", "hero_id", "leaver_status")


def json_fields_ddl(*field_names: str) -> str:
    """Return the DDL schema string for the given JSON fields."""
    return ", ".join(f"{name} {JSON_FIELD_TYPES[name]}" for name in field_names)


MATCH_LINES_SCHEMA = "block_name STRING, line_text STRING"
MATCH_RECORDS_SCHEMA = (
    "match_id BIGINT, match_seq_num BIGINT, start_time TIMESTAMP_NTZ, duration INT, "
    f"lobby_type INT, radiant_win BOOLEAN, players ARRAY<STRUCT<{json_fields_ddl(*PLAYER_FIELDS)}>>"
)
FEED_PAGES_SCHEMA = "page_id BIGINT, start_seq BIGINT, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
SEQ_RANGES_SCHEMA = "range_ord BIGINT, start_seq BIGINT, limit_seq BIGINT"
HERO_NAMES_SCHEMA = "hero_id BIGINT, hero_name STRING"
