"""Builders for small test inputs. All matches and malformed text are synthetic."""

import gzip
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fivestack.schema import ANONYMOUS_ACCOUNT, DIRE_SLOTS, RADIANT_SLOTS

EPOCH = datetime(1970, 1, 1)

_PLAYER_STRUCT = pa.struct(
    {
        "account_id": pa.int64(),
        "player_slot": pa.int32(),
        "hero_id": pa.int32(),
        "leaver_status": pa.int32(),
    }
)
SCHEMAS = {
    "match_lines": {"block_name": pa.string(), "line_text": pa.string()},
    "match_records": {
        "match_id": pa.int64(),
        "match_seq_num": pa.int64(),
        "start_time": pa.timestamp("us"),
        "duration": pa.int32(),
        "lobby_type": pa.int32(),
        "radiant_win": pa.bool_(),
        "players": pa.list_(_PLAYER_STRUCT),
    },
    "feed_pages": {
        "page_id": pa.int64(),
        "start_seq": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    },
    "seq_ranges": {
        "range_ord": pa.int64(),
        "start_seq": pa.int64(),
        "limit_seq": pa.int64(),
    },
    "hero_names": {"hero_id": pa.int64(), "hero_name": pa.string()},
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def write_table(path: Path, table_name: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_dataset(folder: Path, **rows: list[dict]) -> str:
    """Write all five input tables as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def write_blocks(folder: Path, lines: list[dict]) -> str:
    """Write archive lines as one text file per block, gzipped if the name ends in ``.gz``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in {row["block_name"] for row in lines}:
        text = "".join(
            f"{row['line_text']}\n" for row in lines if row["block_name"] == name
        )
        content = (
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        (folder / name).write_bytes(content)
    return str(folder)


def read_rows(dataset: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{dataset}/{table_name}.parquet").to_pylist()


def match(
    match_id, radiant=(1, 2, 3, 4, 5), dire=(20, 21, 22, 23, 24), accounts=(), **fields
):
    """Build a public match won by Radiant. ``accounts`` fill the first slots; None means a bot."""
    picks = [*zip(RADIANT_SLOTS, radiant), *zip(DIRE_SLOTS, dire)]
    account_ids = [*accounts, *[ANONYMOUS_ACCOUNT] * len(picks)]
    players = [
        {
            "account_id": account,
            "player_slot": slot,
            "hero_id": hero,
            "leaver_status": None if account is None else 0,
        }
        for account, (slot, hero) in zip(account_ids, picks)
    ]
    return {
        "match_id": match_id,
        "match_seq_num": match_id,
        "start_time": datetime(2024, 2, 1),
        "duration": 1800,
        "lobby_type": 0,
        "radiant_win": True,
        "players": players,
        **fields,
    }


def to_feed_json(value):
    """Convert a record to the feed format: timestamps as epoch seconds, null fields omitted."""
    if isinstance(value, dict):
        return {
            key: to_feed_json(item) for key, item in value.items() if item is not None
        }
    if isinstance(value, list):
        return [to_feed_json(item) for item in value]
    if isinstance(value, datetime):
        return int((value - EPOCH).total_seconds())
    return value


def line(record, block_name="matches_0-100.gz") -> dict:
    text = record if isinstance(record, str) else json.dumps(to_feed_json(record))
    return {"block_name": block_name, "line_text": text}


def make_page(page_id, matches, start_seq=0, **fields) -> dict:
    """Build a ``feed_pages`` row whose response body contains ``matches``."""
    return {
        "page_id": page_id,
        "start_seq": start_seq,
        "fetched_at": datetime(2024, 7, 1),
        "http_status": 200,
        "body": json.dumps({"result": {"status": 1, "matches": to_feed_json(matches)}}),
        **fields,
    }


def ranges(*bounds) -> list[dict]:
    return [
        {"range_ord": ordinal, "start_seq": start, "limit_seq": limit}
        for ordinal, (start, limit) in enumerate(bounds)
    ]


_INVALID_VALUES = [
    "7",
    "",
    1.5,
    3.0,
    True,
    [],
    [1],
    {},
    {"match_id": 5},
    2**31,
    2**63,
    None,
]
_MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "[]",
    "42",
    '"text"',
    "oops",
    "{}",
    "[{}]",
    "42 x",
    "{'a':1}",
]
_BLOCK_NAMES = [
    "matches_0-40000000.gz",
    "matches_30000000-90000000",
    "matches_007-8.gz",
    "matches_1-2.gz.bak",
    "matches_1234567890123456789-5.gz",
    "Zürich dump (2).gz",
]


def _make_adversarial_match(rng: random.Random, index: int) -> dict:
    heroes = rng.sample([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 100], 10)
    if rng.random() < 0.4:
        heroes[:5] = [1, 2, 3, 10, rng.choice([4, 9, 11, 100])]
    base_id = rng.randrange(8) * 6
    accounts = [
        rng.choice([base_id + rng.randrange(7), ANONYMOUS_ACCOUNT]) for _ in range(10)
    ]
    for special_id, probability in ((3_000_000_000, 0.33), (-1, 0.05), (None, 0.15)):
        if rng.random() < probability:
            accounts[rng.randrange(10)] = special_id
    record = match(
        rng.choice([7, 2**33 + index, 2**33 + index, 2**33 + rng.randrange(50)]),
        heroes[:5],
        heroes[5:],
        accounts,
        match_seq_num=rng.randrange(-2, 6) * 2**24 + rng.randrange(-40, 40),
        start_time=datetime(2024, 2, 25, 23)
        + timedelta(
            weeks=rng.choice([0, 1, 2, 5]), minutes=10 * rng.randrange(-140, 60)
        ),
        duration=rng.choice([0, 600, 600, 1200, 1800, 1801, 7200, -5]),
        lobby_type=rng.choice([0] * 12 + [2, 4, 1, -1]),
        radiant_win=rng.random() < 0.55,
    )
    players = record["players"]
    for field, values in (
        ("leaver_status", [2, 2, 2, 1, None]),
        ("player_slot", [0, 128, 5, 133, 256, -1, None]),
        ("hero_id", [0, 1, -3, None]),
    ):
        while rng.random() < (0.3 if field == "leaver_status" else 0.1):
            rng.choice(players)[field] = rng.choice(values)
    if rng.random() < 0.3:
        rng.shuffle(players)
    if rng.random() < 0.12:
        edge_cases = [
            None,
            [],
            players[:3],
            players + players[:2],
            [*players[:4], None, *players[4:]],
        ]
        record["players"] = rng.choice(edge_cases)
    if rng.random() < 0.1:
        record[rng.choice(["start_time", "duration", "lobby_type", "radiant_win"])] = (
            None
        )
    if rng.random() < 0.03:
        record["start_time"] = EPOCH
    return record


def _make_adversarial_json(rng: random.Random, record: dict) -> dict:
    document = to_feed_json(record) | {
        "radiant_name": rng.choice(['{a "b"}', "é\\", "x\ny", ""])
    }
    if rng.random() < 0.25:
        target = rng.choice([document, *filter(None, document.get("players", [])[:1])])
        target[rng.choice(list(target))] = rng.choice(_INVALID_VALUES)
    elif rng.random() < 0.05:
        document["Match_Id"] = document.pop("match_id")
    elif rng.random() < 0.05 and document.get("players"):
        document["players"].append(rng.choice([7, "x", []]))
    return document


def _make_adversarial_line(rng: random.Random, record: dict) -> dict:
    text = json.dumps(
        _make_adversarial_json(rng, record), ensure_ascii=rng.random() < 0.5
    )
    if rng.random() < 0.2:
        truncated = text[: rng.randrange(len(text))]
        text = rng.choice(
            [truncated, f"\t{text} ", f"{text} EOF", text + text, f"[{text}]"]
        )
    return line(text, rng.choice(_BLOCK_NAMES))


def _make_adversarial_pages(rng: random.Random, records: list[dict]) -> list[dict]:
    records = sorted(records, key=lambda record: record["match_seq_num"])
    pages = []
    for start in [*range(0, len(records), 6), *rng.sample(range(len(records)), 15)]:
        matches = [
            _make_adversarial_json(rng, record) for record in records[start : start + 6]
        ]
        if rng.random() < 0.3:
            matches.insert(1, rng.choice([None, 7, [], "x", '{"match_seq_num": 99}']))
        body = json.dumps(
            {"result": {"matches": matches}}, indent=rng.choice([None, 1])
        )
        if rng.random() < 0.2:
            failures = [
                None,
                "",
                "<html>",
                '{"result":{"status":8}}',
                '{"result":{"matches":[]}}',
            ]
            body = rng.choice(
                [*failures, body[:-1], body + " x", body + body, f"[{body}]"]
            )
        pages.append(
            make_page(
                rng.randrange(1000) * 1000 + len(pages),
                [],
                start_seq=records[start - 1]["match_seq_num"] + 1,
                fetched_at=datetime(2024, 7, 1)
                + timedelta(hours=start / 2, days=rng.randrange(2)),
                http_status=rng.choice([200, 200, 200, 503, None]),
                body=body,
            )
        )
    return pages


def make_adversarial_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build tables with low-cardinality heroes, accounts and IDs to force ties and duplicates."""
    rng = random.Random(seed)
    records = [_make_adversarial_match(rng, index) for index in range(900)]
    lines = [_make_adversarial_line(rng, record) for record in records[300:]] + list(
        map(line, _MALFORMED_LINES)
    )
    width = 2**24
    bounds = [
        (-width, 10),
        (5, 5),
        (0, width),
        (30, 0),
        (width - 9, width + 9),
        (0, 4 * width),
    ]
    bounds += [(0, width), (-(2**62), 2**62), (2 * width, 3 * width)]
    names = [(1, "Ann"), (2, "Ann"), (3, None), (4, " Żmij "), (77, "Never played")]
    return {
        "match_records": records[:600] + rng.choices(records[:600], k=60),
        "match_lines": lines + rng.choices(lines, k=60),
        "feed_pages": _make_adversarial_pages(rng, records[500:]),
        "seq_ranges": ranges(*bounds),
        "hero_names": [{"hero_id": hero, "hero_name": name} for hero, name in names],
    }
