"""Tests for line validation under each parsing profile. All malformed lines are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fivestack.operators import audits, feed, parsing
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import line, make_page

MATCH_JSON_PREFIX = '{"match_id":7,"lobby_type":0,"radiant_win":true,"players":'
PLAYER_JSON = '{"account_id":1,"player_slot":0,"hero_id":1}'
OK = None
MISSING = "missing_field"
MISTYPED = "bad_type"

# Reject reasons per line for the win-rate, fifth-pick, players and sanity profiles, in that order.
EXPECTED_REJECT_REASONS = {
    **dict.fromkeys(
        ["", " \t", "null", "[]", "42", '"text"', f"[{MATCH_JSON_PREFIX}[]}}]"],
        ["not_object"] * 4,
    ),
    **dict.fromkeys(
        ["garbage", '{"match_id":7,"pla', "42 x", "[] []", "1,2"], ["bad_json"] * 4
    ),
    **dict.fromkeys(
        ["{'match_id':7}", '{"x":NaN}', '{"match_id":07}'], ["bad_json"] * 4
    ),
    **dict.fromkeys(['{"match_id":7,}', '{"match_id":"7","x":[1'], ["bad_json"] * 4),
    "{}": [MISSING] * 4,
    '{"Match_Id":7,"Lobby_Type":4}': [MISSING] * 4,
    '{"match_id":7,"lobby_type":4}': [OK, OK, MISSING, OK],
    '{"match_id":7,"lobby_type":1}': [MISSING, OK, MISSING, OK],
    '{"match_id":7,"lobby_type":4,"radiant_win":1}': [MISTYPED, MISTYPED, MISSING, OK],
    '{"match_id":7.0,"lobby_type":2147483648}': [MISTYPED] * 4,
    '{"match_id":7,"lobby_type":4,"_unreadable":"x"}': [OK, OK, MISSING, OK],
    MATCH_JSON_PREFIX + "5}": [MISTYPED, MISTYPED, MISTYPED, OK],
    MATCH_JSON_PREFIX + "null}": [MISSING, MISSING, MISSING, OK],
    MATCH_JSON_PREFIX + f"[{PLAYER_JSON},7]}}": [MISTYPED, MISTYPED, MISTYPED, OK],
    MATCH_JSON_PREFIX
    + '[{"account_id":1,"player_slot":5,"hero_id":1}]}': [OK, "bad_slot", OK, OK],
    MATCH_JSON_PREFIX
    + '[{"account_id":"1","player_slot":0,"hero_id":1}]}': [OK, OK, MISTYPED, OK],
    MATCH_JSON_PREFIX + '[{"account_id":null,"player_slot":0,"hero_id":1}]}': [OK] * 4,
    MATCH_JSON_PREFIX + "[]}": [OK] * 4,
    MATCH_JSON_PREFIX + "[]} junk": [OK] * 4,
    MATCH_JSON_PREFIX + f"[{PLAYER_JSON},{PLAYER_JSON}]}}": [OK] * 4,
    MATCH_JSON_PREFIX + "[null]}": [MISSING, MISSING, MISSING, OK],
    MATCH_JSON_PREFIX.replace("7", '"7"') + "[]}": [OK, OK, MISTYPED, MISTYPED],
}


@pytest.fixture
def edge_lines(table):
    return table("match_lines", [line(text) for text in EXPECTED_REJECT_REASONS])


@pytest.mark.parametrize(
    "place", range(4), ids=[p.name for p in parsing.REPORT_PROFILES]
)
def test_lines_are_accepted_or_rejected_with_expected_reason(edge_lines, place):
    profile = parsing.REPORT_PROFILES[place]
    expected = [
        (text, reasons[place])
        for text, reasons in EXPECTED_REJECT_REASONS.items()
        if reasons[place]
    ]
    rejected_df = parsing.quarantine_malformed(edge_lines, profile)
    assert_same_rows(rejected_df.select("line_text", "reason"), expected)
    # count() lets Spark prune every field; type mismatches must still be detected.
    assert rejected_df.count() == len(expected)
    assert parsing.parse_matches(edge_lines, profile).count() == len(
        EXPECTED_REJECT_REASONS
    ) - len(expected)


def test_shared_parse_validates_each_profile_independently(edge_lines):
    profiles = parsing.REPORT_PROFILES
    parsed_df = parsing.parse_lines(edge_lines, *profiles)
    expected = [
        (text, profile.name, reason)
        for text, reasons in EXPECTED_REJECT_REASONS.items()
        for profile, reason in zip(profiles, reasons)
        if reason
    ]
    assert_same_rows(
        parsing.select_rejected_lines(parsed_df, *profiles).drop("block_name"), expected
    )
    for index, profile in enumerate(profiles):
        flags_df = parsing.project_to_profile(parsed_df, profile).select("malformed")
        assert_same_rows(
            flags_df,
            [(bool(reasons[index]),) for reasons in EXPECTED_REJECT_REASONS.values()],
        )


def sanity_reason(text: str) -> str | None:
    body = text.strip(" \t")
    try:
        value, end = json.JSONDecoder().raw_decode(body)
    except ValueError:
        return "bad_json" if body else "not_object"
    if not isinstance(value, dict):
        return "not_object" if end == len(body) else "bad_json"
    match_id = value.get("match_id")
    if match_id is None:
        return MISSING
    return OK if type(match_id) is int and -(2**63) <= match_id < 2**63 else MISTYPED


JSON_STRINGS = st.text('{}"\\é7', max_size=4)
JSON_SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats(-9, 9) | JSON_STRINGS
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children)
    | st.dictionaries(st.sampled_from(["match_id", "x"]), children),
    max_leaves=5,
)
CORRUPTED_JSON = st.builds(
    lambda value, truncate_at, suffix: json.dumps(value)[:truncate_at] + suffix,
    JSON_VALUES | st.fixed_dictionaries({"x": JSON_VALUES, "match_id": JSON_VALUES}),
    st.none() | st.integers(-20, 20),
    st.text('{}[]",: 1', max_size=3),
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(CORRUPTED_JSON, min_size=60, max_size=60))
def test_reject_reasons_match_stdlib_json_parser(table, texts):
    lines_df = table("match_lines", list(map(line, texts)))
    rejected_df = parsing.quarantine_malformed(lines_df, parsing.SANITY).select(
        "line_text", "reason"
    )
    assert_same_rows(
        rejected_df,
        [(text, reason) for text in texts if (reason := sanity_reason(text))],
    )


def test_very_long_line_is_parsed_in_full(table):
    text = json.dumps({"notes": ["x" * 100] * 20_000, "match_id": 5})
    matches_df = parsing.parse_matches(
        table("match_lines", [line(text), line(text[:-1])])
    )
    assert collect_tuples(matches_df.select("match_id")) == [(5,)]


def test_field_census_counts_duplicate_keys_once(table):
    text = '{"a":1,"a":2,"\\u00e9":{"b":1,"b":2},"players":[{"c":"7","c":"8"},3,"{}"]}'
    assert_same_rows(
        audits.field_census(table("match_lines", [line(text)])),
        [
            ("match", "a", "number", 1),
            ("match", "é", "object", 1),
            ("match", "players", "array", 1),
            ("player", "c", "string", 1),
        ],
    )


def test_pages_yield_only_objects_with_numeric_seq_num_and_preserve_fields(table):
    valid_match = {
        "match_seq_num": 4,
        "match_id": "9",
        "name": "{x}\n",
        "ratio": 5.0,
        "more": [{}],
    }
    stringified_match = '{"match_seq_num":1}'
    elements = [
        stringified_match,
        None,
        [{"match_seq_num": 2}],
        {"match_seq_num": "3"},
        valid_match,
    ]
    escaped_body = '{"result":{"matches":["\\u007B\\"match_seq_num\\":5}"]}}'
    pages_df = table(
        "feed_pages", [make_page(1, elements), make_page(2, [], body=escaped_body)]
    )
    [(*ids, text)] = collect_tuples(feed.flatten_match_pages(pages_df))
    assert ids == [1, 4, 4, None] and text == json.dumps(
        valid_match, separators=(",", ":")
    )
    assert collect_tuples(feed.extract_feed_matches(pages_df)) == [(1, 4, 4)]
