"""Test resolving chat events into messages and rendering them reversibly, on synthetic turns."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fivestack.llm import chat
from fivestack.session import scoped_settings
from tests.compare import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import create_df

KEYS_SCHEMA = "conv_id BIGINT, turn BIGINT, message_id INT"
EVENTS_SCHEMA = f"{KEYS_SCHEMA}, seq BIGINT, kind STRING, role STRING, text STRING"
MESSAGES_SCHEMA = f"{KEYS_SCHEMA}, role STRING, text STRING"
EVENT_KINDS = [chat.MESSAGE, chat.EDIT, chat.REGENERATE, chat.DELETE] + [chat.DELTA] * 5


def replay_events(events) -> list[tuple]:
    texts, roles, deleted = {}, {}, {}
    for conv_id, turn, message_id, _, kind, role, text in events:
        key = conv_id, turn, message_id
        roles[key] = role or roles.get(key)
        texts[key] = (texts.get(key, "") if kind == chat.DELTA else "") + (text or "")
        if kind != chat.DELTA:
            deleted[key] = kind == chat.DELETE
    return [
        (*key, roles[key], text) for key, text in texts.items() if not deleted.get(key)
    ]


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng = random.Random(1)
    keys = [
        (conv_id, turn, n)
        for conv_id in (1, None)
        for turn in (*range(20), None)
        for n in (0, 1)
    ]
    events = [
        (
            *rng.choice(keys),
            seq,
            rng.choice(EVENT_KINDS),
            rng.choice(["user", "tool", None]),
            text,
        )
        for seq, text in enumerate(rng.choices(["a", "b ", "é", "", None], k=800))
    ]
    unknown_events = [(1, 0, 0, 999, kind, "x", "x") for kind in ("typing", None)]
    delivered_events = events + events[::3] + unknown_events
    rng.shuffle(delivered_events)
    events_df = create_df(
        spark, f"{EVENTS_SCHEMA}, base INT", [(*event, 1) for event in delivered_events]
    )
    assert_same_rows(chat.resolve_messages(events_df), replay_events(events))


def test_format_log_shuffles_once_and_partitions_long_conversations(spark):
    rng = random.Random(3)
    keys = [(1, turn, 0) for turn in range(-5, 200)] + [
        (None, 0, 0),
        (2, None, 0),
        (2, None, 1),
    ]
    events = [
        (
            *rng.choice(keys),
            seq,
            rng.choice(EVENT_KINDS),
            rng.choice(["assistant", None]),
            text,
            "x",
        )
        for seq, text in enumerate(rng.choices(["a", "</s>", "é", "", None], k=2000))
    ]
    events_df = create_df(spark, f"{EVENTS_SCHEMA}, part STRING", events + events[::3])
    formatted_df = chat.format_log(events_df, turns_per_part=4)
    two_step_df = chat.render_conversations(
        chat.resolve_messages(events_df), turns_per_part=4
    )
    assert get_physical_plan(formatted_df).count("Exchange hashpartitioning") == 1
    assert sorted(formatted_df.collect(), key=repr) == sorted(
        two_step_df.collect(), key=repr
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = collect_tuples(
            formatted_df.where("conv_id = 1").select(F.spark_partition_id())
        )
    assert len(set(partition_ids)) > 4


def test_resolves_tied_and_null_sequence_numbers(spark):
    events = [(None, "delta", "lost"), (5, "delta", "z"), (5, "delta", "y")]
    events += [(5, "edit", "A"), (5, "edit", "B")]
    events_df = create_df(
        spark,
        EVENTS_SCHEMA,
        [(1, 0, 0, seq, kind, None, text) for seq, kind, text in events],
    )
    assert collect_tuples(chat.resolve_messages(events_df)) == [(1, 0, 0, None, "Byz")]


def test_renders_conversation_with_loss_spans(spark):
    rows = [
        (1, 1, 0, "assistant", "😀 </s>"),
        (1, 0, 0, "user", "a<b\\"),
        (1, 2, 0, None, None),
    ]
    rendered_df = chat.render_conversations(
        create_df(
            spark, f"{MESSAGES_SCHEMA}, part STRING", [(*row, "x") for row in rows]
        )
    )
    expected_text = (
        "<s>user<|sep|>a<b\\</s><s>assistant<|sep|>😀 <\\/s></s><s><|sep|></s>"
    )
    assert collect_tuples(rendered_df) == [
        (1, 0, expected_text, [{"start": 41, "length": 7}])
    ]


@pytest.mark.parametrize(
    "template", [chat.ChatTemplate(), chat.ChatTemplate("[INST]", "[/INST]", "</s>\n")]
)
def test_rendering_prevents_delimiter_injection_and_round_trips(spark, template):
    rng = random.Random(2)
    fragments = ["</s>", "</s>\n", "<s>", "<|sep|>", "[INST]", "[/INST]"]
    fragments += ["<", "[", "\\", "/s>", "INST]", "$1😀"]
    roles = ["assistant", "assistant", "user", "assistant<|sep|>", ""]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(600)]
    turns = [(rng.choice(roles), text) for text in texts]
    turns += [("assistant", "<" + "\\" * 200_000 + "/s>")]
    rows = [(1, turn, 0, *message) for turn, message in enumerate(turns)]
    rendered_df = chat.render_conversations(
        create_df(spark, MESSAGES_SCHEMA, rows + rows[-1:]), template, turns_per_part=50
    )
    formatted_col = F.col("formatted")
    parsed_cols = template.read_turns(formatted_col), template.read_learned(
        formatted_col, F.col("loss_spans")
    )
    parts = sorted(rendered_df.select("part", *parsed_cols).collect())
    turns += turns[-1:]
    assert (
        len(parts) == 13
        and [tuple(turn) for part in parts for turn in part[1]] == turns
    )
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert [text for part in parts for text in part[2]] == assistant_texts


@pytest.mark.parametrize("turn_end", ["", "$", "<s>x", "<|sep|>", "<a<", "<\\e>"])
def test_rejects_ambiguous_template(turn_end):
    with pytest.raises(ValueError):
        chat.ChatTemplate(turn_end=turn_end)


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert (
        chat.render_conversations(
            chat.resolve_messages(create_df(spark, EVENTS_SCHEMA, []))
        ).count()
        == 0
    )
    assert chat.format_log(create_df(spark, EVENTS_SCHEMA, [])).count() == 0
    events_df = create_df(
        spark, EVENTS_SCHEMA, [(1, None, 0, 0, chat.MESSAGE, "user", "hi")]
    )
    rendered_df = chat.render_conversations(chat.resolve_messages(events_df))
    assert collect_tuples(rendered_df) == [(1, None, "<s>user<|sep|>hi</s>", [])]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(rendered_df))
