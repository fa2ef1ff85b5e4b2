"""Convert a chat service's event log to training text using only built-in DataFrame functions.

The log schema is ``(conv_id, turn, message_id, seq, kind, role, text)``. ``turn`` orders messages
within a conversation, ``message_id`` identifies a message within a turn, and ``seq`` orders a
message's events. The event kinds are:

    message     creates the message with a role and any initial text
    delta       appends a streamed chunk of text
    edit        replaces the text
    regenerate  discards the text; the new response may follow as deltas
    delete      removes the message, unless a later event above replaces its text

Messages are resolved independently and rendered in parts with a bounded number of turns, so no task
has to hold a whole conversation. ``format_log`` does both in one shuffle. Call ``resolve_messages``
and ``render_conversations`` separately to filter or store messages between the two steps.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fivestack.llm.frames import sanitized_text

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    If a role or text contains one of these markers or a ``reserved`` string, it is escaped with a
    backslash after its first character. Sequences that already look escaped get an extra backslash,
    which makes escaping reversible. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = self._controls()
        first_chars = {control[:1] for control in controls}
        for control in controls:
            is_prefix = sum(other.startswith(control) for other in controls) > 1
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"control string {control!r} could be misread next to another"
                )

    def _controls(self) -> list[str]:
        markers = [self.turn_start, self.role_end, self.turn_end]
        return markers + [
            control for control in self.reserved if control not in markers
        ]

    def _openers(self, backslashes: str) -> str:
        """Build a regex matching a control string's first character when ``backslashes`` follow."""
        patterns = (
            f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
            for c in self._controls()
        )
        return f"({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return F.regexp_replace(text, self._openers(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes added by ``escape``."""
        return F.regexp_replace(text, self._openers(r"\\++") + r"\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs."""

        def parse_turn(turn: Column) -> Column:
            body = F.substr(turn, F.lit(len(self.turn_start) + 1))
            role, text = (
                F.substring_index(body, self.role_end, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_learned(self, formatted: Column, loss_spans: Column) -> Column:
        """Return an array with the unescaped text of each loss span."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                F.substr(formatted, span["start"] + 1, span["length"])
            ),
        )


def part_of_turn(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the conversation ``part`` number for each row's ``turn``."""
    return F.floor(F.col("turn") / turns_per_part)


def resolve_messages(events_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the final state of each message as ``(conv_id, turn, message_id, role, text)``.

    Events may arrive out of order and are deduplicated. A null ``seq`` sorts first. Among events
    with the same ``seq``, deltas apply last and ties are broken by kind and text. The latest
    non-null role is used. Null text is treated as empty, and null keys are grouped like any other
    value. Events with a null or unknown kind are ignored, as are additional columns other than the
    grouping keys in ``extra_keys``. Empty input gives empty output.
    """
    group_keys = ["conv_id", *extra_keys, "turn", "message_id"]
    kind = F.col("kind")
    seq = F.coalesce(F.col("seq").cast("long"), F.lit(-(2**63)))
    event = F.struct(seq.alias("seq"), kind, sanitized_text().alias("text"))
    # The latest non-delta event supersedes everything before it, so all edits aggregate to one.
    histories_df = (
        events_df.filter(kind.isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
        .groupBy(group_keys)
        .agg(
            F.max(F.when(kind != DELTA, event)).alias("base"),
            F.sort_array(F.collect_set(F.when(kind == DELTA, event))).alias("deltas"),
            F.max(F.when(F.col("role").isNotNull(), F.struct(seq, "role")))[
                "role"
            ].alias("role"),
        )
    )
    base = F.col("base")
    active_deltas = F.filter(
        "deltas", lambda delta: base.isNull() | (delta["seq"] >= base["seq"])
    )
    text = F.concat_ws("", base["text"], active_deltas["text"])
    active_df = histories_df.filter(~base["kind"].eqNullSafe(DELETE))
    return active_df.select(*group_keys, "role", text.alias("text"))


def _render_parts(messages_df: DataFrame, template: ChatTemplate) -> DataFrame:
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(sanitized_text("role")),
        F.lit(template.role_end),
    )
    turns_df = messages_df.select(
        "conv_id",
        "part",
        "turn",
        "message_id",
        F.col("role").isin(list(template.learned_roles)).alias("is_learned"),
        header.alias("head"),
        template.escape(sanitized_text()).alias("body"),
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "message_id", "head", "body"
    )
    turn_text = F.concat("head", "body", F.lit(template.turn_end))
    end_offset = F.sum(F.length(turn_text)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    body_start = F.col("end") - len(template.turn_end) - F.length("body")
    span = F.struct(
        body_start.cast("int").alias("start"), F.length("body").alias("length")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", turn_text.alias("piece")))
    )["piece"]
    return (
        turns_df.withColumn("end", end_offset)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(sorted_turns, "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("is_learned"), span))).alias(
                "loss_spans"
            ),
        )
    )


def render_conversations(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the output of ``resolve_messages`` as ``(conv_id, part, formatted, loss_spans)``.

    Part n starts at turn ``n * turns_per_part``, so most conversations fit in one row, and the
    parts of a longer one can be concatenated. Messages with a null turn form a null part, which
    should be ordered last. Each span gives the zero-based ``start`` and the ``length``, in code
    points, of one message text that contributes to the training loss.

    Null roles and texts are treated as empty, and long texts are not truncated. Ties on turn and id
    are broken by role and text, and duplicates are all rendered. Other columns are ignored.
    """
    return _render_parts(
        messages_df.withColumn("part", part_of_turn(turns_per_part)), template
    )


def format_log(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Compute ``render_conversations(resolve_messages(events_df))`` with a single shuffle.

    The log is partitioned by conversation and part, and each task resolves and renders its own
    partition. If the log is mostly superseded edits or duplicate events, prefer the two separate
    calls, because ``resolve_messages`` drops those before its shuffle.
    """
    partitioned_df = events_df.withColumn(
        "part", part_of_turn(turns_per_part)
    ).repartition("conv_id", "part")
    return _render_parts(resolve_messages(partitioned_df, "part"), template)
