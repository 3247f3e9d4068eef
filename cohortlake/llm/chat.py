"""Chat formatting: validate turn order with a role state machine and render turns into segments with a template."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    expr,
    lag,
    lit,
    max_by,
    replace,
    row_number,
    struct,
    when,
)

# The state is the previous turn's role. This sentinel precedes the first turn and cannot collide with a role.
START_STATE = None


@dataclass(frozen=True)
class ChatTemplate:
    """Declarative definition of a chat format.

    A turn is rendered as ``turn_start``, its role, ``role_end``, its text and ``turn_end``. Text from
    ``trained_roles`` contributes to the loss, as does their ``turn_end`` if ``train_on_end`` is set. ``transitions``
    maps each state to the roles allowed next. A conversation is complete if it ends in one of the ``final_states``.

    Every control token must start with ``control_prefix``. Within roles and text, ``escape`` is doubled and is also
    inserted into that prefix, which prevents control token injection and keeps the escaping reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    control_prefix: str = "<|"
    escape: str = "\\"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False
    final_states: tuple[str, ...] = ("assistant",)
    transitions: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            START_STATE: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("tool", "assistant"),
        }
    )

    def __post_init__(self) -> None:
        prefix = self.control_prefix
        if (
            len(self.escape) != 1
            or len(prefix) < 2
            or len({*prefix, self.escape}) != len(prefix) + 1
        ):
            raise ValueError(
                "the escape must be one character, and the control prefix two or more different others"
            )
        markers = [
            self.turn_start,
            self.turn_end,
            *([] if self.role_end == "\n" else [self.role_end]),
        ]
        if not all(marker.startswith(prefix) for marker in markers):
            raise ValueError(
                "the markers must start with the control prefix; only a role may end at a line break"
            )


class Turn(NamedTuple):
    """A turn parsed from formatted text."""

    role: str
    text: str


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    stretch_turns: int | None = 1024,
) -> DataFrame:
    """Format and validate each turn, given rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``position`` is the turn's zero-based index in its conversation. ``segments`` are structs of ``text`` and a ``loss``
    flag that concatenate to the formatted conversation. ``in_order`` flags a valid transition and ``may_end`` flags a
    final state. After an invalid transition, the state machine resumes from that turn's role, so each error is
    reported once. No turns are dropped; the caller decides how to handle invalid conversations.

    Text is shuffled once, in chunks of ``stretch_turns`` turn numbers, to spread very large conversations across
    tasks. Callers that need each conversation in a single task anyway can pass ``None`` to avoid a second shuffle.

    A null role or text is treated as empty, null turn numbers sort last, and ties are broken by role, then text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces an empty result.
    """
    role = col("step.role")
    transition_checks = [
        col("state").eqNullSafe(state) & role.isin(*roles)
        for state, roles in template.transitions.items()
    ]
    is_trained = role.isin(*template.trained_roles)
    escaped_role = replace(
        _escape(role, template), lit("\n"), lit(template.escape + "\n")
    )
    segments = [
        (
            concat(lit(template.turn_start), escaped_role, lit(template.role_end)),
            lit(False),
        ),
        (_escape(col("text"), template), is_trained),
        (lit(template.turn_end), is_trained & lit(template.train_on_end)),
    ]
    return _with_states(turns, stretch_turns).select(
        "conv_id",
        "position",
        role,
        array_contains(array(*transition_checks), True).alias("in_order"),
        role.isin(*template.final_states).alias("may_end"),
        array(
            *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
        ).alias("segments"),
    )


def validate_conversations(formatted_turns: DataFrame) -> DataFrame:
    """Summarize ``format_turns`` output per conversation: ``n_turns``, ``first_fault`` position and ``complete``."""
    return formatted_turns.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        F.min(when(~col("in_order"), col("position"))).alias("first_fault"),
        max_by("may_end", "position").alias("complete"),
    )


def parse_turns(
    formatted_text: str, template: ChatTemplate = ChatTemplate()
) -> list[Turn]:
    """Parse formatted text into turns using only the template's markers."""
    turn_start, role_end, turn_end = map(
        re.escape, (template.turn_start, template.role_end, template.turn_end)
    )
    escape = re.escape(template.escape)
    matches = re.findall(
        rf"{turn_start}((?:{escape}.|[^{escape}])*?){role_end}(.*?){turn_end}",
        formatted_text,
        re.DOTALL,
    )
    return [
        Turn(unescape(role, template), unescape(text, template))
        for role, text in matches
    ]


def unescape(text: str, template: ChatTemplate = ChatTemplate()) -> str:
    """Restore an escaped role or text to its original value."""
    return re.sub(f"{re.escape(template.escape)}(.)", r"\1", text, flags=re.DOTALL)


def _escape(text: Column, template: ChatTemplate) -> Column:
    prefix = template.control_prefix
    escape = template.escape
    escaped = replace(text, lit(escape), lit(2 * escape))
    return replace(escaped, lit(prefix), lit(prefix[0] + escape + prefix[1:]))


def _with_states(turns: DataFrame, stretch_turns: int | None) -> DataFrame:
    """Add each turn's ``position`` and incoming ``state`` (the previous turn's role).

    Chunks are sorted independently. Each then continues from the turn count and last role of the preceding chunks.
    """
    chunk_key = f"struct(conv_id, turn is null as unnumbered, turn div {stretch_turns} as number)"
    chunked_turns = turns.selectExpr(
        "conv_id",
        "struct(turn is null as unnumbered, turn, coalesce(role, '') as role) as step",
        "coalesce(text, '') as text",
        f"{chunk_key if stretch_turns else 'conv_id'} as stretch",
    )
    chunk_window = Window.partitionBy("stretch").orderBy("step", "text")
    numbered_turns = chunked_turns.withColumns(
        {
            "position": row_number().over(chunk_window).cast("long") - 1,
            "state": lag("step.role").over(chunk_window),
        }
    )
    if not stretch_turns:
        return numbered_turns
    conversation_window = Window.partitionBy("stretch.conv_id").orderBy("stretch")
    chunk_starts = (
        chunked_turns.groupBy("stretch")
        .agg(count("*").alias("turns"), F.max("step").alias("last"))
        .select(
            "stretch",
            (F.sum("turns").over(conversation_window) - col("turns")).alias(
                "turns_before"
            ),
            lag("last.role").over(conversation_window).alias("entry_state"),
        )
    )
    adjusted_columns = {
        "position": expr("turns_before + position"),
        "state": coalesce("state", "entry_state"),
    }
    return numbered_turns.join(chunk_starts, "stretch").withColumns(adjusted_columns)
