"""Test chat formatting round trips and the role state machine against a sequential reference, using synthetic turns."""

import random
import re
from hashlib import sha256

import pytest

from cohortlake.llm.chat import (
    START_STATE,
    ChatTemplate,
    format_turns,
    parse_turns,
    unescape,
    validate_conversations,
)
from cohortlake.llm.queries import chat_audit
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import create_df, collect_by_key, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_formats_conversation_with_template(spark):
    turns = create_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "Hi <|x|>"), (1, 0, "user", "a\\b")]
    )
    formatted = format_turns(turns, ChatTemplate(train_on_end=True)).orderBy("position")
    assert [
        tuple(segment)
        for (segments,) in collect_rows(formatted, "segments")
        for segment in segments
    ] == [
        ("<|im_start|>user\n", False),
        ("a\\\\b", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("Hi <\\|x|>", True),
        ("<|im_end|>\n", True),
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[#start]", "[#text]", "[#end]", "[#", "~")],
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(1)
    fragments = [
        template.turn_start,
        template.role_end,
        template.turn_end,
        *template.control_prefix,
        template.escape,
    ]
    fragments += ["a", "\n"]
    fuzz_strings = (
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(10_000)
    )
    turns = [
        (rng.choice(["assistant", next(fuzz_strings)]), next(fuzz_strings))
        for _ in range(3000)
    ]
    formatted = format_turns(
        create_df(spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)]),
        template,
    )
    segments = [
        segment
        for _, turn_segments in sorted(collect_rows(formatted, "position", "segments"))
        for segment in turn_segments
    ]
    assert parse_turns("".join(text for text, _ in segments), template) == turns
    target_text = unescape("".join(text for text, loss in segments if loss), template)
    assert target_text == "".join(text for role, text in turns if role == "assistant")


@pytest.mark.parametrize("stretch_turns", [7, 1024, None])
def test_role_state_carries_across_chunks_of_long_conversation(spark, stretch_turns):
    rng = random.Random(2)
    transitions = ChatTemplate().transitions
    turn_numbers = [*sorted(rng.sample(range(-20_000, 20_000), 2000)), None]
    roles = rng.choices(["user", "assistant", "tool", "system"], k=len(turn_numbers))
    turns = create_df(
        spark, TURNS_SCHEMA, [(None, *turn, "") for turn in zip(turn_numbers, roles)]
    ).repartition(4)
    formatted = format_turns(turns, stretch_turns=stretch_turns)
    expected = [
        role in transitions[state] for state, role in zip([START_STATE, *roles], roles)
    ]
    assert sorted(collect_rows(formatted, "position", "in_order")) == list(
        enumerate(expected)
    )


def test_validation_reports_first_invalid_turn_and_completeness(spark):
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    role_sequences = ["sua", "uatta", "uau", "au", "uusa", "u?a"]
    rows = [
        (conv_id, turn, role_names[role], "x")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    results = collect_by_key(
        validate_conversations(format_turns(create_df(spark, TURNS_SCHEMA, rows))),
        "conv_id",
        "first_fault",
        "complete",
    )
    assert results == dict(
        enumerate(
            [
                (None, True),
                (None, True),
                (None, False),
                (0, False),
                (1, True),
                (1, True),
            ]
        )
    )


def test_edge_case_turns_round_trip_in_deterministic_order(spark, many_partitions):
    ordered = [
        (0, None, "no role"),
        (1, "assistant", None),
        (2, "assistant", "b"),
        (2, "assistant", "b"),
    ]
    ordered += [
        (2, "user", "a"),
        (3, "assistant", LONG_TEXT),
        (None, "assistant", "last 🙂"),
    ]
    rows = [(conv_id, *turn) for conv_id in (None, 5) for turn in reversed(ordered)]
    audit = chat_audit(
        with_conflicting_columns(
            create_df(spark, TURNS_SCHEMA, rows), "position", "segments", "stretch"
        )
    )

    full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in ordered)
    target_text = f"bb{LONG_TEXT}last 🙂"
    expected = (
        7,
        sha256(full_text.encode()).hexdigest(),
        len(target_text),
        sha256(target_text.encode()).hexdigest(),
    )
    assert collect_by_key(audit, *audit.columns[:5]) == {None: expected, 5: expected}
    assert chat_audit(create_df(spark, TURNS_SCHEMA, [])).isEmpty()


def test_template_rejects_marker_without_control_prefix():
    with pytest.raises(ValueError, match="must start with the control prefix"):
        ChatTemplate(turn_end="</s>")


@pytest.mark.parametrize("work", [format_turns, chat_audit])
def test_text_column_is_shuffled_once(spark, small_dir, settings, capsys, work):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    work(spark.read.parquet(f"{small_dir}/conversations.parquet")).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )
