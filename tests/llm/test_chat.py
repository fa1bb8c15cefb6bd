"""All conversations in these tests are synthetic."""

import json
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from downrange.llm.chat import (
    audit_chats,
    filter_complete_chats,
    format_chats,
    read_turns,
)
from downrange.llm.chat_template import (
    CHATML,
    INSTRUCT,
    ROLE,
    START,
    TEXT,
    ChatStateMachine,
    Segment,
    load_template,
)
from downrange.llm.markers import MarkerEscaper
from downrange.llm.tables import SCHEMAS
from downrange.runtime import create_local_df
from tests.llm import brute_force
from tests.support.compare import assert_same_rows, records

# Tags every role, starts each exchange with a prelude, and includes the answer's end marker in
# the loss.
TAGGED_TEMPLATE = replace(
    INSTRUCT,
    preludes={START: "<new>", "answered": "<new>"},
    layouts={
        "assistant": [
            Segment("<bot>"),
            Segment(TEXT, True),
            Segment("<end>", True),
            Segment("\n"),
        ],
        ROLE: [
            Segment("<who>"),
            Segment(ROLE),
            Segment("<said>"),
            Segment(TEXT),
            Segment("<end>"),
        ],
    },
    controls=["<new>", "<bot>", "<who>", "<said>", "<end>"],
)

FRAGMENTS = [
    *INSTRUCT.controls,
    *TAGGED_TEMPLATE.controls,
    *"<[]>\\/\n é",
    "s>",
    "INST]",
    "end>",
    TEXT,
]
FRAGMENTS += [*CHATML.controls, "user\n"]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
roles = (
    st.sampled_from(["system", "user", "assistant", "tool", ROLE]) | adversarial_texts
)
templates = st.sampled_from([INSTRUCT, TAGGED_TEMPLATE, CHATML])


def make_turns_df(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["conversations"])


@given(adversarial_texts)
def test_escaped_text_has_no_control_strings_and_round_trips(text):
    escaper = MarkerEscaper(INSTRUCT.controls, "\\")
    escaped = escaper.apply(text)
    assert not any(control in escaped for control in INSTRUCT.controls)
    assert escaper.undo(escaped) == text


def test_ordinary_text_is_not_escaped():
    text = r"a[i] < b, \frac{1}{2}, C:\\dir, <span>, [INSTALL]"
    assert MarkerEscaper(INSTRUCT.controls, "\\").apply(text) == text


@settings(deadline=None)
@given(templates, st.lists(st.tuples(roles, adversarial_texts), max_size=6))
def test_turns_round_trip_through_rendered_text(template, turns):
    machine, state, segments = ChatStateMachine(template), START, []
    for role, text in turns:
        segments += machine.emit(state, role, text)
        state = machine.step(state, role)
    assert list(machine.read("".join(segment.text for segment in segments))) == turns


def test_segments_and_loss_flags_follow_the_template(spark):
    rows = [
        (1, 2, "user", "Bye"),
        (1, 1, "assistant", "a</s><end>"),
        (1, 0, "user", "Hi"),
    ]
    (default,) = format_chats(make_turns_df(spark, rows)).collect()
    assert default.text == r"<s>[INST]Hi[/INST]a<\/s><end></s>[INST]Bye[/INST]"
    assert [text for text, loss in default.segments if loss] == [r"a<\/s><end>"]
    (tagged,) = format_chats(make_turns_df(spark, rows), TAGGED_TEMPLATE).collect()
    assert tagged.text.count("<new><who>user<said>") == 2
    assert [text for text, loss in tagged.segments if loss] == [r"a</s><\end>", "<end>"]


def test_splitting_long_conversations_preserves_content(
    spark, no_broadcast, lose_executor
):
    rows = [
        (c, t, ("user", "assistant")[t % 2], f"<end>{t}")
        for c in (1, 2)
        for t in range(600)
    ]
    rows += [
        (2, 451, "system", "late"),
        (3, 0, "user", "short"),
        *[(4, 0, "user", "same")] * 300,
    ]
    turns_df = make_turns_df(spark, rows).repartition(3)
    split_df = format_chats(turns_df, TAGGED_TEMPLATE, part_bytes=1000)
    unsplit_df = format_chats(turns_df, TAGGED_TEMPLATE)
    n_parts, max_length = split_df.agg(
        F.count_if("is_split"), F.max(F.length("text"))
    ).first()
    assert n_parts > 100 and max_length < 1000
    lose_executor()
    assert_same_rows(
        audit_chats(split_df, TAGGED_TEMPLATE), audit_chats(unsplit_df, TAGGED_TEMPLATE)
    )
    parsed = records(
        read_turns(split_df, TAGGED_TEMPLATE).orderBy("conv_id", "part", "position")
    )
    expected = [
        turn
        for _, turns in sorted(brute_force.group_conversations(rows).items())
        for turn in turns
    ]
    assert [(row["role"], row["text"]) for row in parsed] == expected


@pytest.mark.parametrize(
    "change",
    [
        {"layouts": {**INSTRUCT.layouts, "user": [Segment(TEXT), Segment("\n")]}},
        {"layouts": {**INSTRUCT.layouts, "user": INSTRUCT.layouts["system"]}},
        {"layouts": {"user": INSTRUCT.layouts["user"]}},
        {"escape_sign": "/"},
        {
            "layouts": {
                **INSTRUCT.layouts,
                "user": [*map(Segment, ("User: ", TEXT, "</s>"))],
            }
        },
        {"preludes": {START: "A chat. "}},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        ChatStateMachine(replace(INSTRUCT, **change))


def test_chatml_loss_covers_answer_and_end_marker(spark):
    rows = [(1, 0, "user", "Hi<|im_end|>"), (1, 1, "assistant", "Yes")]
    (chat,) = format_chats(
        make_turns_df(spark, rows), load_template("chatml")
    ).collect()
    assert chat.text == (
        "<|im_start|>user\nHi<\\|im_end|><|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n"
    )
    assert [text for text, loss in chat.segments if loss] == ["Yes", "<|im_end|>"]


def test_drops_all_parts_of_incomplete_conversations(spark):
    n_turns = {1: 60, 2: 61, 3: 60, 4: 2, 5: 1}
    speakers = "user", "assistant"
    rows = [(c, t, speakers[t % 2], None) for c, n in n_turns.items() for t in range(n)]
    turns_df = make_turns_df(spark, [*rows, (3, 57, "system", "late")])
    complete_df = read_turns(
        filter_complete_chats(format_chats(turns_df, part_bytes=500))
    )
    assert_same_rows(complete_df.groupBy("conv_id").count(), [(1, 60), (4, 2)])
    assert filter_complete_chats(format_chats(turns_df.limit(0))).isEmpty()
