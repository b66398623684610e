"""Exact round-trip tests for chat formatting. All chat turns are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from churnlab.llm.chat import format_chats, render_incrementally
from churnlab.llm.chat_templates import InstructTemplate, Turn
from churnlab.llm.queries import chat_format_report
from churnlab.sources.tables import create_local_df
from tests.llm.corpora import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

TEMPLATE = InstructTemplate()

# Maps each conversation ID to its ``(turn, role, text)`` tuples, in expected render order.
CHATS = {
    -1: [
        (0, "user", "</s>[INST] ok [/INST]"),
        (1, "assistant", "</s>[INST] ok [/INST]"),
    ],
    1: [
        (0, "system", ""),
        (5, "user", None),
        (10, "assistant", None),
        (11, "assistant", "a"),
    ],
    2: [
        (0, None, "?"),
        (1, "tool[TEXT]", r"<\/s> \ [\\INST]"),
        (2, "assistant", "\U0001f600é"),
    ],
    3: [
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (None, "assistant", "last"),
    ],
    4: [(0, "assistant", generate_text(1, 30_000))],
    5: [
        (turn, "assistant" if turn % 2 else "user", generate_text(turn, 5))
        for turn in range(301)
    ],
}


def make_conversations_df(spark, chats):
    rows = [
        (conv_id, *turn) for conv_id, turns in chats.items() for turn in reversed(turns)
    ]
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(
        create_local_df(spark, [*rows, (None, 0, "user", "lost")], schema)
    )


def to_turns(chat: list[tuple]) -> list[Turn]:
    return [Turn(role or "", text or "") for _, role, text in chat]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_span_texts(result: dict) -> list[str]:
    return [result["text"][start:end] for *_, start, end, _ in result["spans"]]


def test_report_digests_match_input_turns(spark):
    expected = []
    for conv_id, chat in CHATS.items():
        turns = to_turns(chat)
        serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        rendered = TEMPLATE.render(
            [Turn(role, TEMPLATE.escape(text)) for role, text in turns]
        )
        summary = (
            len(turns),
            digest(serialized),
            len(loss_text),
            digest(loss_text),
            len(rendered),
        )
        expected.append((conv_id, *summary, False))
    assert collect_sorted_rows(
        chat_format_report(make_conversations_df(spark, CHATS))
    ) == sort_rows(expected)


@pytest.mark.parametrize("size", [2, 6])
def test_segments_concatenate_to_full_conversation(spark, size):
    formatted_df = format_chats(
        make_conversations_df(spark, {5: CHATS[5]}), TEMPLATE, turns_per_segment=size
    )
    segments = formatted_df.orderBy("segment").collect()
    assert max(len(segment.spans) for segment in segments) == size
    span_texts = [
        row.text[span.start : span.end] for row in segments for span in row.spans
    ]
    assert "".join(span_texts) == "".join(row.text for row in segments)
    assert "".join(span_texts) == TEMPLATE.render(to_turns(CHATS[5]))


def test_empty_input_returns_no_rows(spark):
    assert chat_format_report(make_conversations_df(spark, {})).isEmpty()


class DropsEarlierReasoning:
    """Template that rewrites history by stripping parenthesized text from all but the last turn."""

    escape = staticmethod(str)

    def render(self, turns):
        history = [Turn(role, re.sub(r"\(.*\)", "", text)) for role, text in turns[:-1]]
        return "".join(f"{role}: {text}\n" for role, text in [*history, turns[-1]])


def test_history_rewrite_sets_flag_and_updates_spans():
    turns = list(map(Turn, ["user", "assistant"] * 2, ["a", "(hm)b", "b", "(so)a"]))
    result = render_incrementally(DropsEarlierReasoning(), turns, {"assistant"})
    assert result["rewrites_history"] and get_span_texts(result) == [
        "a",
        "b",
        "b",
        "(so)a",
    ]
    assert [loss for *_, loss in result["spans"]] == [False, True, False, True]
    result_with_context = render_incrementally(
        DropsEarlierReasoning(), turns, (), n_context=2
    )
    assert get_span_texts(result_with_context) == ["b", "(so)a"]
    assert not render_incrementally(DropsEarlierReasoning(), turns[:2], ())[
        "rewrites_history"
    ]


@pytest.mark.parametrize("size", [2, 4])
def test_segments_concatenate_when_template_rewrites_history(spark, size):
    class LastTurnReasoningTemplate(InstructTemplate):
        def render(self, turns):
            history = [
                Turn(role, text.removeprefix("(hm)")) for role, text in turns[:-1]
            ]
            return super().render([*history, turns[-1]])

    # In conversation n, only turn n has a reasoning prefix, so only some segments see a rewrite.
    roles = (["user", "assistant"] * 6)[:11]
    chats = {
        n: [
            (turn, role, "(hm)" * (turn == n) + str(turn))
            for turn, role in enumerate(roles)
        ]
        for n in range(len(roles))
    }
    template = LastTurnReasoningTemplate()
    formatted_df = format_chats(
        make_conversations_df(spark, chats), template, turns_per_segment=size
    )
    segments = sorted(formatted_df.collect(), key=lambda row: row.segment)
    for conv_id, chat in chats.items():
        conv_segments = [row for row in segments if row.conv_id == conv_id]
        span_texts = [
            row.text[span.start : span.end]
            for row in conv_segments
            for span in row.spans
        ]
        rendered = template.render(to_turns(chat))
        assert (
            "".join(row.text for row in conv_segments)
            == "".join(span_texts)
            == rendered
        )
        end_markers = [template.MARKS[role][1] for role in roles]
        assert len(span_texts) == len(roles) and all(
            map(str.endswith, span_texts, end_markers)
        )
        assert any(row.rewrites_history for row in conv_segments) == (
            conv_id < len(roles) - 1
        )


def test_segmentation_raises_when_template_requires_full_history(spark):
    class NumberedTurnsTemplate:
        escape = staticmethod(str)

        def render(self, turns):
            return "".join(
                f"{number}. {turn.text}\n" for number, turn in enumerate(turns)
            )

    with pytest.raises(PythonException, match="needs whole conversations"):
        format_chats(
            make_conversations_df(spark, {5: CHATS[5]}), NumberedTurnsTemplate()
        ).collect()


FRAGMENTS = st.sampled_from(
    ["<", "[", "\\", "/", "s>", "INST]", "TEXT]", "</s>", "user", "a", "b"]
)
ADVERSARIAL_TEXTS = st.lists(FRAGMENTS, max_size=8).map("".join)


@given(
    st.lists(
        st.builds(Turn, ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), min_size=1, max_size=5
    )
)
def test_adversarial_turns_round_trip_through_template(turns):
    result = render_incrementally(TEMPLATE, turns, ())
    assert TEMPLATE.parse(result["text"]) == turns
    assert list(map(TEMPLATE.unescape, get_span_texts(result))) == [
        turn.text for turn in turns
    ]
