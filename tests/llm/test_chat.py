"""Tests for chat formatting. All conversations are synthetic."""

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df
from tiffin.llm.chat import WindowBudget, format_conversations
from tiffin.llm.chat_template import CONTROL_STRINGS, escape, parse, render, unescape

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_STRATEGY = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]<>/\n a", "INST]", "/s>"]), max_size=8
).map("".join)


def collect_windows_by_conversation(spark, vocabulary, rows, budget) -> dict:
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows).repartition(3)
    )
    windows_by_conv_id = {}
    for window in (
        format_conversations(turns_df, vocabulary, budget)
        .orderBy("first_turn")
        .collect()
    ):
        windows_by_conv_id.setdefault(window.conv_id, []).append(window)
    return windows_by_conv_id


def new_turns(windows) -> list[tuple[str, str]]:
    return [
        turn
        for window in windows
        for turn in list(parse(window.text))[window.repeated_turns :]
    ]


def extract_loss_targets(windows) -> list[str]:
    return [
        unescape(window.text[span.start : span.end])
        for window in windows
        for span in window.loss_spans
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | TEXT_STRATEGY,
            TEXT_STRATEGY,
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    assert list(parse("".join("".join(render(*turn)) for turn in turns))) == turns
    assert not any(
        control_string in escape(text)
        for _, text in turns
        for control_string in CONTROL_STRINGS
    )


def test_window_spans_match_hand_computed_values():
    budget = WindowBudget(tokens=20, history_turns=2, history_tokens=8)
    assert list(
        budget.spans([5, 6, 4, 5, 3, 7, 30, 15, 2], has_system=True, start=0)
    ) == [
        ([], range(0, 4)),
        ([0, 3], range(4, 6)),
        ([0], range(6, 7)),
        ([0], range(7, 8)),
        ([0], range(8, 9)),
    ]
    assert list(budget.spans([2] * 12, has_system=False, start=0)) == [
        ([], range(0, 10)),
        ([8, 9], range(10, 12)),
    ]


@pytest.mark.parametrize("segment_turns", [1024, 16])
def test_windows_fit_budget_and_retain_system_turn_and_history(
    spark, nothing_is_small, vocabulary, segment_turns
):
    dialogue = [
        ("assistant" if n % 2 else "user", f"{generate_text(n, 1 + n % 5)} </s>")
        for n in range(150)
    ]
    # In the last conversation, the second segment's history starts with a mid-conversation system turn.
    conversations = {
        1: [("system", "Be brief."), *dialogue],
        2: dialogue[:3],
        None: [*dialogue[:14], ("system", "Late."), *dialogue],
    }
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    budget = WindowBudget(
        tokens=120, history_turns=2, history_tokens=100, segment_turns=segment_turns
    )
    windows_by_conv_id = collect_windows_by_conversation(
        spark, vocabulary, rows, budget
    )
    for conv_id, turns in conversations.items():
        windows = windows_by_conv_id[conv_id]
        assert new_turns(windows) == turns
        assert extract_loss_targets(windows) == [
            text for role, text in turns if role == "assistant"
        ]
        assert [row.first_turn for row in windows] == [
            0,
            *accumulate(row.new_turns for row in windows[:-1]),
        ]
        assert all(
            row.n_tokens == len(reference_token_ids(row.text)) - 1 <= 120
            for row in windows
        )
        for window in windows[1:]:
            repeated_turns = list(parse(window.text))[: window.repeated_turns]
            assert (
                repeated_turns
                == turns[: conv_id == 1]
                + turns[window.first_turn - 2 : window.first_turn]
            )


def test_handles_null_tied_duplicate_and_oversized_turns(spark, vocabulary):
    long_text = generate_text(1, 20_000)
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, "nobody"),
        (1, 1, "user", "tie"),
        (1, 1, "assistant", None),
        (1, 2, "tool", "twice"),
        (1, 2, "tool", "twice"),
        (1, 3, "assistant", long_text),
    ]
    (windows,) = collect_windows_by_conversation(
        spark, vocabulary, rows, WindowBudget()
    ).values()
    assert new_turns(windows) == [
        ("", "nobody"),
        ("assistant", ""),
        ("user", "tie"),
        ("tool", "twice"),
        ("tool", "twice"),
        ("assistant", long_text),
        ("assistant", "last"),
    ]
    assert extract_loss_targets(windows) == ["", long_text, "last"]
    assert [window.over_budget for window in windows] == [False, True, False]


def test_empty_input_returns_no_windows(spark, vocabulary):
    assert collect_windows_by_conversation(spark, vocabulary, [], WindowBudget()) == {}
