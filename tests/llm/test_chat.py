"""Test that chat windows respect the token budget and cover each turn and target exactly once. Chats are synthetic."""

import base64
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimhouse.llm.chat import (
    WindowBudget,
    compute_conversation_digests,
    format_chats,
    plan_windows,
)
from claimhouse.llm.chat_template import TURN_END, escape, format_header, parse
from tests.llm.support import EDGE_CASE_TEXTS, sha256, table
from tests.support import row_multiset

TRICKY_TEXT_STRATEGY = st.lists(
    st.sampled_from(["\\", "<", "/", "turn", ">", "\n", "n", "\r", "é"])
).map("".join)


@pytest.fixture(scope="module")
def one_token_per_byte(tmp_path_factory):
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
        )
    )
    return str(path)


def expected_digests(rows):
    """Yield each conversation's turn count and digest, and its assistant text length and digest, from input rows."""
    chats = {}
    for conv_id, turn, role, text in rows:
        chats.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        targets = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript), len(targets), sha256(targets)


def actual_digests(windows):
    return row_multiset(
        compute_conversation_digests(windows),
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    )


@given(st.lists(st.tuples(TRICKY_TEXT_STRATEGY, TRICKY_TEXT_STRATEGY)))
def test_template_round_trip(turns):
    assert (
        parse(
            "".join(
                format_header(role) + escape(text) + TURN_END for role, text in turns
            )
        )
        == turns
    )


def test_plan_windows_returns_expected_boundaries():
    costs = [3, 3, 3, 3, 9, 30, 1, 1]
    is_target = [False, True] * 4
    windows = plan_windows(
        costs, is_target, 0, 10, WindowBudget(history_turns=2, history_tokens=4)
    )
    assert list(windows) == [(0, 0, 2), (1, 2, 4), (4, 4, 5), (5, 5, 6), (6, 6, 8)]


@pytest.mark.usefixtures("as_if_large")
def test_long_conversation_is_segmented_and_keeps_system_turn(
    spark, one_token_per_byte
):
    rng = random.Random(0)
    turns = [
        (1, 7 * n, ("user", "assistant")[n % 2], f"{n} </turn> é" * rng.randint(1, 3))
        for n in range(200)
    ]
    rows = [(1, -1, "system", "Be brief."), *turns, (2, 0, "system", "Alone.")]
    budget = WindowBudget(
        max_tokens=300, history_turns=2, history_tokens=140, segment_turns=25
    )
    windows = format_chats(
        table(spark, rows, "conversations"), budget, one_token_per_byte
    )
    assert actual_digests(windows) == Counter(expected_digests(rows))

    long_chat_windows = sorted(windows.filter("conv_id = 1").collect())
    seen = []
    assert {window.segment for window in long_chat_windows} == set(range(9))
    for window in long_chat_windows:
        system_turn, *dialogue_turns = parse(window.text)
        history = dialogue_turns[: max(window.n_repeated - 1, 0)]
        assert (
            system_turn == ("system", "Be brief.")
            and len(window.token_ids) <= 300
            and not window.over_budget
        )
        assert (
            history == seen[len(seen) - len(history) :]
            and bool(seen) <= len(history) <= 2
        )
        seen += dialogue_turns[len(history) :]
        target_bytes = bytes(
            token
            for token, in_loss in zip(window.token_ids, window.loss_mask)
            if in_loss
        )
        assert bytes(window.token_ids).decode() == window.text
        assert target_bytes.decode() == "".join(
            window.text[start:end] for start, end in window.loss_spans
        )


def test_handles_nulls_ties_duplicates_oversized_turns_and_column_collisions(
    spark, one_token_per_byte
):
    rows = [
        (None, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "long " * 50_000])
    ]
    rows += [
        (1, turn, role, "b")
        for turn in (0, 1, None)
        for role in ("user", None, "assistant", "system")
    ] * 3
    schema = "conv_id long, turn long, role string, text string, segment string, count string"
    chats = table(spark, [(*row, "s", "c") for row in rows], schema)
    windows = format_chats(
        chats, WindowBudget(100, 1, 50, segment_turns=2), one_token_per_byte
    )
    assert actual_digests(windows) == Counter(expected_digests(rows))
    assert row_multiset(windows.filter("over_budget"), "conv_id", "n_repeated") == {
        (None, 0): 2
    }


def test_handles_empty_input(spark, one_token_per_byte):
    assert not actual_digests(
        format_chats(table(spark, [], "conversations"), vocabulary=one_token_per_byte)
    )


def test_long_turn_matches_whole_text_tokenization(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"ab", b" ab"]
    vocab_path = tmp_path / "words.tiktoken"
    vocab_path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    chat = table(spark, [(1, 0, "assistant", " ab" * 30_000)], "conversations")
    (window,) = format_chats(chat, vocabulary=str(vocab_path)).collect()
    target_counts = Counter(
        token for token, in_loss in zip(window.token_ids, window.loss_mask) if in_loss
    )
    assert target_counts == {tokens.index(b" ab"): 30_000}
