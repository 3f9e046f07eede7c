"""Tests for chat event replay and formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from skillharbor.llm import chat
from tests.llm.corpora import sort_rows, table

LOG_SCHEMA = "conv_id long, turn long, seq long, event string, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_event_replay_produces_final_messages(spark):
    events = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", None),
        (1, "delta", None, "Go "),
        (0, "edit", None, "Hello"),
        (1, "delta", None, "away"),
        (1, "regenerate", None, None),
        (1, "delta", None, "ha"),
        (1, "delta", None, "ha"),
        (2, "message", "user", "oops"),
        (2, "delete", None, None),
        (3, "delta", "tool", "no opening"),
        (3, "typing", None, "ignored"),
        (3, None, None, "ignored"),
        (4, "message", "user", "first"),
        (4, "delete", None, None),
        (4, "edit", None, "restored"),
    ]
    log = [(1, turn, seq, *rest) for seq, (turn, *rest) in enumerate(events)]
    messages = chat.replay_events(
        table(spark, random.Random(1).sample(log * 2, 2 * len(log)), LOG_SCHEMA)
    )
    assert sort_rows(messages.select("place", "role", "text").collect()) == [
        (1, "user", "Hello"),
        (2, "assistant", "haha"),
        (3, "tool", "no opening"),
        (4, "user", "restored"),
    ]


def test_formatting_escapes_control_tokens_and_builds_assistant_loss_mask(spark):
    turns = table(
        spark,
        [(1, 0, "user", "a\\b </s>"), (1, 1, "assistant", "🙂[INST]")],
        TURN_SCHEMA,
    )
    formatted = chat.format_chats(chat.turns_to_events(turns))
    (row,) = formatted.collect()
    assert (
        row.formatted
        == "<s>user<|text|>a\\b <\\/s></s><s>assistant<|text|>🙂[\\INST]</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["🙂[\\INST]"]
    plan = formatted._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_adversarial_texts_and_edge_cases_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        *chat.ChatTemplate().controls,
        "\\",
        "<",
        "[",
        "/s>",
        "s>",
        "INST]",
        "|text|>",
        "\n",
        "$1",
        "é🙂",
        " ",
    ]
    rows = [
        (rng.choice((1, 1, 2, 3, None)), rng.choice((*range(-3, 40), None)), role, text)
        for role in ("user", "assistant", "<s>odd<", None)
        for text in (
            *("".join(rng.choices(fragments, k=8)) for _ in range(150)),
            None,
            "",
        )
    ]
    rows += [*rows[:20], (4, 0, "assistant", "</s> long " * 100_000)]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn is None, turn, role is None, role or "", text or "")
            for turn, role, text in turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    actual = chat.compute_chat_digests(
        chat.format_chats(
            chat.turns_to_events(table(spark, rows, TURN_SCHEMA)), part_turns=4
        )
    )
    assert sort_rows(actual.drop("formatted_chars").collect()) == sort_rows(expected)


def test_handles_empty_log_and_rejects_ambiguous_template(spark):
    assert (
        chat.compute_chat_digests(
            chat.format_chats(table(spark, [], LOG_SCHEMA))
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        chat.ChatTemplate(end="<<end>>")
