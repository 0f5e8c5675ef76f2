"""Tests for chat formatting, using hand-written expectations and round trips. All test chats are synthetic."""

from __future__ import annotations

import hashlib
import random

from pricestrata.definitions import read_definition
from pricestrata.llm.chat import (
    PART_FIELDS,
    compute_chat_digests,
    format_chats,
    to_text_parts,
)
from pricestrata.llm.tables import CONVERSATIONS_SCHEMA, read_conversations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import (
    NAN,
    assert_same_table,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)

PART_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in PART_FIELDS.items())
TURNS_WITH_PARTS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
)
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def make_text_conversations(spark, rows):
    return make_dataframe(spark, CONVERSATIONS_SCHEMA, rows).withColumn(
        "parts", to_text_parts("text")
    )


def expected_digests(conv_id: int | None, turns: list[tuple]) -> tuple:
    turns_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    turns_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    return conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256


def test_attachments_become_numbered_placeholders(spark):
    question = [
        {"type": "text", "text": "😀 What is"},
        {"type": "image", "ref": "a.png", "width": 56, "height": 29},
        {"type": "audio", "ref": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "document", "ref": "c.pdf", "pages": 2},
        {"text": "<"},
        {"text": "|end|>"},
        {"type": "image"},
    ]
    (chat,) = format_chats(
        make_dataframe(
            spark,
            TURNS_WITH_PARTS_SCHEMA,
            [(1, 1, "assistant", answer), (1, 0, "user", question)],
        )
    ).collect()
    assert chat.formatted == (
        "<|start|>user<|message|>😀 What is<|image_1|><|audio_1|><|end|>"
        "<|start|>assistant<|message|><|document_1|><<|part|>|end|><|image_2|><|end|>"
    )
    assert [
        (attachment.type, attachment.ref, attachment.tokens)
        for attachment in chat.attachments
    ] == [
        ("image", "a.png", 4),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
        ("image", None, 256),
    ]
    assert all(
        chat.formatted[attachment.start :].startswith(attachment.placeholder)
        for attachment in chat.attachments
    )
    assert [
        chat.formatted[span.start :][: span.length] for span in chat.loss_spans
    ] == ["<", "|end|>"]
    assert chat.expanded_tokens == (4 + 38 + 512 + 256) + 5 + 9


def test_handles_null_and_invalid_parts(spark):
    parts = [
        None,
        {"type": "video", "ref": "v"},
        {"type": "audio", "seconds": NAN},
        {"type": "image", "width": -1},
    ]
    (chat,) = format_chats(
        make_dataframe(
            spark, TURNS_WITH_PARTS_SCHEMA, [(1, 0, None, parts), (1, 1, "user", None)]
        )
    ).collect()
    assert chat.formatted == (
        "<|start|><|message|><|document_1|><|audio_1|><|image_1|><|end|><|start|>user<|message|><|end|>"
    )
    assert [attachment.tokens for attachment in chat.attachments] == [256] * 3


def test_escapes_only_control_strings(spark):
    (chat,) = format_chats(
        make_text_conversations(spark, [(1, 0, "user", r"</s>[INST] a[0] < b\n <\|")])
    ).collect()
    assert (
        chat.formatted == r"<|start|>user<|message|><\/s>[\INST] a[0] < b\n <\\|<|end|>"
    )


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(15)
    fragments = [
        "<",
        "|",
        "\\",
        "[",
        "s>",
        "/",
        "INST]",
        "<|end|>",
        "<|start|>",
        "<|message|>",
        "\n",
        "😀",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|" * 100_000,
        *("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(600)),
    ]
    turns = [
        (
            rng.choice(["assistant", "assistant", "user", None, rng.choice(texts[9:])]),
            text,
        )
        for text in texts
    ]
    rows = [(i % 20, i // 20, role, text) for i, (role, text) in enumerate(turns)]
    digests = compute_chat_digests(
        format_chats(
            with_conflicting_columns(
                make_text_conversations(spark, rows), "segment", "kind"
            ),
            segment_turns=7,
        )
    )
    assert collect_sorted_rows(digests, *DIGEST_COLUMNS) == [
        expected_digests(conv_id, turns[conv_id::20]) for conv_id in range(20)
    ]
    assert not uses_python_workers(digests)


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    turns = [
        (-3, "user", "a"),
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "c"),
        (0, "user", "c"),
    ]
    turns.append((None, "assistant", "last"))
    digests = compute_chat_digests(
        format_chats(
            make_text_conversations(spark, [(None, *turn) for turn in reversed(turns)]),
            segment_turns=2,
        )
    )
    assert collect_sorted_rows(digests, *DIGEST_COLUMNS) == [
        expected_digests(None, [turn[1:] for turn in turns])
    ]


def test_splits_long_conversation_into_segments(spark):
    segments = format_chats(
        make_text_conversations(spark, [(1, turn, "user", "x") for turn in range(2500)])
    )
    assert collect_sorted_rows(segments, "segment", "n_turns") == [
        (0, 1024),
        (1, 1024),
        (2, 452),
    ]


def test_empty_input(spark):
    assert (
        compute_chat_digests(format_chats(make_text_conversations(spark, []))).count()
        == 0
    )


def test_sample_conversations_match_sql_definition(spark, data_dir):
    digests = compute_chat_digests(
        format_chats(
            read_conversations(spark, data_dir).withColumn(
                "parts", to_text_parts("text")
            )
        )
    )
    expected = run_sql(
        data_dir, read_definition("pricestrata.llm", "conversation_digests")
    )
    assert_same_table(digests.select(*DIGEST_COLUMNS).toArrow(), expected)
