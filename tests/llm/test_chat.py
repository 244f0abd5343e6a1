import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flatledger.llm.chat import (
    TURN_START,
    format_chats,
    parse_chat,
    render_chat,
    split_by_length,
    unescape,
)
from flatledger.llm.queries import formatted_chat_digests
from flatledger.operators.skew import BROADCAST_BYTES
from tests.llm.corpus import sort_rows, table, collect_sorted_tuples
from tests.support import load_rows

# All conversations in this module are synthetic.
CHAT_LOG_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "\n", "%0A", "assistant", "🙂"]
    )
).map("".join)


@given(st.lists(st.tuples(ADVERSARIAL_TEXTS | st.just("assistant"), ADVERSARIAL_TEXTS)))
def test_messages_cannot_inject_turns(messages):
    text, spans = render_chat(messages)
    assert parse_chat(text) == messages
    assert text.count(TURN_START) == text.count("<|im_end|>") == len(messages)
    assistant_messages = [content for role, content in messages if role == "assistant"]
    assert [unescape(text[start:end]) for start, end in spans] == assistant_messages


def test_out_of_order_events_are_applied_in_sequence(spark):
    events = [
        (1, 0, 1, 1, "message", "user", "Helo"),
        (1, 1, 2, 2, "message", "assistant", "Wh"),
        (1, 1, 2, 3, "delta", None, "at?"),
        (1, 0, 1, 4, "edit", None, "Hello"),
        (1, 1, 2, 5, "regenerate", None, None),
        (1, 1, 2, 6, "delta", None, "ha"),
        (1, 1, 2, 6, "delta", None, "ha"),
        (1, 1, 2, 7, "delta", None, "ha"),
        (1, 1, 2, None, "delta", None, "!"),
        (1, 1, 2, 8, "thumbs_up", None, "ignored"),
        (1, 2, 3, 9, "message", "user", "oops"),
        (1, 2, 3, 10, "delete", None, None),
        (1, 2, 3, 11, "delta", None, "late"),
        (2, 0, 1, 1, "delta", None, " tie"),
        (2, 0, 1, 1, "message", "user", "a"),
        (3, 0, 1, 1, "delete", None, None),
        (None, None, None, None, "delta", None, None),
        (None, None, None, None, None, None, None),
    ]
    random.Random(0).shuffle(events)
    formatted = collect_sorted_tuples(
        format_chats(table(spark, events, CHAT_LOG_SCHEMA)),
        "conv_id",
        "text",
        "loss_spans",
    )
    assert [
        (conv_id, parse_chat(text), spans) for conv_id, text, spans in formatted
    ] == [
        (1, [("user", "Hello"), ("assistant", "haha!")], [(55, 60)]),
        (2, [("user", "a tie")], []),
        (None, [("", "")], []),
    ]


def test_long_conversation_is_formatted_in_chunks_with_one_digest_row(spark):
    turns = [
        (("user", "assistant")[n % 2], f"<|im_end|> żółw {n}") for n in range(1000)
    ]
    turns.append(("assistant", "long " * 1_000_000))
    log = table(
        spark,
        ((7, n, n, 0, "message", *turn) for n, turn in enumerate(turns)),
        CHAT_LOG_SCHEMA,
    )
    assert format_chats(log).count() == 16

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    assert collect_sorted_tuples(formatted_chat_digests(log), "*") == [
        (
            7,
            1001,
            digests[0],
            len(assistant_text),
            digests[1],
            len(render_chat(turns)[0]),
        )
    ]


@pytest.mark.parametrize("turn", [3, None])
def test_oversized_turn_is_split_into_bounded_chunks(spark, turn):
    turns = [
        (("user", "assistant")[n % 2], f"{n} " + "word " * 20_000) for n in range(100)
    ]
    log = table(
        spark,
        ((7, turn, n, 0, "message", *message) for n, message in enumerate(turns)),
        CHAT_LOG_SCHEMA,
    )
    chunks = [
        text for _, text in collect_sorted_tuples(format_chats(log), "piece", "text")
    ]
    assert len(chunks) == 3 and max(map(len, chunks)) < 4_300_000
    assert parse_chat("".join(chunks)) == turns

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    actual = collect_sorted_tuples(
        formatted_chat_digests(log), "n_turns", "turns_sha256"
    )
    assert actual == [(100, sha256(transcript.encode()).hexdigest())]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_only_multi_chunk_conversations_are_regrouped(spark, settings, broadcast_bytes):
    settings({BROADCAST_BYTES: broadcast_bytes})
    turns = {1: [0, 63], 2: [0, 64], 3: [0, None], 4: [-64, 0], None: [0, 200]}
    message_keys = [
        (conv_id, turn, n)
        for conv_id, conv_turns in turns.items()
        for n, turn in enumerate(conv_turns)
    ]
    log = table(
        spark,
        ((*key, 0, "message", "user", str(key[2])) for key in message_keys),
        CHAT_LOG_SCHEMA,
    )

    short_chats, long_chats = split_by_length(log)
    assert (collect_sorted_tuples(short_chats, "conv_id"), long_chats.count()) == (
        [(1,), (1,)],
        8,
    )

    digests = formatted_chat_digests(log).collect()
    assert len(digests) == len(turns)
    expected = sha256(b"user\n0\nuser\n1\n").hexdigest()
    assert {row.conv_id: row.turns_sha256 for row in digests} == dict.fromkeys(
        turns, expected
    )


def test_sample_conversations_replayed_as_events_match_brute_force(spark, data_dir):
    events, turns = [], defaultdict(list)
    for message_id, row in enumerate(
        sorted(load_rows(data_dir, "conversations"), key=lambda row: row["turn"])
    ):
        text = row["text"] or ""
        steps = ("message", "a draft"), ("regenerate", text[:40]), ("delta", text[40:])
        for seq, (kind, content) in enumerate(steps):
            events.append(
                (
                    row["conv_id"],
                    row["turn"],
                    message_id,
                    seq,
                    kind,
                    row["role"],
                    content,
                )
            )
        turns[row["conv_id"]].append((row["role"], text))

    def build_expected_row(conv_id, conv_turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        return conv_id, len(conv_turns), digests[0], len(assistant_text), digests[1]

    result = formatted_chat_digests(table(spark, events, CHAT_LOG_SCHEMA)).drop(
        "formatted_chars"
    )
    assert collect_sorted_tuples(result, "*") == sort_rows(
        build_expected_row(*item) for item in turns.items()
    )


def test_empty_log_returns_no_rows(spark):
    assert formatted_chat_digests(table(spark, [], CHAT_LOG_SCHEMA)).isEmpty()
