"""Folding and rendering of chat logs. All turns here are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from postpulse.llm.chat import (
    reconstruct_messages,
    format_chats,
    masked_text,
    parse_turns,
)
from postpulse.llm.queries import chat_digests
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows

EVENT_SCHEMA = "conv_id long, seq long, turn long, message_id long, kind string, role string, text string"


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    log = [
        (0, "message", "user", "helo"),
        (1, "message", "assistant", "Wr"),
        (1, "delta", None, "ong"),
        (0, "edit", None, "hello"),
        (1, "regenerate", None, None),
        (2, "message", "user", "oops"),
        (1, "delta", None, "Hi"),
        (1, "delta", None, " é"),
        (1, "delta", None, " é"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
        (0, "typing", None, "ignored"),
    ]
    events = [(1, seq, turn, turn, *rest) for seq, (turn, *rest) in enumerate(log)]
    formatted_df = format_chats(
        make_dataframe(spark, events[::-1] + events[6:8], EVENT_SCHEMA)
    )
    expected_text = "<turn>user<text>hello</turn>\n<turn>assistant<text>Hi é é</turn>\n"
    assert collect_sorted_rows(formatted_df) == [(1, 0, 2, expected_text, [(50, 56)])]
    assert get_physical_plan(formatted_df).count("Arguments: hashpartitioning") == 1


def test_handles_nulls_ties_and_column_name_collisions(spark):
    events = [
        (None, 1, None, None, "delta", None, "b"),
        (None, None, None, None, "delta", None, "a"),
        (1, 5, 0, 0, "delta", None, "y"),
        (1, 5, 0, 0, "message", "user", "x"),
        (1, 6, 0, 0, None, None, "z"),
    ]
    colliding_cols = {
        name: F.lit("other") for name in ("part", "number", "restart", "end", "deleted")
    }
    messages_df = reconstruct_messages(
        make_dataframe(spark, events, EVENT_SCHEMA).withColumns(colliding_cols)
    )
    assert collect_sorted_rows(messages_df, "conv_id", "role", "text") == [
        (None, "", "ab"),
        (1, "user", "xy"),
    ]
    assert chat_digests(make_dataframe(spark, [], EVENT_SCHEMA)).count() == 0


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "\\",
        "<",
        "turn>",
        "\n",
        "\r",
        "$1",
        "😀",
        "assistant",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (rng.choice(["assistant", random_text()]), random_text()) for _ in range(200)
    ]
    turns.append(("assistant", "long\\" * 100_000))
    events = [(1, n, n, n, "message", *turn) for n, turn in enumerate(turns)]
    formatted_col = F.col("formatted")
    parsed_df = format_chats(make_dataframe(spark, events, EVENT_SCHEMA)).select(
        parse_turns(formatted_col), masked_text(formatted_col, F.col("loss_spans"))
    )
    loss_text = "".join(text for role, text in turns if role == "assistant")
    assert tuple(parsed_df.first()) == (turns, loss_text)


def test_long_conversation_is_split_into_parts_and_hashed_in_full(spark):
    turns = [(("user", "assistant")[n % 2], f"t{n}") for n in range(1000)]
    events_df = make_dataframe(
        spark,
        ((4, n, n, n, "message", *turn) for n, turn in enumerate(turns)),
        EVENT_SCHEMA,
    )
    assert collect_sorted_rows(format_chats(events_df), "part", "n_turns") == list(
        enumerate([256, 256, 256, 232])
    )
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    full_digest, loss_digest = (
        hashlib.sha256(s.encode()).hexdigest() for s in (full_text, loss_text)
    )
    expected = (
        4,
        1000,
        full_digest,
        len(loss_text),
        loss_digest,
        len(full_text) + 18 * 1000,
    )
    assert collect_sorted_rows(chat_digests(events_df)) == [expected]
