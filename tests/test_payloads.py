"""Tests for payload decoding and encoding. All corrupted payloads are synthetic."""

import json
import random
from collections import Counter
from datetime import datetime

from postpulse.analytics.payload_quality import profile_payload_fields
from postpulse.operators.payloads import decode, encode_payload, with_payload
from postpulse.schemas import MESSAGE_SCHEMA
from tests.support import make_dataframe, message, collect_sorted_rows


def decode_payloads(spark, payloads, *fields):
    messages_df = make_dataframe(spark, map(message, payloads), MESSAGE_SCHEMA)
    return [
        row[1:]
        for row in collect_sorted_rows(
            decode(messages_df, *fields), "message_id", *fields, "broken"
        )
    ]


def make_corrupted_payloads() -> list[bytes]:
    """Generate fuzzed copies of a valid payload, each with one to three random mutations."""
    rng = random.Random(8)
    valid_payload = b'{"id": "a", "more": [{"n": 1}, null], "title": "x, \\"y\\": \xc3\xa9", "score": 12}'
    payloads = []
    for _ in range(30_000):
        corrupted = bytearray(valid_payload)
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(corrupted))
            replacement = rng.choices(b'{}[]",:\\\n 0.e-x\xff', k=rng.randrange(3))
            corrupted[start : start + rng.choice([0, 1, 1, 2, 9, 99])] = replacement
        payloads.append(bytes(corrupted))
    return payloads


def parse_payload_strictly(payload: bytes) -> tuple:
    """Return `id`, `title`, `score` and a malformed flag, using Python's JSON parser."""
    try:
        parsed = json.loads(payload.decode())
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return None, None, None, True
    score = parsed.get("score")
    is_int32 = type(score) is int and -(2**31) <= score < 2**31
    return parsed.get("id"), parsed.get("title"), score if is_int32 else None, False


def test_payload_is_malformed_unless_single_complete_json_object(spark):
    payloads = [
        b'{"id": "a"}],"x":[1',
        b'{"id": "a"}],"_complete":true} junk',
        None,
        b"",
        b"null",
        b"12",
        b"not json",
        b'[{"id": "a"}]',
        b'{"id": "a", "title": "cut o',
        b'{"id": "a"',
        b'{"id": "a"}}',
        b'{"id": "a"}{"id": "b"}',
        b'{"id": "a"}, {"id": "b"}',
        b'{"id": "a"}]',
        b'{"id": "a"}]}',
        b'{"id": "a"} trailing',
        b'{"id": "a", "extra": [1, 2}',
        b'{"id": "a", "extra": tru}',
        b'{"id": "a" "score": 3}',
        b'{"id": "a\\x"}',
        b'{"id": "a\nb"}',
        b'{"id": "a\n"}',
        b'{"id": "a"}, "score": 3',
        b'{"id": "a"}, "score": 3}',
        b'{"id": "a",}',
        b"{'id': 'a'}",
        b'{"id": "a", "title": "\xff"}',
        '{"id": "a"}'.encode("utf-16"),
    ]
    assert decode_payloads(spark, payloads, "id") == [(None, True)] * len(payloads)


def test_whitespace_and_unknown_fields_are_ignored(spark):
    payloads = [b' \n{"extra": {"id": "inner"}, "id": "a"}\r\n', b"{}", b'{"ID": "a"}']
    assert decode_payloads(spark, payloads, "id") == [
        ("a", False),
        (None, False),
        (None, False),
    ]


def test_invalid_integer_does_not_affect_other_fields(spark):
    invalid_scores = [
        "12",
        "",
        3.5,
        3.0,
        True,
        2**31,
        10**30,
        [1],
        {"id": "inner"},
        None,
    ]
    payloads = [{"title": "t", "score": value, "id": "a"} for value in invalid_scores]
    expected = [("t", None, "a", False)] * len(invalid_scores)
    assert decode_payloads(spark, payloads, "title", "score", "id") == expected


def test_decoding_fuzzed_payloads_matches_strict_parser(spark):
    payloads = make_corrupted_payloads()
    decoded_rows = decode_payloads(spark, payloads, "id", "title", "score")
    assert [
        pair
        for pair in zip(payloads, decoded_rows)
        if pair[1] != parse_payload_strictly(pair[0])
    ] == []


def test_field_profile_counts_only_valid_payloads(spark):
    payloads = [
        *make_corrupted_payloads(),
        b'{"": 1e999, "big": 1%s, "yes": true}' % (b"0" * 50),
    ]
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    expected = Counter(
        (field, json_types.get(type(value), "number"))
        for payload in payloads
        if not parse_payload_strictly(payload)[-1]
        for field, value in json.loads(payload).items()
    )
    profile_df = profile_payload_fields(
        make_dataframe(spark, map(message, payloads), MESSAGE_SCHEMA)
    )
    assert {
        (row.field, row.json_type): row.messages for row in profile_df.collect()
    } == expected


def test_time_fields_decode_to_typed_values(spark):
    payloads = [
        {"created_utc": 1730779873.9, "timestamp": "2024-11-05 04:11:13"},
        {"created_utc": 1730779873, "timestamp": "yesterday"},
        {"created_utc": "1730779873"},
        {"created_utc": "NaN"},
    ]
    assert decode_payloads(spark, payloads, "created_utc", "timestamp") == [
        (1730779873, datetime(2024, 11, 5, 4, 11, 13), False),
        (1730779873, None, False),
        (None, None, False),
        (None, None, False),
    ]


def test_encode_decode_round_trip_preserves_values(spark):
    rows = [
        ('"quoted" \\ \n\t\x00\u2028 😀 выборы', 1730779873.123456, -(2**31)),
        ("long " * 50_000, 1.0, 2**31 - 1),
        ("", None, 0),
        (None, 0.5, None),
    ]
    posts_df = make_dataframe(
        spark, rows, "title string, created_utc double, score int"
    )
    messages_df = posts_df.select(encode_payload(*posts_df.columns).alias("msg_value"))
    assert collect_sorted_rows(
        with_payload(messages_df, *posts_df.columns), *posts_df.columns
    ) == collect_sorted_rows(posts_df)
