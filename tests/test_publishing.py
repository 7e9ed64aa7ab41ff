"""Tests for publishing post listings to topics."""

import json

import pytest

from postpulse.jobs import publishing
from postpulse.operators.payloads import with_payload
from postpulse.schemas import LISTING_SCHEMA
from postpulse.sources.files import append_json_lines, read_files, stream_files
from postpulse.sources.logs import TopicFolder
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries
from tests.support import (
    at,
    epoch,
    make_dataframe,
    make_listing,
    message,
    collect_sorted_rows,
)


@pytest.fixture
def topics(spark, tmp_path):
    return TopicFolder(spark, str(tmp_path / "topics"))


@pytest.fixture
def listings(spark):
    return lambda *rows: make_dataframe(spark, rows, LISTING_SCHEMA)


def sent(topics):
    return collect_sorted_rows(with_payload(topics.read(), "id"), "topic", "id")


def test_published_message_has_key_and_all_json_fields(spark, listings, topics, out):
    post = make_listing(
        "a", 'DRASK "wins"\n😀', author=None, score=-2, created_utc=epoch(at()) + 0.75
    )
    publishing.publish_candidates(listings(post), topics, lines_folder=out)
    [(topic, key, value)] = collect_sorted_rows(
        topics.read(), "topic", "msg_key", "msg_value"
    )
    assert (topic, key) == ("posts_drask_Town", b"drask")
    assert json.loads(value) == {
        "id": "a",
        "title": post["title"],
        "selftext": None,
        "timestamp": "2024-11-01 00:00:00",
        "created_utc": post["created_utc"],
        "author": "None",
        "score": -2,
        "num_comments": None,
        "month_key": "2024-11",
        "candidate_key": "drask",
    }
    [(line,)] = collect_sorted_rows(spark.read.text(out))
    assert line == "post on 2024-11-01 00:00:00 by None mentions drask"


def test_posts_are_counted_before_date_and_keyword_filters(listings, topics):
    start, end = at(), at(days=1)
    time_offsets = {"early": -0.5, "first": 0, "last": 86_400, "late": 86_400.5}
    posts = [
        make_listing(post_id, "velmor", created_utc=epoch(start) + seconds)
        for post_id, seconds in time_offsets.items()
    ]
    posts += [
        make_listing("untitled", None),
        make_listing("elsewhere", "velmor", community="town"),
    ]
    report = publishing.publish_candidates(
        listings(*posts), topics, communities=["Town"], start=start, end=end
    )
    assert sent(topics) == [
        ("posts_velmor_Town", "first"),
        ("posts_velmor_Town", "last"),
    ]
    assert (report.posts_scanned, report.messages_sent) == (5, 2)
    assert report.posts_per_ms == 5 / report.elapsed_ms


def test_publish_unsent_is_idempotent(listings, topics, log):
    log.add(
        message({"id": "a"}, "posts_drask_Other"),
        message({"id": "b"}, "raw"),
        message(None),
    )
    posts_df = listings(
        make_listing("a", "Velmor or Drask"),
        make_listing("b", "Drask"),
        make_listing("b", "Velmor", run_id=2),
    )
    reports = [publishing.publish_unsent(posts_df, topics, [log]) for _ in range(2)]
    assert [report.messages_sent for report in reports] == [2, 0]
    assert sent(topics) == [("posts_velmor_Town", "a"), ("posts_velmor_Town", "b")]


def test_json_lines_round_trip_preserves_values(spark, listings, out):
    posts_df = listings(
        make_listing(
            "a", 'x\n"😀"\r', fetched_at=at(microseconds=1), created_utc=1e9 + 1e-6
        ),
        make_listing("b", None, selftext=""),
    )
    append_json_lines(posts_df, out)
    assert collect_sorted_rows(
        read_files(spark, out, LISTING_SCHEMA, "json")
    ) == collect_sorted_rows(posts_df)


def test_streaming_publisher_resumes_without_resending(
    spark, listings, topics, tmp_path, out
):
    for post_ids in (["a"], ["b", "b"], []):
        append_json_lines(
            listings(*(make_listing(post_id, "drask") for post_id in post_ids)), out
        )
        stream_df = stream_files(spark, out, LISTING_SCHEMA, "json")
        await_queries(
            publishing.start_publishing(
                stream_df, topics, f"{tmp_path}/ck", AVAILABLE_NOW
            )
        )
    assert [post_id for _, post_id in sent(topics)] == ["a", "b", "b"]
    with pytest.raises(ValueError, match="A stream writes"):
        publishing.publish_raw(listings(make_listing("c", "t")), topics)
