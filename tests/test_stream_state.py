"""Tests for stateful jobs (posts, sessions and streaks). Each job is restarted between batches."""

import pytest

from postpulse.sources.logs import ALL_TOPICS
from postpulse.streaming import alerts, mentions, reactions, sessions
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries
from tests.support import (
    AppendableLog,
    at,
    crash_after_write,
    epoch,
    message,
    collect_sorted_rows,
)


@pytest.fixture(params=["clean stops", "crashes"])
def deliver(request, log, lexicon):
    """Run a job on each batch in order. In crash mode, each batch is replayed after a crash."""

    def run_batches(start_query, table, *batches):
        for batch in batches:
            log.add(*batch)
            if request.param == "crashes":
                with crash_after_write(table):
                    await_queries(start_query(log, lexicon, table, AVAILABLE_NOW))
            await_queries(start_query(log, lexicon, table, AVAILABLE_NOW))

    return run_batches


def make_comment_message(seconds: float, **fields) -> dict:
    return message(
        {"author": "ana", "created_utc": epoch(at()) + seconds, **fields}, "comments"
    )


def test_emits_only_first_message_per_mention(spark, deliver, out):
    first = message({"id": "a"})
    second = message({"id": "a", "num_comments": 1})
    late_duplicate = message(
        {"id": "a", "num_comments": 2}, "posts_drask_X", appended_at=at(days=200)
    )
    other_mention = message({"id": "a", "num_comments": 3}, "posts_velmor")
    table = mentions.first_mention_table(spark, out)
    deliver(
        mentions.start_first_mentions,
        table,
        [second, first, message({})],
        [late_duplicate, other_mention],
    )
    assert collect_sorted_rows(
        table.read(), "keyword", "message_id", "num_comments"
    ) == [
        ("drask", first["message_id"], None),
        ("velmor", other_mention["message_id"], 3),
    ]


def test_older_message_does_not_overwrite_newer_message(spark, deliver, out):
    old_a = message({"id": "a", "score": 1, "title": "bad"})
    new_a = message({"id": "a"})
    old_b = message({"id": "b", "score": 1})
    new_b = message({"id": "b", "title": "good"})
    table = mentions.get_latest_mention_table(spark, out)
    deliver(mentions.start_latest_mentions, table, [new_a, old_b], [old_a, new_b])
    stored_rows = collect_sorted_rows(
        table.read(), "id", "score", "sentiment", "versions"
    )
    assert stored_rows == [("a", None, 0.0, 2), ("b", None, 0.5, 2)]


def test_late_comment_merges_two_sessions(spark, deliver, out):
    first_batch = [
        make_comment_message(0, text="great"),
        make_comment_message(3600),
        make_comment_message(5401),
        make_comment_message(9, author="None"),
    ]
    table = sessions.get_session_table(spark, out)
    deliver(
        sessions.start_sessions,
        table,
        first_batch,
        [make_comment_message(1800.9), make_comment_message(-5)],
    )
    assert collect_sorted_rows(sessions.read_sessions(table)) == [
        ("ana", at(seconds=-5), at(seconds=3600), 4, 0.25),
        ("ana", at(seconds=5401), at(seconds=5401), 1, 0.0),
    ]


def test_streak_spanning_batches_alerts_once(spark, deliver, out):
    titles = ["bad", "good", "awful", "bad", "plain", "bad", "bad", "bad", "bad", "bad"]
    posts = [message({"title": title}) for title in titles]
    other_partition_post = message(
        {"title": "good"}, partition_no=1, appended_at=posts[4]["appended_at"]
    )
    table = alerts.get_alert_table(spark, out)
    deliver(
        alerts.start_streak_alerts,
        table,
        [*posts[:5], other_partition_post],
        posts[5:9],
        posts[9:],
    )
    alert_rows = collect_sorted_rows(
        table.read(), "first_message_id", "message_id", "mean_sentiment"
    )
    assert alert_rows == [
        (posts[2]["message_id"], posts[7]["message_id"], pytest.approx(-0.6))
    ]


def test_posts_and_comments_join_regardless_of_arrival_order(spark, log, tmp_path, out):
    def make_post_message(post_id: str, seconds: float) -> dict:
        return message({"id": post_id, "created_utc": epoch(at()) + seconds})

    comment_log = AppendableLog(spark, tmp_path / "comments")
    table = reactions.get_pair_table(spark, out)
    delays = {"too early": -1, "at once": 0, "just in time": 3600.9, "too late": 3601}
    batches = [
        (
            [make_post_message("a", 0.9), make_post_message("far", 9e6)],
            [make_comment_message(70, id="waiting", post_id="b")],
        ),
        (
            [make_post_message("b", 0)],
            [
                make_comment_message(delay, id=name, post_id="a")
                for name, delay in delays.items()
            ],
        ),
        (
            [make_post_message("b", 60), make_post_message("a", 0)],
            [make_comment_message(0, id=None, post_id="a")],
        ),
    ]
    for new_posts, new_comments in batches:
        log.add(*new_posts)
        comment_log.add(*new_comments)
        await_queries(
            reactions.start_early_comments(
                log, comment_log, table, AVAILABLE_NOW, ALL_TOPICS
            )
        )
    assert collect_sorted_rows(reactions.read_pairs(table)) == [
        ("drask", "a", "at once", 0),
        ("drask", "a", "just in time", 3600),
        ("drask", "b", "waiting", 10),
    ]
