"""Tests for message log subscriptions, start positions and replays."""

import os

import pytest

from postpulse.jobs.publishing import (
    publish_candidates,
    start_publish_metrics,
    publish_metrics_table,
)
from postpulse.plans.forum import Forum
from postpulse.schemas import LISTING_SCHEMA, MESSAGE_SCHEMA
from postpulse.sources.files import names_up_to
from postpulse.sources.logs import ALL_POSTS, ArchiveLog, Subscription, TopicFolder
from postpulse.sources.replay import compute_period_boundaries, replay
from postpulse.streaming import alerts, delivery
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries
from tests.support import (
    at,
    epoch,
    make_dataframe,
    make_listing,
    message,
    collect_sorted_rows,
    write_tables,
)


def test_subscriptions_match_full_topic_names_case_sensitively(log):
    topic_names = [
        "posts_drask_Town",
        "posts_drask_town",
        "posts_drask_Town2",
        "old_posts_drask",
        "raw",
    ]
    log.add(*(message({}, name) for name in topic_names))
    assert collect_sorted_rows(
        log.read(Subscription.to_posts("drask", "Town")), "topic"
    ) == [(topic_names[0],)]
    assert {row.topic for row in log.read(ALL_POSTS).collect()} == set(topic_names[:3])


def test_subscription_rejects_unknown_start_position():
    with pytest.raises(ValueError, match="start must be"):
        Subscription(start="newest")


@pytest.mark.parametrize(
    ("start", "backlog", "expected"),
    [("earliest", [0], [0, 1, 2]), ("latest", [0], [1, 2]), ("latest", [], [1, 2])],
)
def test_start_position_applies_only_to_first_run(
    spark, log, out, start, backlog, expected
):
    table = delivery.get_archive_table(spark, out)
    for new_offsets in (backlog, [1], [2]):
        for offset in new_offsets:
            log.add(message(None, offset_no=offset, appended_at=at()))
        await_queries(
            delivery.start_archiving(
                log, table, AVAILABLE_NOW, Subscription(start=start)
            )
        )
    assert collect_sorted_rows(ArchiveLog(spark, out).read(), "offset_no") == [
        (n,) for n in expected
    ]


def test_running_stream_discovers_new_topics(spark, tmp_path, out):
    topics = TopicFolder(spark, str(tmp_path / "topics"))
    table = delivery.get_archive_table(spark, out)
    query = delivery.start_archiving(topics, table)
    try:
        for topic_name in ("007", "raw"):
            topics.send(
                make_dataframe(spark, [message(b"x", topic_name)], MESSAGE_SCHEMA)
            )
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(table.read(), "topic", "msg_value") == [
        ("007", b"x"),
        ("raw", b"x"),
    ]


def test_stream_reads_new_file_with_old_mtime(spark, log, out):
    table = delivery.get_archive_table(spark, out)
    for age_days in (0, 400):
        os.utime(log.add(message(None)), (epoch(at(days=-age_days)),) * 2)
        await_queries(delivery.start_archiving(log, table, AVAILABLE_NOW))
    assert table.read().count() == 2


def test_replay_delivers_rows_exactly_once_in_order(spark, out):
    minutes = [5, 0, 0, 9, 3, 3, 3, 7, 1]
    messages_df = make_dataframe(
        spark,
        [message(None, appended_at=at(minutes=n)) for n in minutes],
        MESSAGE_SCHEMA,
    )
    sorted_rows = collect_sorted_rows(messages_df, "appended_at", "message_id")
    snapshots = [
        collect_sorted_rows(ArchiveLog(spark, path).read(), "appended_at", "message_id")
        for path in replay(
            messages_df,
            "appended_at",
            compute_period_boundaries(messages_df, "appended_at", 3),
            out,
        )
    ]
    assert all(snapshot == sorted_rows[: len(snapshot)] for snapshot in snapshots)
    assert 0 < len(snapshots[0]) < len(snapshots[1]) < len(snapshots[2]) == len(minutes)


def test_glob_filter_selects_files_up_to_given_name(spark, tmp_path):
    file_names = sorted(
        ["A", "a", "a b", "a,b", "a-1.x", "a-10.x", "a-2.x", "a]", "b{c}", "é"]
    )
    for name in file_names:
        (tmp_path / name).write_text(name)
    for count, upper_bound in enumerate(file_names, 1):
        matched_df = spark.read.text(
            str(tmp_path), pathGlobFilter=names_up_to(upper_bound)
        )
        assert [name for (name,) in collect_sorted_rows(matched_df)] == file_names[
            :count
        ]


@pytest.mark.parametrize(
    ("minutes", "in_place"), [([1, 2, 3, 4], True), ([4, 2, 3, 1], False)]
)
def test_replay_copies_files_only_when_out_of_order(
    spark, tmp_path, out, minutes, in_place
):
    messages = [message(None, appended_at=at(minutes=n)) for n in minutes]
    forum = Forum(spark, write_tables(tmp_path, parts=4, post_messages=messages))
    table = delivery.get_archive_table(spark, out)
    snapshots = []
    for log in forum.replay("post_messages"):
        assert log.path.startswith(str(tmp_path)) == in_place
        await_queries(delivery.start_archiving(log, table, AVAILABLE_NOW))
        snapshots.append(
            [
                appended_at.minute
                for (appended_at,) in collect_sorted_rows(table.read(), "appended_at")
            ]
        )
    assert snapshots[0] in ([1], [1, 2]) and snapshots[1] == [1, 2, 3, 4]


@pytest.mark.parametrize("parts", [None, 10], ids=["file", "folder"])
def test_replay_splits_at_midpoint_for_file_and_folder_layouts(
    spark, tmp_path, out, parts
):
    tables = {
        "post_messages": [message(None, appended_at=at(minutes=n)) for n in range(250)],
        "post_listings": [
            make_listing(str(n), "drask", fetched_at=at(minutes=n)) for n in range(250)
        ],
    }
    forum = Forum(spark, write_tables(tmp_path, parts, **tables))
    archive_table = delivery.get_archive_table(spark, out)
    metrics_table = publish_metrics_table(spark, f"{out}_tally")
    counts = []
    for log, listings in zip(
        forum.in_steps("post_messages"), forum.landing_listings(), strict=True
    ):
        await_queries(delivery.start_archiving(log, archive_table, AVAILABLE_NOW))
        await_queries(start_publish_metrics(listings, metrics_table, AVAILABLE_NOW))
        counts += [
            archive_table.read().count(),
            metrics_table.read().first().posts_scanned,
        ]
    assert counts[:2] == pytest.approx([125, 125], abs=1) and counts[2:] == [250, 250]


def test_streak_alert_spans_published_batches(spark, lexicon, tmp_path, out):
    topics = TopicFolder(spark, str(tmp_path / "topics"))
    table = alerts.get_alert_table(spark, out)
    negative_posts_df = make_dataframe(
        spark, [make_listing(str(n), "bad Drask") for n in range(3)], LISTING_SCHEMA
    )
    for _ in range(2):
        publish_candidates(negative_posts_df, topics)
        await_queries(alerts.start_streak_alerts(topics, lexicon, table, AVAILABLE_NOW))
    assert table.read().count() == 1
    assert topics.read().select("message_id").distinct().count() == 6
    with pytest.raises(ValueError, match="no offsets"):
        delivery.ConsumerGroupDelivery(spark, f"{out}_groups").start(
            topics, commits=None
        )


@pytest.mark.parametrize("keyword", ["", "van_der"])
def test_subscription_rejects_keyword_invalid_in_topic_name(keyword):
    with pytest.raises(ValueError, match="cannot name a topic"):
        Subscription.to_posts(keyword, "Town")
