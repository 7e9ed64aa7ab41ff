"""Tests for feed readers and consumer group delivery. Malformed payloads are synthetic."""

from pathlib import Path

from postpulse.schemas import TABLE_SCHEMAS
from postpulse.streaming import feeds
from postpulse.streaming.delivery import ConsumerGroupDelivery
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries
from tests.support import at, make_dataframe, message, collect_sorted_rows


def test_each_message_is_accepted_or_rejected_exactly_once(spark, log, out):
    table = feeds.get_feed_table(spark, out, feeds.POLICY_FEED)
    batches = [
        [
            message({"policy_key": "tax", "title": "100% Up"}, "policy"),
            message(b"\xff", "policy"),
        ],
        [message(b'{"policy_key": "tax"}', "policy"), message({}, "raw")],
    ]
    for batch in batches:
        log.add(*batch)
        await_queries(feeds.start_feed(log, feeds.POLICY_FEED, table, AVAILABLE_NOW))
    assert collect_sorted_rows(table.accepted(), "line") == [
        ("Policy Post: 100% Up discusses tax",)
    ]
    assert collect_sorted_rows(table.rejected(), "reason", "msg_value") == [
        ("no_policy_key", b"\xff"),
        ("no_title", b'{"policy_key": "tax"}'),
    ]
    assert Path(out, "policy_group", "_checkpoint").is_dir()


def test_print_feed_shows_sample_and_stores_all_messages(spark, log, out, capsys):
    log.add(
        *(message({"title": "", "month_key": "2024-11"}, "raw") for _ in range(250))
    )
    log.add(message(None, "raw"))
    table = feeds.get_feed_table(spark, out, feeds.RAW_FEED)
    await_queries(*feeds.print_feed(log, feeds.RAW_FEED, table, AVAILABLE_NOW))
    assert (table.accepted().count(), table.rejected().count()) == (250, 1)
    assert "a sample of 20 of 250 rows" in capsys.readouterr().out


def test_feed_subscribes_to_custom_topics_from_latest_offset(spark, log, out):
    feed = feeds.CANDIDATE_FEED.following(["posts_ito_Town"], "latest")
    table = feeds.get_feed_table(spark, out, feed)
    for title in ("backlog", "fresh"):
        post = {"title": title, "candidate_key": "ito"}
        log.add(message(post, "posts_ito_Town"), message(post, "candidate"))
        await_queries(feeds.start_feed(log, feed, table, AVAILABLE_NOW))
    assert collect_sorted_rows(table.accepted(), "line") == [
        ("Candidate Post: fresh mentions ito",)
    ]


def test_consumer_groups_resume_from_latest_commit(spark, log, out):
    commit_rows = [
        (1, "rewound", "raw", 0, 9, at()),
        (2, "rewound", "raw", 0, 6, at()),
        (3, "done", "raw", 0, 9, at()),
    ]
    commits = make_dataframe(spark, commit_rows, TABLE_SCHEMAS["offset_commits"])
    delivery = ConsumerGroupDelivery(spark, out)
    offsets = [("raw", 0, 5), ("raw", 0, 6), ("raw", 1, 0), ("policy", 0, 7)]
    log.add(
        *(message(None, topic, partition_no=p, offset_no=n) for topic, p, n in offsets)
    )
    for _ in range(2):
        await_queries(delivery.start(log, commits, AVAILABLE_NOW))
    delivered = collect_sorted_rows(
        delivery.delivered(), "group_name", "partition_no", "offset_no"
    )
    assert delivered == [("done", 1, 0), ("rewound", 0, 6), ("rewound", 1, 0)]
    positions = collect_sorted_rows(
        delivery.positions(), "group_name", "partition_no", "next_offset"
    )
    assert positions == [
        ("done", 0, 9),
        ("done", 1, 1),
        ("rewound", 0, 7),
        ("rewound", 1, 1),
    ]
