"""Streaming queries that consume the feeds and return the accepted rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans.forum import Forum
from postpulse.sources.logs import ALL_TOPICS
from postpulse.storage.workspace import allocate_folder
from postpulse.streaming import feeds
from postpulse.streaming.delivery import ConsumerGroupDelivery
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries


def stream_candidate_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short preview of each post on the candidate feed."""
    return _run_feed(
        Forum(spark, data_dir), "feed_messages", feeds.CANDIDATE_FEED
    ).drop("line")


def stream_policy_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy discussed in each post on the policy feed."""
    return _run_feed(Forum(spark, data_dir), "feed_messages", feeds.POLICY_FEED)


def stream_raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truncated title and the month of each post on the raw feed."""
    return _run_feed(Forum(spark, data_dir), "feed_messages", feeds.RAW_FEED)


def stream_clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each comment's text to a single trimmed line."""
    all_topics_feed = replace(feeds.COMMENT_FEED, subscription=ALL_TOPICS)
    return _run_feed(Forum(spark, data_dir), "comment_messages", all_topics_feed).drop(
        "line"
    )


def stream_title_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and comment count of each post message."""
    table = feeds.get_feed_table(
        spark, allocate_folder(spark, "titles"), feeds.TITLE_FEED
    )
    log = Forum(spark, data_dir).log("post_messages")
    await_queries(feeds.start_feed(log, feeds.TITLE_FEED, table, AVAILABLE_NOW))
    return table.accepted().drop("message_id")


def stream_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's feed messages, starting from its last committed offsets."""
    forum = Forum(spark, data_dir)
    delivery = ConsumerGroupDelivery(spark, allocate_folder(spark, "delivery"))
    for log in forum.in_steps("feed_messages"):
        await_queries(delivery.start(log, forum.table("offset_commits"), AVAILABLE_NOW))
    return delivery.delivered().drop("appended_at", "msg_key", "msg_value")


def _run_feed(forum: Forum, table_name: str, feed: feeds.Feed) -> DataFrame:
    table = feeds.get_feed_table(
        forum.spark, allocate_folder(forum.spark, "feed"), feed
    )
    for log in forum.in_steps(table_name, feed.subscription):
        await_queries(feeds.start_feed(log, feed, table, AVAILABLE_NOW))
    return table.accepted()
