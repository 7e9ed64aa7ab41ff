"""Streaming jobs that maintain state per post, author or partition across micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans.forum import Forum
from postpulse.sources.logs import ALL_TOPICS
from postpulse.storage.workspace import allocate_folder
from postpulse.streaming import alerts, mentions, reactions, sessions
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries


def stream_dedup_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate mentions, keeping the first message for each candidate and post."""
    forum = Forum(spark, data_dir)
    table = mentions.first_mention_table(
        spark, allocate_folder(spark, "first_mentions")
    )
    for log in forum.replay("post_messages"):
        await_queries(
            mentions.start_first_mentions(log, forum.lexicon, table, AVAILABLE_NOW)
        )
    return table.read()


def stream_upsert_latest_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest message for each candidate and post, with its version count."""
    forum = Forum(spark, data_dir)
    table = mentions.get_latest_mention_table(
        spark, allocate_folder(spark, "latest_mentions")
    )
    for log in forum.in_steps("post_messages", periods=3):
        await_queries(
            mentions.start_latest_mentions(log, forum.lexicon, table, AVAILABLE_NOW)
        )
    return table.read()


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize comments by author with a maximum gap of 30 minutes, and score each session."""
    forum = Forum(spark, data_dir)
    table = sessions.get_session_table(spark, allocate_folder(spark, "sessions"))
    for log in forum.in_steps("comment_messages"):
        await_queries(
            sessions.start_sessions(
                log, forum.lexicon, table, AVAILABLE_NOW, ALL_TOPICS
            )
        )
    return sessions.read_sessions(table)


def stream_early_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments written within an hour of a candidate post, with their delay."""
    forum = Forum(spark, data_dir)
    table = reactions.get_pair_table(spark, allocate_folder(spark, "early_comments"))
    posts = forum.log("post_messages")
    for comments in forum.in_steps("comment_messages"):
        await_queries(
            reactions.start_early_comments(
                posts, comments, table, AVAILABLE_NOW, ALL_TOPICS
            )
        )
    return reactions.read_pairs(table)


def stream_negative_streak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each streak of five consecutive negative posts in a topic partition."""
    forum = Forum(spark, data_dir)
    table = alerts.get_alert_table(spark, allocate_folder(spark, "alerts"))
    for log in forum.replay("post_messages"):
        await_queries(
            alerts.start_streak_alerts(log, forum.lexicon, table, AVAILABLE_NOW)
        )
    return table.read()
