"""Run streaming aggregations on the post messages and return their final state."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans.forum import Forum
from postpulse.storage.workspace import allocate_folder
from postpulse.streaming import totals, windows
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries


def stream_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts, comment counts and total sentiment per candidate and month."""
    forum = Forum(spark, data_dir)
    table = totals.monthly_table(spark, allocate_folder(spark, "monthly"))
    log = forum.log("post_messages")
    await_queries(totals.start_monthly_totals(log, forum.lexicon, table, AVAILABLE_NOW))
    return table.read()


def stream_daily_activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and comments per community, candidate and day, storing full totals each batch."""
    table = totals.get_daily_table(spark, allocate_folder(spark, "daily_activity"))
    for log in Forum(spark, data_dir).in_steps("post_messages"):
        await_queries(totals.start_daily_activity(log, table, AVAILABLE_NOW))
    return table.read()


def stream_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by the candidate named in the payload."""
    table = totals.get_candidate_count_table(
        spark, allocate_folder(spark, "candidate_counts")
    )
    log = Forum(spark, data_dir).log("post_messages")
    await_queries(totals.start_candidate_counts(log, table, AVAILABLE_NOW))
    return table.read()


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's sentiment over 24-hour windows that slide every six hours."""
    forum = Forum(spark, data_dir)
    table = windows.get_sliding_window_table(spark, allocate_folder(spark, "sliding"))
    for log in forum.in_steps("post_messages"):
        await_queries(
            windows.start_sliding_sentiment(log, forum.lexicon, table, AVAILABLE_NOW)
        )
    return table.read()


def stream_closed_daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's final message count for daily windows that ended at least a week ago."""
    table = windows.get_closed_day_table(spark, allocate_folder(spark, "closed_days"))
    for log in Forum(spark, data_dir).replay("post_messages", periods=3):
        await_queries(windows.start_closed_days(log, table, AVAILABLE_NOW))
    return table.read()
