"""Run the scoring job on the post messages and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics.daily import build_modifier_report
from postpulse.campaign import ELECTION, Campaign
from postpulse.plans.forum import Forum
from postpulse.schemas import POST_FIELDS
from postpulse.sources.logs import Subscription
from postpulse.storage.scored import ScoredTable
from postpulse.storage.workspace import allocate_folder
from postpulse.streaming import scoring, totals
from postpulse.streaming.progress import record_progress, get_scoring_progress_table
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries

_CONTENT_COLUMNS = (*POST_FIELDS, "combined_text", "sentiment")


def stream_score_one_topic(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Return the scored posts for one candidate and community from that topic's dedicated table."""
    forum = Forum(spark, data_dir)
    root = allocate_folder(spark, "scored")
    topic_parts = campaign.followed
    for log in forum.in_steps("post_messages", Subscription.to_posts(*topic_parts)):
        await_queries(
            scoring.start_topic_scoring(
                log, forum.lexicon, *topic_parts, root, AVAILABLE_NOW
            )
        )
    return (
        ScoredTable.of_topic(spark, root, *topic_parts).read().select(*_CONTENT_COLUMNS)
    )


def stream_score_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored posts for all topics from one table partitioned by community and keyword."""
    scored_table = _score_all_topics(Forum(spark, data_dir), periods=2)
    return scored_table.read().select(
        "message_id", "community", "keyword", *_CONTENT_COLUMNS
    )


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, duration, throughput and invalid messages per scoring micro-batch."""
    return get_scoring_progress_table(
        _score_all_topics(Forum(spark, data_dir), periods=3)
    ).read()


def stream_scores_with_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write scored rows and daily totals to two concurrent sinks, then reconcile them by day."""
    forum = Forum(spark, data_dir)
    scored_table = ScoredTable(spark, allocate_folder(spark, "scored"))
    daily_table = totals.get_daily_table(
        spark, allocate_folder(spark, "daily_activity")
    )
    log = forum.log("post_messages")
    totals.run_scores_with_daily_totals(
        log, forum.lexicon, scored_table, daily_table, AVAILABLE_NOW
    )
    return totals.reconcile_daily_totals(daily_table.read(), scored_table.read())


def stream_negation_aware_report(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Run the scoring job with negation and intensifier handling and return its daily report."""
    forum = Forum(spark, data_dir)
    scored_table = ScoredTable(spark, allocate_folder(spark, "scored"))
    for log in forum.in_steps("post_messages"):
        await_queries(
            scoring.start_scoring(
                log, forum.modified_lexicon, scored_table, AVAILABLE_NOW
            )
        )
    return build_modifier_report(
        scored_table.read(), forum.modified_lexicon, campaign.report_start
    )


def _score_all_topics(forum: Forum, periods: int) -> ScoredTable:
    scored_table = ScoredTable(forum.spark, allocate_folder(forum.spark, "scored"))
    progress_table = get_scoring_progress_table(scored_table)
    for log in forum.in_steps("post_messages", periods=periods):
        record_progress(
            scoring.start_scoring(log, forum.lexicon, scored_table, AVAILABLE_NOW),
            progress_table,
        )
    return scored_table
