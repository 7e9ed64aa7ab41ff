"""The daily sentiment report and its supporting analyses."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import comments, daily
from postpulse.campaign import ELECTION, Campaign
from postpulse.jobs import reporting
from postpulse.operators.scoring import Lexicon, score_messages
from postpulse.plans.forum import Forum
from postpulse.storage.scored import ScoredTable
from postpulse.storage.workspace import allocate_folder


def daily_sentiment_report(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Report sentiment box-plot statistics, posts and comments per community, candidate and day."""
    table = _build_scored_table(Forum(spark, data_dir))
    return reporting.write_daily_report(
        table, allocate_folder(spark, "report"), campaign.report_start
    )


def listings_to_daily_report(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Run the end-to-end pipeline: publish listings, score the stream and build the daily report."""
    forum = Forum(spark, data_dir)
    root = allocate_folder(spark, "chain")
    listings = forum.table("post_listings")
    return reporting.report_from_listings(
        listings, forum.lexicon, root, campaign.candidates, campaign.report_start
    )


def daily_sentiment_outliers(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Return messages whose sentiment is outside the whiskers of their topic's daily box plot."""
    scored = Forum(spark, data_dir).scored_messages("id", "timestamp")
    return daily.find_daily_outliers(scored, campaign.report_start)


def daily_comment_report(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Report daily sentiment box-plot statistics for the comments on each candidate's posts."""
    scored = Forum(spark, data_dir).scored_comments("title", "created_utc")
    return comments.daily_comment_report(scored, campaign.candidates)


def scored_table_overview(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Summarize the scored table's size and its month and day coverage per community and candidate."""
    return daily.build_table_overview(
        _build_scored_table(Forum(spark, data_dir)).read(), campaign.report_start
    )


def lexicon_change_impact(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Report the days whose metrics `lexicon_next` would change, and how, ahead of a backfill."""
    forum = Forum(spark, data_dir)
    messages = forum.messages("title", "timestamp")
    proposed_lexicon = Lexicon(forum.table("lexicon_next"))
    return daily.compare_scorers(
        messages, forum.lexicon, proposed_lexicon, campaign.report_start
    )


def _build_scored_table(forum: Forum) -> ScoredTable:
    table = ScoredTable(
        forum.spark, allocate_folder(forum.spark, "scored"), positions=False
    )
    table.create(score_messages(forum.table("post_messages"), forum.lexicon))
    return table
