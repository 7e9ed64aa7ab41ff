"""Approximate aggregations that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import sketches
from postpulse.campaign import ELECTION, Campaign
from postpulse.plans.forum import Forum
from postpulse.storage.tables import BatchTable
from postpulse.storage.workspace import allocate_folder


def approx_sentiment_quartiles(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Estimate sentiment quartiles per candidate and day."""
    scored = Forum(spark, data_dir).scored_messages("timestamp")
    return sketches.approximate_quartiles(scored, campaign.report_start)


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per candidate by day, month and overall, from stored sketches."""
    table = BatchTable(
        spark, allocate_folder(spark, "author_sketches"), sketches.AUTHOR_SKETCH_SCHEMA
    )
    messages = Forum(spark, data_dir).messages("author", "timestamp")
    table.write(sketches.build_daily_author_sketches(messages))
    return sketches.estimate_distinct_authors(table.read())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words in the titles and bodies of each candidate's messages."""
    return sketches.find_frequent_words(
        Forum(spark, data_dir).messages("title", "selftext")
    )
