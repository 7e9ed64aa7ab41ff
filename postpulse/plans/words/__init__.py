"""Word usage analysis for post titles."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import words
from postpulse.campaign import ELECTION, Campaign
from postpulse.plans.forum import Forum


def sentiment_driver_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words that most raise, and most lower, sentiment per candidate and month."""
    forum = Forum(spark, data_dir)
    return words.find_top_sentiment_words(
        forum.mentions("title", "timestamp"), forum.table("lexicon")
    )


def trending_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty fastest-rising title words for each week."""
    return words.find_trending_words(
        Forum(spark, data_dir).posts("title", "created_utc")
    )


def watch_term_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posts, communities and sentiment by month for each watchlist term."""
    forum = Forum(spark, data_dir)
    posts = forum.posts("community", "title", "created_utc")
    return words.summarize_term_mentions(
        posts, forum.table("watch_terms"), forum.lexicon
    )


def distinctive_candidate_words(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Return the 25 title words that best distinguish each candidate's posts from the opponent's."""
    return words.find_distinctive_words(
        Forum(spark, data_dir).posts("title"), campaign.pair
    )
