"""Volume and sentiment trends over time."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import trends
from postpulse.campaign import ELECTION, Campaign
from postpulse.plans.forum import Forum


def rolling_week_sentiment(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Return a gap-filled daily series of seven-day message counts and mean sentiment per topic."""
    scored = Forum(spark, data_dir).scored_messages("timestamp")
    return trends.compute_rolling_weekly_totals(scored, campaign.report_start)


def volume_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a candidate's mentions spiked relative to the previous four weeks."""
    return trends.detect_volume_spikes(
        Forum(spark, data_dir).scored_mentions("timestamp")
    )


def vote_day_shift(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Compare volume and sentiment in the two weeks before and after the vote.

    Results are grouped by community and candidate.
    """
    mentions = Forum(spark, data_dir).scored_mentions("timestamp")
    return trends.compare_before_after(mentions, campaign.vote_day)


def engagement_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's unweighted, vote-weighted and comment-weighted weekly sentiment."""
    mentions = Forum(spark, data_dir).scored_mentions(
        "timestamp", "score", "num_comments"
    )
    return trends.compute_weekly_sentiment(mentions)


def top_discussed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts by comment count per candidate and day."""
    forum = Forum(spark, data_dir)
    mentions = forum.mentions("title", "timestamp", "num_comments")
    return trends.get_most_commented(mentions, forum.lexicon)


def monthly_sentiment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals and month-over-month changes per community and candidate."""
    scored = Forum(spark, data_dir).scored_messages("timestamp", "num_comments")
    return trends.compute_monthly_changes(scored)


def sentiment_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the strongest sentiment change point per community and candidate."""
    return trends.detect_change_points(
        Forum(spark, data_dir).scored_mentions("timestamp")
    )
