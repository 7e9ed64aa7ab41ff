"""Queries that compare candidates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import candidates
from postpulse.campaign import ELECTION, Campaign
from postpulse.plans.forum import Forum

# A second campaign in the same forums, with three candidates and its own election date.
LOCAL_RACE = Campaign(
    ("nurses", "teachers", "tenants"),
    start="2024-03-01",
    vote_day="2024-10-14",
    end="2024-11-20",
)


def candidate_daily_comparison(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Compute the candidates' daily share of mentions and difference in mean sentiment."""
    mentions = Forum(spark, data_dir).scored_mentions("timestamp")
    return candidates.compare_candidates_daily(
        mentions, campaign.pair, campaign.report_start
    )


def community_candidate_lean(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Compute each community's sentiment gap between the candidates and its significance."""
    forum = Forum(spark, data_dir)
    posts = forum.posts("community", "title")
    return candidates.compute_community_sentiment_gap(
        posts, forum.lexicon, campaign.pair
    )


def community_group_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate candidate sentiment by community group (state, news, policy), with subtotals."""
    forum = Forum(spark, data_dir)
    scored = forum.scored_messages("num_comments")
    return candidates.aggregate_group_sentiment(scored, forum.table("communities"))


def policy_candidate_sentiment(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Aggregate monthly sentiment for each candidate and policy mentioned together."""
    forum = Forum(spark, data_dir)
    posts = forum.posts("title", "created_utc", "num_comments")
    return candidates.aggregate_policy_sentiment(
        posts, forum.lexicon, campaign.candidates, campaign.policies
    )


def race_standings(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = LOCAL_RACE,
    communities: Sequence[str] | None = None,
) -> DataFrame:
    """Rank candidates by sentiment in each community, before and after the election."""
    forum = Forum(spark, data_dir)
    posts = forum.posts("community", "title", "created_utc")
    return candidates.rank_candidates(posts, forum.lexicon, campaign, communities)


def community_group_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged sentiment correlations between news, state and policy communities."""
    forum = Forum(spark, data_dir)
    return candidates.compute_lagged_correlations(
        forum.scored_mentions("timestamp"), forum.table("communities")
    )
