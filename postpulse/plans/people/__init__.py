"""Queries that analyze post and comment authors."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import authors, opinion
from postpulse.campaign import ELECTION, Campaign
from postpulse.plans.forum import Forum


def author_activity_profiles(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Profile each author's post volume, communities and sentiment toward each candidate."""
    forum = Forum(spark, data_dir)
    posts = forum.posts("author", "community", "title", "created_utc")
    return authors.build_author_profiles(posts, forum.lexicon, campaign.candidates)


def coordinated_author_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that post the same titles within ten minutes of each other."""
    posts = Forum(spark, data_dir).posts("author", "title", "created_utc")
    return authors.find_coordinated_groups(posts)


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by PageRank on the reply graph."""
    forum = Forum(spark, data_dir)
    comments = forum.comments("parent_id", "post_id", "author")
    return authors.rank_authors_by_influence(forum.posts("author"), comments)


def author_balanced_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly candidate sentiment, weighting authors equally regardless of post count."""
    mentions = Forum(spark, data_dir).scored_mentions("author", "timestamp")
    return opinion.compute_author_balanced_sentiment(mentions)


def author_stance_changes(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Count authors per candidate who changed stance or stopped posting after the election."""
    mentions = Forum(spark, data_dir).scored_mentions("author", "timestamp")
    return opinion.count_stance_transitions(mentions, campaign.vote_day)


def cross_camp_replies(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Summarize replies and their sentiment within and between the candidates' supporter groups."""
    forum = Forum(spark, data_dir)
    comments = forum.scored_comments("parent_id", "post_id", "author")
    posts = forum.posts("author", "title")
    return authors.summarize_replies_by_affiliation(
        posts, comments, forum.lexicon, campaign.pair
    )
