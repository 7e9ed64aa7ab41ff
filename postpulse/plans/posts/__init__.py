"""Queries that analyze posts and their engagement (votes and comments)."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import comments, posts
from postpulse.plans.forum import Forum

LISTING_LIMIT = 100


def newest_posts_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent posts in each community."""
    posts_df = Forum(spark, data_dir).posts(
        "community", "title", "created_utc", "num_comments"
    )
    return posts.get_latest_posts(posts_df, LISTING_LIMIT)


def crossposted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles posted in multiple communities, with their origin and how fast they spread."""
    posts_df = Forum(spark, data_dir).posts(
        "community", "title", "created_utc", "num_comments"
    )
    return posts.find_crossposts(posts_df)


def post_engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each post's votes and comments between consecutive fetches."""
    return posts.compute_engagement_growth(
        Forum(spark, data_dir).table("post_listings")
    )


def sentiment_engagement_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of comment volume on title sentiment for each community."""
    forum = Forum(spark, data_dir)
    return posts.fit_engagement_regression(
        forum.posts("community", "title", "num_comments"), forum.lexicon
    )


def comment_reaction_by_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each post's title sentiment with the sentiment of its comments."""
    forum = Forum(spark, data_dir)
    scored = forum.scored_comments("post_id", "author")
    return comments.summarize_comments_by_post(
        forum.posts("title"), scored, forum.lexicon
    )


def comment_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each comment thread's size, depth, root sentiment and reply sentiment."""
    return comments.summarize_threads(
        Forum(spark, data_dir).scored_comments("parent_id", "post_id")
    )
