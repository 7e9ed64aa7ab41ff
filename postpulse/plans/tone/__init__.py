"""Fine-grained sentiment scores per post, and evaluation of the lexicon and human ratings."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import ratings, tone
from postpulse.campaign import ELECTION, Campaign
from postpulse.operators.latest import get_latest_posts
from postpulse.plans.forum import Forum


def title_and_body_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, body and combined sentiment of each post."""
    forum = Forum(spark, data_dir)
    # Score before selecting each post's latest snapshot to avoid shuffling post bodies.
    scored = tone.title_and_body(forum.table("post_listings"), forum.lexicon)
    score_columns = (
        "title_sentiment",
        "body_sentiment",
        "combined_sentiment",
        "lexicon_hits",
    )
    return get_latest_posts(scored, *score_columns)


def modifier_aware_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score titles with negations inverting, and intensifiers scaling, the next word's polarity."""
    forum = Forum(spark, data_dir)
    return tone.with_modifiers(forum.posts("title"), forum.modified_lexicon)


def targeted_sentiment(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Score the words nearest to each candidate's name in titles that mention both candidates."""
    forum = Forum(spark, data_dir)
    return tone.compute_targeted_sentiment(
        forum.posts("title"), forum.lexicon, campaign.candidates
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count neutral titles and titles that score 0 only because they have no lexicon matches."""
    forum = Forum(spark, data_dir)
    return tone.compute_lexicon_coverage(
        forum.posts("community", "title", "created_utc"), forum.lexicon
    )


def lexicon_vs_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of lexicon predictions against human ratings."""
    forum = Forum(spark, data_dir)
    posts = forum.posts("title")
    return ratings.compute_confusion_matrix(
        posts, forum.table("title_ratings"), forum.lexicon
    )


def neutral_threshold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction accuracy against human ratings for each neutral threshold."""
    forum = Forum(spark, data_dir)
    posts = forum.posts("title")
    return ratings.compute_accuracy_by_threshold(
        posts, forum.table("title_ratings"), forum.lexicon
    )


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inter-rater agreement and positive or negative bias for each rater."""
    return ratings.rater_agreement(Forum(spark, data_dir).table("title_ratings"))
