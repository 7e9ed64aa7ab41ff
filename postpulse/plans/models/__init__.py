"""Queries that train machine learning models on posts and title ratings."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.campaign import ELECTION, Campaign
from postpulse.learning import comment_volume, segments, themes
from postpulse.learning.spreading import propagate_polarity
from postpulse.learning.title_sentiment import classify_posts
from postpulse.learning.word_weights import fit_word_weights
from postpulse.operators.latest import get_latest_posts
from postpulse.plans.forum import Forum
from postpulse.storage.workspace import allocate_folder


def learned_title_sentiment(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Predict each post's sentiment label with a classifier trained on human ratings."""
    forum = Forum(spark, data_dir)
    folder = allocate_folder(spark, "title_classifier")
    posts = forum.posts("title", "created_utc")
    ratings = forum.table("title_ratings")
    predictions, _ = classify_posts(posts, ratings, folder, campaign.training_end)
    return predictions


def learned_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each frequent title word to human ratings."""
    forum = Forum(spark, data_dir)
    return fit_word_weights(forum.posts("title"), forum.table("title_ratings"))


def spread_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate polarity from lexicon words to co-occurring out-of-vocabulary words."""
    forum = Forum(spark, data_dir)
    return propagate_polarity(forum.posts("title"), forum.lexicon)


def learned_comment_volume(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Predict each post's ln(1 + comments) from features available at posting time."""
    listings = comment_volume.with_body_length(
        Forum(spark, data_dir).table("post_listings")
    )
    input_cols = ("community", "author", "title", "body_length", "created_utc")
    posts = get_latest_posts(listings, *input_cols, "num_comments")
    folder = allocate_folder(spark, "volume_model")
    predictions, _ = comment_volume.predict_comment_volume(
        posts, folder, campaign.training_end
    )
    return predictions


def learned_author_segments(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Cluster authors into four segments by candidate mentions and sentiment."""
    forum = Forum(spark, data_dir)
    stances = segments.compute_author_stances(
        forum.posts("author", "title"), forum.lexicon, campaign.pair
    )
    return segments.segment_authors(stances)


def learned_title_themes(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Extract themes from titles and aggregate post counts and sentiment by theme and candidate."""
    forum = Forum(spark, data_dir)
    lexicon_words, modifiers = (
        forum.table(name).select("word") for name in ("lexicon", "word_modifiers")
    )
    keywords = (*campaign.candidates, *campaign.policies)
    themed_posts = themes.assign_themes(
        forum.posts("title"), lexicon_words.union(modifiers), keywords
    )
    return themes.aggregate_sentiment_by_theme(
        themed_posts, forum.lexicon, campaign.candidates
    )
