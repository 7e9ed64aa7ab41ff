"""Use a topic model to discover title themes beyond the tracked keywords."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.campaign import CANDIDATES, POLICIES
from postpulse.functions.text import distinct_words, matched_keywords, title_key
from postpulse.learning.common import TrainingConfig
from postpulse.learning.mixture import fit_mixture, with_theme
from postpulse.operators.matching import explode_by_keyword
from postpulse.operators.scoring import Scorer
from postpulse.operators.word_lookup import WordLookup
from postpulse.storage.workspace import checkpoint

DEFAULT_TRAINING_CONFIG = TrainingConfig(max_passes=40, min_posts=5, slots=2**18)

_WORDS_PER_LABEL = 6


def assign_themes(
    posts: DataFrame,
    sentiment_words: DataFrame,
    known_keywords: Sequence[str] = (*CANDIDATES, *POLICIES),
    themes: int = 12,
    seed: int = 1,
    fitting: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Add each post's most likely `theme`, and `theme_words`, that theme's most distinctive words.

    The vocabulary excludes stop words, `sentiment_words` (a table with a `word` column), words
    containing a known keyword, and words in fewer than `fitting.min_posts` distinct titles.
    A title with no vocabulary words gets a null theme. Titles are deduplicated for training so
    that a frequently repeated title does not become a theme of its own.
    """
    posts = checkpoint(posts)
    distinct_titles = checkpoint(
        posts.select(title_key("title").alias("title")).distinct()
    )
    word_counts = _build_vocabulary(
        distinct_titles, sentiment_words, known_keywords, fitting.min_posts
    )
    word_counts = checkpoint(word_counts.withColumn("slot", fitting.slot("word")))
    # The model has one row per hash bucket in use, labelled with the bucket's most frequent word.
    top_word = F.max_by("word", F.struct("count", "word")).alias("word")
    buckets = word_counts.groupBy("slot").agg(F.sum("count").alias("count"), top_word)
    vocabulary = buckets.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    if not vocabulary:
        return posts.selectExpr(
            "*", "int(NULL) AS theme", "string(NULL) AS theme_words"
        )
    bucket_index = vocabulary.select(["slot"]).append_column(
        "number", [np.arange(len(vocabulary))]
    )
    id_lookup = WordLookup(
        word_counts.join(posts.sparkSession.createDataFrame(bucket_index), "slot"),
        "number",
    )

    texts = checkpoint(id_lookup.with_hits(distinct_titles, "title").select("hits"))
    model = fit_mixture(
        texts, "hits", vocabulary["count"].to_numpy(), themes, seed, fitting
    )
    label = F.get(
        F.lit(_build_theme_labels(model, vocabulary["word"].to_pylist())), "theme"
    )
    themed_posts = with_theme(id_lookup.with_hits(posts, "title"), "hits", model)
    return themed_posts.select(*posts.columns, "theme", label.alias("theme_words"))


def aggregate_sentiment_by_theme(
    themed_posts: DataFrame, scorer: Scorer, keywords: Sequence[str] = CANDIDATES
) -> DataFrame:
    """Compute post count, mean sentiment and share of candidate posts per theme and candidate.

    Posts with a null theme are included as their own group.
    """
    share = F.col("posts") / F.sum("posts").over(Window.partitionBy("keyword"))
    return (
        scorer.score(explode_by_keyword(themed_posts, keywords), "title")
        .groupBy("theme", "theme_words", "keyword")
        .agg(F.count("*").alias("posts"), F.avg("sentiment").alias("mean_sentiment"))
        .withColumn("share_of_candidate", share)
    )


def _build_vocabulary(
    titles: DataFrame,
    sentiment_words: DataFrame,
    keywords: Sequence[str],
    min_titles: int,
) -> DataFrame:
    return (
        titles.select(F.explode(distinct_words("title")).alias("word"))
        .groupBy("word")
        .count()
        .filter(F.col("count") >= min_titles)
        .filter(~F.col("word").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .filter(F.size(matched_keywords("word", keywords)) == 0)
        .join(sentiment_words, "word", "left_anti")
    )


def _build_theme_labels(model: np.ndarray, vocabulary: Sequence[str]) -> list[str]:
    """Label each theme with its most overrepresented words, adjusting for theme size."""
    expected = np.outer(model.sum(axis=1), model.sum(axis=0)) / model.sum()
    top_indices = np.argsort((expected - model) / np.sqrt(expected + 1), axis=0)[
        :_WORDS_PER_LABEL
    ]
    return [
        ", ".join(vocabulary[index] for index in column) for column in top_indices.T
    ]
