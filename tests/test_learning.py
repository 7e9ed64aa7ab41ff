"""Tests for ML models: held-out accuracy, exact solutions and recovery of synthetic clusters."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.learning import comment_volume, segments, themes, title_sentiment
from postpulse.learning.spreading import propagate_polarity
from postpulse.learning.title_sentiment import TitleClassifier, classify_posts
from postpulse.learning.word_weights import fit_word_weights
from postpulse.plans import models
from postpulse.schemas import LISTING_SCHEMA
from tests.support import (
    LEXICON,
    at,
    epoch,
    make_dataframe,
    make_listing,
    collect_sorted_rows,
    get_sample_data_dir,
    tokenize_text,
)

RATING_SCHEMA = "post_id string, label int"
FILLER_WORDS = ["plan", "week", "city", "vote", "schön", "выборы"]
EDGE_CASE_TITLES = [None, "", "2024 😀"]


def make_posts_df(spark, titles):
    rows = [(str(n), title) for n, title in enumerate(titles)]
    return make_dataframe(spark, rows, "id string, title string")


def test_classifier_learns_negation_without_data_leakage(spark, out):
    rng = random.Random(1)
    labels = {"fine": 1, "not fine": -1, "poor": -1, "not poor": 1, "news": 0}
    posts = [make_listing(f"odd{n}", title) for n, title in enumerate(EDGE_CASE_TITLES)]
    ratings = []
    for n in range(500):
        phrase = rng.choice(list(labels))
        day = -1 if n < 400 else 0
        title = f"{rng.choice(FILLER_WORDS)} {rng.choice([phrase, phrase.upper()])}"
        posts.append(make_listing(str(n), title, created_utc=epoch(at(days=day))))
        ratings += [(str(n), labels[phrase]), (str(n), None)]
    # These test labels contradict the training labels, so data leakage would raise accuracy.
    posts += [make_listing(f"new{n}", "city news") for n in range(100)]
    ratings += [(f"new{n}", 1) for n in range(100)]
    predictions, evaluation = classify_posts(
        make_dataframe(spark, posts, LISTING_SCHEMA),
        make_dataframe(spark, ratings, RATING_SCHEMA),
        out,
    )
    assert (evaluation.test_posts, evaluation.model) == (200, 0.5)
    assert predictions.where("predicted IN (-1, 0, 1)").count() == len(posts)
    scored = TitleClassifier(out).score(
        make_posts_df(spark, ["Not poor", "not fine", None]), "title"
    )
    assert collect_sorted_rows(scored, "id", "sentiment") == [
        ("0", 1.0),
        ("1", -1.0),
        ("2", 0.0),
    ]


def test_classifier_beats_majority_class_baseline_on_sample_data(spark):
    posts = models.learned_title_sentiment(
        spark, get_sample_data_dir("sf0.01")
    ).toPandas()
    train, test = (posts[posts.split == split] for split in ("train", "test"))
    baseline = (test.label == train.label.mode().min()).mean()
    assert (test.label == test.predicted).mean() >= baseline + 0.10


def test_volume_model_learns_from_features_known_at_posting_time(spark, out):
    rng = random.Random(2)
    posts = [
        make_listing(f"odd{n}", t, author=None, num_comments=-1)
        for n, t in enumerate(EDGE_CASE_TITLES)
    ]
    for n in range(600):
        community = rng.choice(["Big", "Small"])
        title = rng.choice(["scandal", "minutes", None])
        comment_count = (20 if community == "Big" else 1) * (
            5 if title == "scandal" else 1
        )
        features = {
            "community": community,
            "created_utc": epoch(at(days=-1 if n < 450 else 0)),
        }
        posts.append(
            make_listing(str(n), title, num_comments=comment_count, **features)
        )
    listings = comment_volume.with_body_length(
        make_dataframe(spark, posts, LISTING_SCHEMA)
    )
    predictions, evaluation = comment_volume.predict_comment_volume(listings, out)
    assert evaluation.test_posts == 150 and evaluation.model < 0.5 * evaluation.baseline
    valid_counts = (
        predictions.where("predicted_log_comments BETWEEN 0 AND 10")
        .groupBy("split")
        .count()
    )
    assert collect_sorted_rows(valid_counts) == [
        ("test", 150),
        ("train", 450),
        ("unknown", 3),
    ]


def test_volume_model_beats_mean_baseline_on_sample_data(spark):
    posts = models.learned_comment_volume(
        spark, get_sample_data_dir("sf0.01")
    ).toPandas()
    train, test = (posts[posts.split == split] for split in ("train", "test"))
    actual = np.log1p(test.num_comments)
    baseline = np.linalg.norm(actual - np.log1p(train.num_comments).mean())
    assert np.linalg.norm(actual - test.predicted_log_comments) <= 0.9 * baseline


@pytest.mark.parametrize("vector_limit", [100, 0], ids=["vector", "joined"])
@pytest.mark.parametrize(
    "labels", [[-1, 0, 1, 1], [1], [0]], ids=["mixed", "constant", "zero"]
)
def test_word_weights_match_exact_ridge_solution(spark, vector_limit, labels):
    rng = random.Random(3)
    titles = [f"the {' '.join(rng.choices(FILLER_WORDS, k=3))}" for _ in range(150)] + [
        "the rare"
    ]
    y = np.array(
        [min(labels) if "plan" in title else rng.choice(labels) for title in titles]
    )
    ratings = make_dataframe(
        spark, [(str(n), label) for n, label in enumerate(y)], RATING_SCHEMA
    )
    vocabulary = sorted(["the", *FILLER_WORDS])
    features = np.array(
        [[word in title.split() for word in vocabulary] for title in titles], float
    )
    expected = np.linalg.solve(
        features.T @ features + 10 * np.eye(len(vocabulary)), features.T @ y
    )
    posts = make_posts_df(spark, titles + EDGE_CASE_TITLES)
    assert collect_sorted_rows(
        fit_word_weights(posts, ratings, vector_limit=vector_limit)
    ) == [
        (word, count, pytest.approx(weight, abs=1e-3))
        for word, count, weight in zip(vocabulary, features.sum(axis=0), expected)
    ]


@pytest.mark.parametrize("broadcast_rows", [100, 0], ids=["broadcast", "joined"])
def test_polarity_propagation_matches_reference_implementation(
    spark, lexicon, broadcast_rows
):
    rng = random.Random(4)
    titles = [" ".join(rng.choices([*LEXICON, *FILLER_WORDS], k=3)) for _ in range(80)]
    titles += ["Great PLAN"] * 30 + ["rare awful week"] + EDGE_CASE_TITLES
    word_sets = [set(tokenize_text(title)) for title in titles if tokenize_text(title)]
    unknown = set().union(*word_sets) - LEXICON.keys()
    polarity = dict.fromkeys(unknown, 0.0) | {
        word: pol / 10_000 for word, pol in LEXICON.items()
    }
    for _ in range(3):
        means = [
            (words, np.mean([polarity[word] for word in words])) for words in word_sets
        ]
        polarity |= {
            word: np.mean([mean for words, mean in means if word in words])
            for word in unknown
        }
    propagated = propagate_polarity(
        make_posts_df(spark, titles), lexicon, 3, broadcast_rows=broadcast_rows
    )
    assert collect_sorted_rows(propagated) == [
        (word, sum(word in words for words in word_sets), pytest.approx(polarity[word]))
        for word in sorted(unknown - {"rare"})
    ]


def test_segmentation_recovers_synthetic_clusters(spark):
    rng = random.Random(5)
    centroids = [(0.9, 0.6, 0.0), (0.9, -0.6, 0.0), (0.1, 0.0, 0.6), (0.1, 0.0, -0.6)]
    rows = [
        (str(n), *(rng.gauss(mean, 0.05) for mean in centroids[n % 4]))
        for n in range(200)
    ]
    stances = make_dataframe(
        spark, rows, "author string, share double, first double, second double"
    )
    authors = segments.segment_authors(stances).collect()
    assignments = {(int(row.author) % 4, row.segment) for row in authors}
    assert len(assignments) == 4 and {segment for _, segment in assignments} == {
        0,
        1,
        2,
        3,
    }


def test_segmentation_converges_to_compact_clusters_on_sample_data(spark):
    authors = models.learned_author_segments(
        spark, get_sample_data_dir("sf0.01")
    ).toPandas()
    points = authors.iloc[:, 1:4].to_numpy()
    labels = authors.segment.to_numpy()
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.65 * len(points) * points.var(
        axis=0
    ).sum()


def test_theme_model_recovers_synthetic_themes(spark, lexicon_entries):
    rng = random.Random(6)
    theme_words = [
        ["rent", "zoning", "tenants", "mortgage", "builders", "housing"],
        ["judge", "jury", "appeal", "ruling", "lawsuit", "court"],
    ]
    titles = [
        f"The good Velmor {' '.join(rng.sample(theme_words[n % 2], 3))}"
        for n in range(200)
    ]
    themed = themes.assign_themes(
        make_posts_df(spark, titles + EDGE_CASE_TITLES), lexicon_entries, themes=2
    )
    assert themed.where(F.isnull("theme")).count() == len(EDGE_CASE_TITLES)
    counts = Counter(
        (int(row.id) % 2, frozenset(row.theme_words.split(", ")))
        for row in themed.dropna(subset="theme").collect()
    )
    assert counts == {
        (index, frozenset(words)): 100 for index, words in enumerate(theme_words)
    }


def make_unique_word(id_col):
    """Encode each integer ID as a unique alphabetic token."""
    return F.concat(
        F.lit("zq"), F.translate(id_col.cast("string"), "0123456789", "abcdefghij")
    )


def large_vocabulary_titles(spark):
    """Generate titles in which each of 140,000 distinct words appears three times overall."""
    words = F.transform(
        F.sequence(F.lit(0), F.lit(699)),
        lambda n: make_unique_word(n * 200 + F.col("own")),
    )
    ids = spark.range(600).withColumn("own", F.col("id") % 200)
    return ids.select(F.array_join(words, " ").alias("title"), "id")


def test_classifier_learns_rare_words_in_large_vocabulary(spark, out):
    filler_df = large_vocabulary_titles(spark).select(
        "title", (F.col("id") % 3 - 1).alias("label")
    )
    rare_df = make_dataframe(
        spark, [("gem gem gem", 1), ("dud dud dud", -1)] * 2, "title string, label long"
    )
    classifier = title_sentiment.train_classifier(filler_df.union(rare_df), out)
    scored = classifier.score(make_posts_df(spark, ["gem gem", "dud dud"]), "title")
    assert collect_sorted_rows(scored, "id", "sentiment") == [("0", 1.0), ("1", -1.0)]


def test_volume_model_learns_rare_words_in_large_vocabulary(spark, out):
    filler_df = large_vocabulary_titles(spark).select(
        "title", F.lit(3).alias("num_comments")
    )
    rare_df = make_dataframe(
        spark, [("gem", 5000)] * 2, "title string, num_comments int"
    )
    defaults = {
        "community": "Town",
        "author": "ana",
        "body_length": 0,
        "created_utc": 0.0,
    }
    defaults = {name: F.lit(value) for name, value in defaults.items()}
    model = comment_volume.train_model(
        filler_df.union(rare_df).withColumns(defaults), out
    )
    predictions = comment_volume.predict(
        model, make_posts_df(spark, ["gem", "unseen"]).withColumns(defaults)
    )
    (_, with_word), (_, without_word) = collect_sorted_rows(
        predictions, "id", "predicted_log_comments"
    )
    assert with_word > without_word + 0.1


def test_theme_model_covers_large_vocabulary_and_warns_if_not_converged(
    spark, lexicon_entries, caplog
):
    posts = spark.range(25_000).select(make_unique_word(F.col("id")).alias("title"))
    posts = posts.union(
        posts.select(F.concat("title", F.lit(" "), F.left("title", F.lit(3))))
    )
    single_pass_config = replace(
        themes.DEFAULT_TRAINING_CONFIG, min_posts=1, max_passes=1
    )
    themed = themes.assign_themes(posts, lexicon_entries, fitting=single_pass_config)
    assert themed.where(F.isnull("theme")).isEmpty()
    assert "had not settled after 1 passes" in caplog.text
