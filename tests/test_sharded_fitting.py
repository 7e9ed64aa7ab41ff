"""Test that models with sharded weights match MLlib without collecting gradients each iteration."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from postpulse.learning import comment_volume, sharded, title_sentiment
from tests.support import make_dataframe, collect_sorted_rows
from tests.test_learning import FILLER_WORDS, EDGE_CASE_TITLES, large_vocabulary_titles


@pytest.fixture
def rated(spark, monkeypatch):
    """Synthetic labeled titles, with the shard size reduced so the model spans several shards."""
    monkeypatch.setattr(sharded, "_SHARD_WEIGHTS", 50)
    rng = random.Random(1)
    titles = [
        " ".join(rng.choices(FILLER_WORDS, k=rng.randint(1, 5))) for _ in range(300)
    ]
    rows = [
        (title, 1 if "plan" in title else rng.choice([-1, 0, 1])) for title in titles
    ]
    return make_dataframe(
        spark,
        rows + [(title, 0) for title in EDGE_CASE_TITLES],
        "title string, label int",
    )


@pytest.mark.parametrize(
    ("passes", "warnings"), [(3, 2), (26, 0)], ids=["short", "settled"]
)
def test_sharded_classifier_matches_mllib_and_warns_if_not_converged(
    rated, out, caplog, passes, warnings
):
    def fit(gradient_bytes):
        config = replace(
            title_sentiment.FITTING, max_passes=passes, gradient_bytes=gradient_bytes
        )
        title_sentiment.train_classifier(rated, f"{out}/{gradient_bytes}", config)
        model = PipelineModel.load(f"{out}/{gradient_bytes}/model").stages[-1]
        return np.column_stack(
            [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
        )

    assert fit(0) == pytest.approx(fit(2**30), abs=1e-6)
    assert caplog.text.count(f"had not settled after {passes} passes") == warnings


@pytest.mark.parametrize("count", [3, 303], ids=["fewer posts than tasks", "all"])
def test_sharded_comment_volume_model_matches_mllib(rated, out, count):
    posts_df = rated.limit(count).selectExpr(
        "title",
        "length(concat_ws('', title)) + 10 * (label + 1) AS num_comments",
        "'Town' AS community",
        "string(pmod(hash(title), 60)) AS author",
        "0 AS body_length",
        "0D AS created_utc",
    )

    def fit(gradient_bytes):
        config = replace(
            comment_volume.DEFAULT_TRAINING_CONFIG,
            max_passes=5,
            gradient_bytes=gradient_bytes,
        )
        comment_volume.train_model(posts_df, f"{out}/{gradient_bytes}", config)
        model = PipelineModel.load(f"{out}/{gradient_bytes}/model").stages[-1]
        return np.append(model.coefficients.toArray(), model.intercept)

    assert fit(0) == pytest.approx(fit(2**30), abs=1e-6)


def test_large_vocabulary_gradients_are_not_collected_to_driver(
    spark, out, monkeypatch
):
    monkeypatch.setattr(
        LogisticRegression, "_fit", lambda *_: pytest.fail("gathers gradients")
    )
    training_df = large_vocabulary_titles(spark).select(
        "title", (F.col("id") % 3 - 1).alias("label")
    )
    classifier = title_sentiment.train_classifier(training_df, out)
    assert (
        len(collect_sorted_rows(classifier.score(training_df, "title"), "sentiment"))
        == 600
    )
    assert PipelineModel.load(f"{out}/model").stages[-1].numFeatures > 200_000
