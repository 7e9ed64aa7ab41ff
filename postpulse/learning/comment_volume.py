"""Predict a post's comment count from features available at posting time."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.campaign import TRAINING_END
from postpulse.functions.text import distinct_words, or_empty
from postpulse.functions.times import TimestampLike, from_epoch
from postpulse.learning.common import (
    Evaluation,
    TrainingConfig,
    build_ridge_estimator,
    save_evaluation,
    split_by_time,
)
from postpulse.learning.linear import fit_linear
from postpulse.storage.workspace import checkpoint

logger = logging.getLogger(__name__)

DEFAULT_TRAINING_CONFIG = TrainingConfig(max_passes=120)

_L2_PENALTY = 60.0

# Repeating a term k times divides its L2 penalty by k^2. Community effects vary far more than
# word effects, so they are regularised less.
_COMMUNITY_FEATURE_WEIGHT = 6
_METADATA_FEATURE_WEIGHT = 2


def train_model(
    posts: DataFrame, folder: str, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> PipelineModel:
    """Fit and save a ridge regression of ln(1 + `num_comments`).

    If `posts` is empty, the model always predicts 0.
    """
    examples = checkpoint(
        posts.select(_terms(config), F.log1p("num_comments").alias("label"))
    )
    if examples.isEmpty():
        placeholder_df = posts.sparkSession.range(config.min_posts)
        examples = placeholder_df.selectExpr("array('') AS terms", "0D AS label")
    regression = build_ridge_estimator(
        examples, _L2_PENALTY, maxIter=config.max_passes, tol=1e-5
    )
    encoders = [config.counter("terms", kinds=3)]
    model, converged = fit_linear(examples, encoders, regression, config.gradient_bytes)
    config.report("volume model", converged)
    model.save(f"{folder}/model")
    return model


def predict(
    model: PipelineModel,
    posts: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Add a non-negative `predicted_log_comments`. `config` must match the training config."""
    prediction = F.greatest("prediction", F.lit(0.0)).alias("predicted_log_comments")
    return model.transform(posts.select("*", _terms(config))).select(
        *posts.columns, prediction
    )


def predict_comment_volume(
    posts: DataFrame,
    folder: str,
    training_end: TimestampLike = TRAINING_END,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> tuple[DataFrame, Evaluation]:
    """Train on posts before `training_end`, predict all posts, and evaluate on the later ones.

    The model and its evaluation are saved in `folder`.
    """
    split = F.when(F.col("num_comments") >= 0, split_by_time(training_end)).otherwise(
        "unknown"
    )
    posts = checkpoint(posts.withColumn("split", split))
    train_df = posts.filter("split = 'train'")
    predictions = predict(train_model(train_df, folder, config), posts, config).select(
        "id", "split", "num_comments", "predicted_log_comments"
    )
    actual = F.log1p("num_comments")
    train_mean = train_df.select(F.avg(actual)).first()[0] or 0.0
    evaluation = save_evaluation(
        predictions.filter("split = 'test'"),
        "root mean squared error",
        model=F.sqrt(F.avg((actual - F.col("predicted_log_comments")) ** 2)),
        baseline=F.sqrt(F.avg((actual - train_mean) ** 2)),
        folder=f"{folder}/evaluation",
    )
    logger.info("Comment volume %s", evaluation)
    return predictions, evaluation


def with_body_length(listings: DataFrame) -> DataFrame:
    """Add `body_length`, the model's only `selftext` feature, to avoid shuffling post bodies."""
    return listings.withColumn("body_length", F.octet_length(or_empty("selftext")))


def _terms(config: TrainingConfig) -> Column:
    """Hash metadata, author and title word features, each group into its own namespace."""

    def categorical_feature(
        name: str, value: Column, weight: int = _METADATA_FEATURE_WEIGHT
    ) -> Column:
        return F.array_repeat(F.concat_ws("=", F.lit(name), value), weight)

    metadata = F.concat(
        categorical_feature("community", F.col("community"), _COMMUNITY_FEATURE_WEIGHT),
        categorical_feature("body", F.floor(F.log1p("body_length"))),
        categorical_feature("question", F.col("title").contains("?")),
        categorical_feature("hour", F.hour(from_epoch("created_utc")), weight=1),
    )
    groups = {
        "t": metadata,
        "a": categorical_feature("author", F.col("author")),
        "w": distinct_words("title"),
    }
    return F.concat(
        *(config.hashed(terms, namespace) for namespace, terms in groups.items())
    ).alias("terms")
