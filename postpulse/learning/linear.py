"""Fit linear models on term counts while limiting the gradient data sent to the driver."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.learning.sharded import OptimizationProblem, fit_sharded
from postpulse.storage.workspace import cached


def fit_linear(
    examples: DataFrame,
    encoders: Sequence[Estimator | Transformer],
    estimator: LogisticRegression | LinearRegression,
    max_gradient_bytes: int,
) -> tuple[PipelineModel, bool]:
    """Fit `encoders` and `estimator`, and return the pipeline model and whether it converged.

    The last encoder must be a `CountVectorizer`. The estimator must have an intercept and an L2
    penalty on unstandardised weights, and a classifier must have at least three classes.

    MLlib sends the full gradient to the driver on every iteration. If the total could exceed
    `max_gradient_bytes`, the same optimisation runs with sharded weights instead.
    """
    encoder_model = Pipeline(stages=list(encoders)).fit(examples)
    encoded_df = encoder_model.transform(examples)
    label = F.col(estimator.getLabelCol())
    num_features = encoded_df.select("features").first().features.size
    is_classifier = isinstance(estimator, LogisticRegression)
    num_outputs = examples.select(F.max(label)).first()[0] + 1 if is_classifier else 1
    if 8 * num_features * num_outputs * estimator.getMaxIter() <= max_gradient_bytes:
        model = estimator.fit(encoded_df)
        converged = model.summary.totalIterations < estimator.getMaxIter()
    else:
        fit = _fit_sharded_classifier if is_classifier else _fit_sharded_regression
        with cached(encoded_df.select(label.alias("label"), "features")) as train_df:
            model, converged = fit(train_df, num_features, estimator)
    return PipelineModel([*encoder_model.stages, model]), converged


def _fit_sharded_classifier(
    rows: DataFrame, features: int, estimator: LogisticRegression
) -> tuple[LogisticRegressionModel, bool]:
    class_counts = dict(rows.groupBy(F.col("label").cast("int")).count().collect())
    log_priors = np.log1p(
        [class_counts.get(label, 0) for label in range(max(class_counts) + 1)]
    )
    params = estimator.getRegParam(), estimator.getTol(), estimator.getMaxIter()
    problem = OptimizationProblem(
        _cross_entropy, features, log_priors - log_priors.mean(), *params
    )
    weights, intercepts, converged = fit_sharded(rows, problem)
    model = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        estimator.uid,
        DenseMatrix(*weights.shape, weights.ravel(), isTransposed=True),
        DenseVector(intercepts - intercepts.mean()),
        len(log_priors),
        True,
    )
    return estimator._copyValues(model), converged


def _fit_sharded_regression(
    rows: DataFrame, features: int, estimator: LinearRegression
) -> tuple[LinearRegressionModel, bool]:
    mean, stddev = rows.select(F.avg("label"), F.stddev_samp("label")).first()
    scale = stddev or 1.0
    params = estimator.getRegParam() / scale, estimator.getTol(), estimator.getMaxIter()
    problem = OptimizationProblem(_half_squared_error, features, np.zeros(1), *params)
    standardised_df = rows.withColumn("label", (F.col("label") - mean) / scale)
    weights, intercepts, converged = fit_sharded(standardised_df, problem)
    model = LinearRegressionModel._create_from_java_class(
        "org.apache.spark.ml.regression.LinearRegressionModel",
        estimator.uid,
        DenseVector(scale * weights[0]),
        float(mean + scale * intercepts[0]),
    )
    return estimator._copyValues(model), converged


def _cross_entropy(
    estimates: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    log_probs = estimates - estimates.max(axis=0)
    log_probs -= np.log(np.exp(log_probs).sum(axis=0))
    one_hot = np.arange(len(log_probs))[:, None] == labels
    return -log_probs[one_hot].sum(), np.exp(log_probs) - one_hot


def _half_squared_error(
    estimates: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    errors = estimates - labels
    return (errors**2).sum() / 2, errors
