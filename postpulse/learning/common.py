"""Shared ML utilities: time-based splits, feature hashing, ridge regression and evaluation."""

import logging
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import ColumnOrName
from postpulse.functions.times import TimestampLike, timestamp_literal

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for model training.

    Attributes:
        max_passes: Maximum number of iterations. A warning is logged if training reaches it
            without converging.
        min_posts: Minimum number of posts a feature must occur in. Rarer features only add noise.
        slots: Number of feature hashing buckets, independent of the vocabulary size.
        gradient_bytes: Limit on the total gradient bytes sent to the driver. A linear model that
            could exceed it is trained with its weights sharded across the executors.
    """

    max_passes: int
    min_posts: int = 2
    slots: int = 2**20
    gradient_bytes: int = 128 << 20

    def slot(self, term: ColumnOrName) -> Column:
        """Return the term's hash bucket."""
        return F.pmod(F.xxhash64(term), F.lit(self.slots))

    def hashed(self, terms: ColumnOrName, namespace: str = "") -> Column:
        """Map terms to hashed feature names. Terms in different namespaces never collide."""
        return F.transform(
            terms,
            lambda term: F.concat(F.lit(namespace), self.slot(term).cast("string")),
        )

    def counter(self, input_col: str, kinds: int = 1) -> CountVectorizer:
        """Build a vectorizer for hashed terms, sized to hold all buckets of `kinds` namespaces.

        Only buckets in use are indexed, because MLlib scans sparse weights for every row.
        """
        vocab_size = kinds * self.slots
        return CountVectorizer(
            inputCol=input_col,
            outputCol="features",
            vocabSize=vocab_size,
            minDF=self.min_posts,
        )

    def report(self, model: str, settled: bool) -> None:
        """Log a warning if training did not converge."""
        if not settled:
            logger.warning(
                "The %s had not settled after %d passes", model, self.max_passes
            )


@dataclass(frozen=True)
class Evaluation:
    """Test metrics for a model and a constant baseline. Both are None if the test set is empty."""

    metric: str
    test_posts: int
    model: float | None
    baseline: float | None

    def __str__(self) -> str:
        if not self.test_posts:
            return f"{self.metric}: no test posts"
        return (
            f"{self.metric} on {self.test_posts} test posts: "
            f"{self.model:.4f} (baseline {self.baseline:.4f})"
        )


def save_evaluation(
    test_df: DataFrame, metric: str, model: Column, baseline: Column, folder: str
) -> Evaluation:
    """Compute the model and baseline test metrics and write them as JSON to a new folder."""
    metrics_df = test_df.select(
        F.lit(metric).alias("metric"),
        F.count("*").alias("test_posts"),
        model.alias("model"),
        baseline.alias("baseline"),
    )
    metrics_df.write.json(folder)
    return Evaluation(
        *test_df.sparkSession.read.schema(metrics_df.schema).json(folder).first()
    )


def split_by_time(training_end: TimestampLike) -> Column:
    """Return `train` for posts before `training_end`, else `test`, for out-of-time evaluation."""
    is_train = F.col("created_utc") < timestamp_literal(training_end).cast("double")
    return F.when(is_train, "train").otherwise("test")


def build_ridge_estimator(df: DataFrame, penalty: float, **params) -> LinearRegression:
    """Build an estimator minimising the sum of squared errors on `df` + `penalty` * |weights|^2.

    MLlib averages the error and divides its penalty by the label's standard deviation, so
    `regParam` is rescaled to cancel both.
    """
    count, label_stddev = df.select(F.count("*"), F.stddev_samp("label")).first()
    reg_param = penalty * label_stddev / count if label_stddev else 0.0
    return LinearRegression(
        regParam=reg_param, standardization=False, solver="l-bfgs", **params
    )
