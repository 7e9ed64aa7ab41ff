"""A title sentiment classifier trained on human ratings, as an alternative to the lexicon."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.analytics.ratings import LABELS, derive_post_labels
from postpulse.campaign import TRAINING_END
from postpulse.functions import ColumnOrName
from postpulse.functions.text import is_blank, words
from postpulse.functions.times import TimestampLike
from postpulse.learning.common import (
    Evaluation,
    TrainingConfig,
    save_evaluation,
    split_by_time,
)
from postpulse.learning.linear import fit_linear
from postpulse.storage.workspace import checkpoint

logger = logging.getLogger(__name__)

FITTING = TrainingConfig(max_passes=100)

_L2_PENALTY = 3.0


class TitleClassifier:
    """A saved classifier that implements `Scorer`, so it can replace the lexicon in any job."""

    def __init__(self, folder: str):
        self._model = PipelineModel.load(f"{folder}/model")

    def score(
        self, df: DataFrame, text: ColumnOrName, output_col: str = "sentiment"
    ) -> DataFrame:
        """Add the predicted label of `text`: -1.0, 0.0 or 1.0."""
        label = F.when(is_blank(text), 0.0).otherwise(F.col("prediction") + min(LABELS))
        predictions = self._model.transform(_with_terms(df, text))
        return predictions.select(
            *(name for name in df.columns if name != output_col),
            label.alias(output_col),
        )


def train_classifier(
    rated_posts: DataFrame, folder: str, config: TrainingConfig = FITTING
) -> TitleClassifier:
    """Fit and save a logistic regression of `label` on the unigrams and bigrams of `title`."""
    # One empty example per class smooths the class priors and ensures every class is present.
    prior_df = rated_posts.sparkSession.range(len(LABELS), numPartitions=1).selectExpr(
        "array('')", "id"
    )
    class_index = (F.col("label") - min(LABELS)).alias("class")
    examples = checkpoint(
        _with_terms(rated_posts, "title").select("_terms", class_index).union(prior_df)
    )
    # Hash in a pipeline stage so that the number of buckets is saved with the model.
    hash_expr = (
        f"transform(_terms, term -> string(pmod(xxhash64(term), {config.slots})))"
    )
    encoders = [
        SQLTransformer(statement=f"SELECT *, {hash_expr} AS _slots FROM __THIS__"),
        config.counter("_slots"),
    ]
    regression = LogisticRegression(
        labelCol="class",
        rawPredictionCol="",
        probabilityCol="",
        regParam=_L2_PENALTY / examples.count(),
        standardization=False,
        maxIter=config.max_passes,
        tol=1e-4,
    )
    model, converged = fit_linear(examples, encoders, regression, config.gradient_bytes)
    config.report("classifier", converged)
    model.save(f"{folder}/model")
    return TitleClassifier(folder)


def classify_posts(
    posts: DataFrame,
    ratings: DataFrame,
    folder: str,
    training_end: TimestampLike = TRAINING_END,
    config: TrainingConfig = FITTING,
) -> tuple[DataFrame, Evaluation]:
    """Train on the earlier rated posts, predict all posts, and evaluate on the later rated ones.

    The model and its evaluation are saved in `folder`; predictions come from the saved model.
    """
    split = F.when(F.isnull("label"), "unrated").otherwise(split_by_time(training_end))
    labelled_df = posts.join(derive_post_labels(ratings), "id", "left")
    labelled_df = checkpoint(
        labelled_df.select("id", split.alias("split"), "label", "title")
    )
    train_df = labelled_df.filter("split = 'train'")
    predictions = (
        train_classifier(train_df, folder, config)
        .score(labelled_df, "title", "predicted")
        .select("id", "split", "label", F.col("predicted").cast("int"))
    )
    label_counts = dict(train_df.groupBy("label").count().collect())
    majority_label = max(LABELS, key=lambda label: label_counts.get(label, 0))
    evaluation = save_evaluation(
        predictions.filter("split = 'test'"),
        "accuracy",
        model=F.avg((F.col("label") == F.col("predicted")).cast("int")),
        baseline=F.avg((F.col("label") == majority_label).cast("int")),
        folder=f"{folder}/evaluation",
    )
    logger.info("Title classifier %s", evaluation)
    return predictions, evaluation


def _with_terms(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Add unigrams and bigrams as `_terms`. Bigrams capture phrases such as "not good"."""
    next_words = F.slice("_terms", 2, F.size("_terms"))
    bigrams = F.zip_with(
        "_terms",
        next_words,
        lambda word, next_word: F.concat(word, F.lit(" "), next_word),
    )
    return df.withColumn("_terms", words(text)).withColumn(
        "_terms", F.concat("_terms", F.array_compact(bigrams))
    )
