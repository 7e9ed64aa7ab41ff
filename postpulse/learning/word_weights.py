"""Learn a forum-specific sentiment lexicon from human ratings using ridge regression."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.analytics.ratings import derive_post_labels
from postpulse.functions.text import distinct_words
from postpulse.learning.common import build_ridge_estimator
from postpulse.operators.joins import RepeatedJoin
from postpulse.storage.workspace import IterationStateTable, checkpoint

# MLlib keeps all weights in one vector, which it broadcasts to every executor.
VECTOR_LIMIT = 2_000_000

# The join-based solver stops once every weight is guaranteed to be this close to its exact value.
_MAX_ERROR = 1e-3


def fit_word_weights(
    posts: DataFrame,
    ratings: DataFrame,
    min_posts: int = 5,
    penalty: float = 10.0,
    vector_limit: int = VECTOR_LIMIT,
) -> DataFrame:
    """Return the `posts` count and `weight` of each `word` in at least `min_posts` rated titles.

    A title's prediction is the sum of its distinct words' weights. The weights minimise the sum
    of squared errors against the labels + `penalty` * |weights|^2. A vocabulary of more than
    `vector_limit` words is solved with joins, without collecting it on any single node.
    """
    rated = posts.join(derive_post_labels(ratings), "id")
    rated = checkpoint(
        rated.select("id", "label", distinct_words("title").alias("words"))
    )
    vocabulary = checkpoint(
        rated.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("posts"), F.sum("label").alias("label_total"))
        .filter(F.col("posts") >= min_posts)
    )
    solve = (
        _solve_as_vector
        if 0 < vocabulary.count() <= vector_limit
        else _solve_with_joins
    )
    return solve(rated, vocabulary, penalty).select("word", "posts", "weight")


def _solve_as_vector(
    rated: DataFrame, vocabulary: DataFrame, penalty: float
) -> DataFrame:
    spark = rated.sparkSession
    vocab_table = vocabulary.toArrow()
    encoder = CountVectorizerModel.from_vocabulary(
        vocab_table["word"].to_pylist(), "words", "features"
    )
    # MLlib cannot fit a constant column. An all-zero row prevents that without changing the loss.
    zero_row = spark.range(1, numPartitions=1).selectExpr(
        "0 AS label", "array('') AS words"
    )
    examples = encoder.transform(rated.select("label", "words").union(zero_row))
    model = build_ridge_estimator(
        examples, penalty, fitIntercept=False, maxIter=1000, tol=1e-9
    ).fit(examples)
    return spark.createDataFrame(
        vocab_table.append_column("weight", [model.coefficients.toArray()])
    )


def _solve_with_joins(
    rated: DataFrame, vocabulary: DataFrame, penalty: float
) -> DataFrame:
    """Solve the normal equations by conjugate gradient with a Jacobi (diagonal) preconditioner."""
    title_words = rated.select("id", F.explode("words").alias("word"))
    word_join = RepeatedJoin(title_words, vocabulary.select("word", "posts"))
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / (F.col("posts") + penalty)
    state = vocabulary.selectExpr(
        "word",
        "posts",
        "0D AS weight",
        "double(label_total) AS residual",
        "0D AS direction",
    )
    state_table = IterationStateTable(rated.sparkSession, "word_weights")
    previous_rho = float("inf")
    while True:
        rho, squared_norm = state.select(
            F.sum(residual * preconditioned), F.sum(residual**2)
        ).first()
        # Every eigenvalue is at least the penalty, so the residual norm bounds the error.
        if not squared_norm or squared_norm**0.5 <= _MAX_ERROR * penalty:
            return state
        state = state.withColumn(
            "direction", preconditioned + rho / previous_rho * direction
        )
        state = state_table.replace(
            _with_matrix_vector_product(state, word_join, penalty)
        )
        step_size = rho / state.select(F.sum(direction * F.col("product"))).first()[0]
        state = state.withColumns(
            {
                "weight": F.col("weight") + step_size * direction,
                "residual": residual - step_size * F.col("product"),
            }
        ).drop("product")
        previous_rho = rho


def _with_matrix_vector_product(
    state: DataFrame, word_join: RepeatedJoin, penalty: float
) -> DataFrame:
    """Add `product`: the matrix of the normal equations times `direction`."""
    predictions = word_join.to(state.select("word", "direction")).selectExpr(
        "word", "sum(direction) OVER (PARTITION BY id) AS estimate"
    )
    totals = predictions.groupBy("word").agg(F.sum("estimate").alias("product"))
    return state.join(totals, "word").withColumn(
        "product", F.col("product") + penalty * F.col("direction")
    )
