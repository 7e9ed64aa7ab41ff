"""A mixture of unigrams (Nigam et al., 2000), fitted by expectation maximisation (EM).

Each text is assumed to have one theme, which suits titles better than mixed-membership models.
Texts are arrays of word IDs. The model is a matrix with the expected count of each word (row)
in each theme (column), so its size depends on the number of word IDs, not on the corpus size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.learning.common import TrainingConfig

# EM has converged when an iteration reassigns less than this fraction of the counts.
_CONVERGENCE_TOLERANCE = 0.01

# Total pseudocount used to smooth each theme, distributed by corpus word frequency.
_PRIOR_WORDS = 200


def fit_mixture(
    texts: DataFrame,
    input_col: str,
    word_counts: np.ndarray,
    num_themes: int,
    seed: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit the model to materialised texts. Each iteration scans all and shuffles a row per word."""
    initial_probs = np.random.default_rng(seed).dirichlet(
        np.ones(num_themes), len(word_counts)
    )
    model = word_counts[:, None] * initial_probs
    for _ in range(config.max_passes):
        previous = model
        model = _compute_expected_counts(texts.select(input_col), model)
        if np.abs(model - previous).sum() / 2 < _CONVERGENCE_TOLERANCE * model.sum():
            return model
    config.report("theme model", settled=False)
    return model


def with_theme(texts: DataFrame, input_col: str, model: np.ndarray) -> DataFrame:
    """Add each text's most likely `theme`, or null if it has no words."""
    compute_posteriors = _make_posterior_fn(texts.sparkSession, model)

    @F.arrow_udf("int")
    def predict_theme(batch: pa.Array) -> pa.Array:
        return pa.array(compute_posteriors(batch).argmax(axis=1), pa.int32())

    return texts.withColumn(
        "theme", F.when(F.size(input_col) > 0, predict_theme(input_col))
    )


def _make_posterior_fn(
    spark: SparkSession, model: np.ndarray
) -> Callable[[pa.ListArray], np.ndarray]:
    """Return an executor-side function that computes each text's posterior over the themes."""
    smoothed = model + _PRIOR_WORDS * model.sum(axis=1, keepdims=True) / model.sum()
    log_probs = spark.sparkContext.broadcast(
        np.log(smoothed / smoothed.sum(axis=0)).T.copy()
    )

    def compute_posteriors(texts: pa.ListArray) -> np.ndarray:
        word_ids = texts.flatten().to_numpy()
        text_indices = np.repeat(np.arange(len(texts)), texts.value_lengths())
        log_likelihoods = np.array(
            [
                np.bincount(text_indices, row[word_ids], len(texts))
                for row in log_probs.value
            ]
        )
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        return (likelihoods / likelihoods.sum(axis=0)).T

    return compute_posteriors


def _compute_expected_counts(texts: DataFrame, model: np.ndarray) -> np.ndarray:
    """Compute expected word counts per theme, weighting each word by its text's posterior."""
    compute_posteriors, (vocab_size, num_themes) = (
        _make_posterior_fn(texts.sparkSession, model),
        model.shape,
    )
    theme_cols = [f"theme_{index}" for index in range(num_themes)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_themes, vocab_size))
        for (batch,) in (record_batch.columns for record_batch in batches):
            word_ids = batch.flatten().to_numpy()
            posteriors = np.repeat(
                compute_posteriors(batch), batch.value_lengths(), axis=0
            )
            counts += [
                np.bincount(word_ids, weights, vocab_size) for weights in posteriors.T
            ]
        seen_ids = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch([seen_ids, *counts[:, seen_ids]], ["word", *theme_cols])

    schema = ", ".join(["word bigint", *(f"{name} double" for name in theme_cols)])
    totals = (
        texts.mapInArrow(count_partition, schema)
        .groupBy("word")
        .sum(*theme_cols)
        .toArrow()
    )
    expected_counts = np.zeros_like(model)
    expected_counts[totals["word"].to_numpy()] = np.column_stack(totals.columns[1:])
    return expected_counts
