"""Train a byte-level quality classifier on labeled documents and use it to score a corpus."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.byte_network import ByteNetwork, train
from postpulse.llm.corpus import store, text_or_empty
from postpulse.llm.packed import split_batches

MAX_TRAINING_ROWS = 6000
MAX_TRAINING_BYTES = 32 << 20
TRAINING_STEPS = 300


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train on the full text of documents whose `doc_id` has a 0 or 1 `label_col` in `labels`.

    The training set is a deterministic random sample of at most `max_rows` documents and
    `max_bytes` of text. Null IDs and labels are ignored, and multiple labels for one document
    are averaged. With no training data, the model scores every text 0.5.
    """
    labels_by_doc = labels.filter(F.col(label_col).isNotNull()).groupBy("doc_id")
    targets = labels_by_doc.agg(F.avg(F.col(label_col).cast("double")).alias("target"))
    random_order = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    matched_targets = targets.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_targets = F.broadcast(
        matched_targets.orderBy(*random_order).limit(max_rows)
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_targets, "doc_id"
    )
    sample = _take_examples(examples, random_order, max_rows, max_bytes)
    train_texts = sample["text"].combine_chunks()
    train_targets = sample["target"].to_numpy()
    return train(
        ByteNetwork.untrained(seed=seed), train_texts, train_targets, steps, seed=seed
    )


def score_quality(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add `score`, the probability of label 1, computed solely from the full text.

    Null text is scored as an empty string. No shuffle is needed; the model is about 80 kB.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            yield pa.array(model.probabilities(texts))

    # Mark the UDF nondeterministic, or Spark may re-evaluate it in every dependent expression or filter.
    return docs.withColumn("score", score.asNondeterministic()("text"))


def _take_examples(
    examples: DataFrame, sort_cols: list[Column], max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect the first rows within both limits, checking sizes before moving any text."""
    metadata_cols = {
        "row": F.monotonically_increasing_id(),
        "digest": F.xxhash64("text"),
        "bytes": F.octet_length("text"),
    }
    candidates = store(
        examples.withColumns(metadata_cols).filter(F.col("bytes") <= max_bytes),
        "examples",
    )
    cumulative_window = Window.orderBy(*sort_cols, "digest").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sizes = candidates.drop("text").orderBy(*sort_cols, "digest").limit(max_rows)
    ranked = sizes.select(
        "row",
        F.row_number().over(cumulative_window).alias("rank"),
        F.sum("bytes").over(cumulative_window).alias("total"),
    )
    selected_rows = F.broadcast(ranked.filter(F.col("total") <= max_bytes))
    return (
        candidates.join(selected_rows, "row")
        .select("rank", "text", "target")
        .toArrow()
        .sort_by("rank")
    )
