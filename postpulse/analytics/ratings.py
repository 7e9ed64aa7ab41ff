"""Human title ratings: derived labels, scorer evaluation and inter-rater agreement."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numbers import TOLERANCE, sign
from postpulse.operators.scoring import Scorer
from postpulse.storage.workspace import checkpoint

LABELS = (-1, 0, 1)


def derive_post_labels(ratings: DataFrame) -> DataFrame:
    """Return each rated post's `id` and `label`, the sign of the sum of its ratings."""
    return (
        ratings.filter(F.isnotnull("label"))
        .groupBy(F.col("post_id").alias("id"))
        .agg(sign(F.sum("label")).alias("label"))
    )


def compute_confusion_matrix(
    posts: DataFrame, ratings: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return the full 3x3 confusion matrix of human `label` against `predicted` sentiment sign."""

    def build_cell(label: int, predicted: int) -> Column:
        has_label = F.col("label") == label
        cell_count = F.count_if(has_label & (sign("sentiment") == predicted))
        return F.struct(
            F.lit(label).alias("label"),
            F.lit(predicted).alias("predicted"),
            cell_count.alias("posts"),
            F.try_divide(cell_count, F.count_if(has_label)).alias("share_of_label"),
        )

    rated_posts = scorer.score(posts.join(derive_post_labels(ratings), "id"), "title")
    cells = F.array(*(build_cell(*pair) for pair in product(LABELS, LABELS)))
    return rated_posts.agg(cells.alias("cells")).select(F.inline("cells"))


def compute_accuracy_by_threshold(
    posts: DataFrame, ratings: DataFrame, scorer: Scorer, steps: int = 20
) -> DataFrame:
    """Compute accuracy per `threshold` from 0 to 1, treating absolute scores up to it as neutral.

    Rated posts are pre-aggregated by label, sign and magnitude bucket, so only the counts are
    exploded across thresholds.
    """
    strength = F.ceil(F.abs("sentiment") * steps - TOLERANCE).alias("strength")
    rated_posts = scorer.score(posts.join(derive_post_labels(ratings), "id"), "title")
    counts = rated_posts.groupBy(
        "label", sign("sentiment").alias("side"), strength
    ).count()
    prediction = F.when(F.col("strength") > F.col("step"), F.col("side")).otherwise(0)

    def fraction_where(condition: Column) -> Column:
        return F.sum(condition.cast("int") * F.col("count")) / F.sum("count")

    return (
        counts.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .groupBy((F.col("step") / steps).alias("threshold"))
        .agg(
            F.sum("count").alias("posts"),
            fraction_where(prediction == 0).alias("neutral_share"),
            fraction_where(prediction == F.col("label")).alias("accuracy"),
        )
    )


def rater_agreement(ratings: DataFrame) -> DataFrame:
    """Compute how often each rater's label matches the consensus of the post's other raters.

    `compared` counts only labels on posts that other raters also labelled. `bias` is the average
    of those labels minus the other raters' mean label.
    """
    label_counts = {
        label: F.col(f"given_{index}") for index, label in enumerate(LABELS)
    }
    post_rater_totals = checkpoint(
        ratings.groupBy("post_id", "rater_id").agg(
            F.count("*").alias("ratings"),
            F.count("label").alias("labels"),
            F.sum("label").alias("total"),
            *(
                F.count_if(F.col("label") == label).alias(f"given_{index}")
                for index, label in enumerate(LABELS)
            ),
        )
    )
    post_totals = post_rater_totals.groupBy("post_id").agg(
        F.sum("labels").alias("all_labels"), F.sum("total").alias("all_total")
    )
    peer_mean = F.expr("try_divide(all_total - total, all_labels - labels)")
    match_count = F.coalesce(
        *(F.when(sign(peer_mean) == label, label_counts[label]) for label in LABELS)
    )
    compared_count = F.sum(F.when(peer_mean.isNotNull(), F.col("labels")).otherwise(0))
    return (
        post_rater_totals.join(checkpoint(post_totals), "post_id")
        .groupBy("rater_id")
        .agg(
            F.sum("ratings").alias("ratings"),
            F.sum(F.col("ratings") - F.col("labels")).alias("skipped"),
            compared_count.alias("compared"),
            F.try_divide(F.sum(match_count), compared_count).alias("agreement"),
            F.try_divide(
                F.sum(F.col("total") - F.col("labels") * peer_mean), compared_count
            ).alias("bias"),
        )
    )
