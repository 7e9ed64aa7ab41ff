"""Author-level sentiment metrics that keep a few prolific accounts from skewing the results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.campaign import VOTE_DAY
from postpulse.functions.numbers import TOLERANCE, mean_where
from postpulse.functions.text import null_if_deleted_author
from postpulse.functions.times import TimestampLike, timestamp_literal, week_start


def compute_author_balanced_sentiment(mentions: DataFrame) -> DataFrame:
    """Compute weekly mean sentiment per keyword, by mention and with authors weighted equally."""
    per_author = (
        _filter_attributable(mentions)
        .groupBy("keyword", week_start("timestamp").alias("week_start"), "author")
        .agg(F.count("*").alias("own"), F.sum("sentiment").alias("total"))
    )
    return per_author.groupBy("keyword", "week_start").agg(
        F.sum("own").alias("mentions"),
        F.count("*").alias("authors"),
        (F.max("own") / F.sum("own")).alias("top_author_share"),
        (F.sum("total") / F.sum("own")).alias("mean_sentiment"),
        F.avg(F.col("total") / F.col("own")).alias("balanced_sentiment"),
    )


def count_stance_transitions(
    mentions: DataFrame, cutoff: TimestampLike = VOTE_DAY
) -> DataFrame:
    """Count authors per keyword by their stance before `cutoff` and from `cutoff` onward.

    A stance is `positive`, `neutral`, `negative` or `silent`. This distinguishes changes in
    opinion from changes in the set of active authors.
    """

    def classify_stance(in_period: Column) -> Column:
        score = mean_where(in_period, "sentiment")
        polarity = F.when(score > TOLERANCE, "positive").when(
            score < -TOLERANCE, "negative"
        )
        return polarity.when(score.isNull(), "silent").otherwise("neutral")

    is_before = F.col("timestamp") < timestamp_literal(cutoff)
    initial_stance_total = F.sum("authors").over(
        Window.partitionBy("keyword", "stance_before")
    )
    return (
        _filter_attributable(mentions)
        .groupBy("keyword", "author")
        .agg(
            classify_stance(is_before).alias("stance_before"),
            classify_stance(~is_before).alias("stance_after"),
        )
        .groupBy("keyword", "stance_before", "stance_after")
        .agg(F.count("*").alias("authors"))
        .withColumn("share_of_stance", F.col("authors") / initial_stance_total)
    )


def _filter_attributable(mentions: DataFrame) -> DataFrame:
    return mentions.filter(
        null_if_deleted_author("author").isNotNull() & F.isnotnull("timestamp")
    )
