"""Comment sentiment by post, thread and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.campaign import CANDIDATES
from postpulse.functions.numbers import mean_where
from postpulse.functions.text import null_if_deleted_author
from postpulse.functions.times import from_epoch
from postpulse.operators.graphs import find_roots
from postpulse.operators.matching import explode_by_keyword
from postpulse.operators.quantiles import compute_box_plot_stats
from postpulse.operators.scoring import Scorer


def summarize_comments_by_post(
    posts: DataFrame, comments: DataFrame, scorer: Scorer
) -> DataFrame:
    """Compare comment and title sentiment per commented post, and count opposing comments.

    `comments` must have a `sentiment` column. They are pre-aggregated so the join is one-to-one.
    """
    comment_stats = comments.groupBy(F.col("post_id").alias("id")).agg(
        F.count("*").alias("comments"),
        F.count_distinct(null_if_deleted_author("author")).alias("commenters"),
        F.avg("sentiment").alias("comment_sentiment"),
        F.count_if(F.col("sentiment") > 0).alias("positive"),
        F.count_if(F.col("sentiment") < 0).alias("negative"),
    )
    score = F.col("title_sentiment")
    opposing = (
        F.when(score > 0, F.col("negative"))
        .when(score < 0, F.col("positive"))
        .otherwise(0)
    )
    return scorer.score(
        posts.join(comment_stats, "id"), "title", "title_sentiment"
    ).select(
        "id",
        "comments",
        "commenters",
        score,
        "comment_sentiment",
        opposing.alias("opposing"),
    )


def summarize_threads(comments: DataFrame) -> DataFrame:
    """Compute thread size, depth, root sentiment and mean reply sentiment per root comment.

    A root that references a missing parent is flagged as an `orphan`.
    """
    is_root = F.col("depth") == 0
    return (
        find_roots(
            comments.selectExpr("id", "parent_id AS parent", "post_id", "sentiment")
        )
        .groupBy(F.col("root").alias("root_id"))
        .agg(
            F.max(F.when(is_root, F.col("post_id"))).alias("post_id"),
            F.bool_or(is_root & F.isnotnull("parent")).alias("orphan"),
            F.count("*").alias("comments"),
            F.max("depth").cast("int").alias("max_depth"),
            mean_where(is_root, "sentiment").alias("root_sentiment"),
            mean_where(~is_root, "sentiment").alias("reply_sentiment"),
        )
    )


def daily_comment_report(
    comments: DataFrame, keywords: Sequence[str] = CANDIDATES
) -> DataFrame:
    """Compute box plot statistics of comment sentiment per post title keyword and day.

    Each comment includes its post's title, so no join is needed and unlisted posts are covered.
    """
    dated = comments.withColumn("date", F.to_date(from_epoch("created_utc"))).dropna(
        subset="date"
    )
    stats = compute_box_plot_stats(
        explode_by_keyword(dated, keywords), ["keyword", "date"], "sentiment"
    )
    return stats.withColumnRenamed("n", "comments")
