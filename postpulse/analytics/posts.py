"""Post listings, crosspost detection and engagement metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.numbers import TOLERANCE, safe_ratio, sum_or_zero
from postpulse.functions.text import title_key
from postpulse.functions.times import micros_between
from postpulse.operators import ordered
from postpulse.operators.scoring import Scorer
from postpulse.schemas import FETCH_ORDER
from postpulse.storage.workspace import checkpoint

_MICROS_PER_HOUR = 3_600_000_000


def get_latest_posts(posts: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank each community's posts newest first and return the top `limit`, or all if None."""
    order_cols = ["created_utc", "id"]
    if limit is not None:
        ranked = ordered.get_top_n_per_group(
            posts, ["community"], [*map(F.desc, order_cols)], limit
        )
    else:
        counted = ordered.with_running_sum(
            checkpoint(posts), ["community"], order_cols, F.lit(1)
        )
        position = (F.col("overall") - F.col("so_far") + 1).cast("int")
        ranked = counted.withColumn("position", position)
    return ranked.select(
        "community", "position", "id", "title", "created_utc", "num_comments"
    )


def find_crossposts(posts: DataFrame) -> DataFrame:
    """Find crossposted headlines, with their origin and the time to reach a second community."""
    per_community = (
        posts.groupBy(title_key("title").alias("title_key"), "community")
        .agg(
            F.count("*").alias("posts"),
            F.sum("num_comments").alias("comments"),
            F.min(F.struct("created_utc", "id", "community")).alias("first"),
        )
        .filter("title_key != ''")
    )
    is_second = (
        F.row_number().over(Window.partitionBy("title_key").orderBy("first")) == 2
    )
    first_post = F.min("first")
    return (
        per_community.withColumn(
            "spread_at", F.when(is_second, F.col("first.created_utc"))
        )
        .groupBy("title_key")
        .agg(
            F.sum("posts").alias("posts"),
            F.count("*").alias("communities"),
            first_post["id"].alias("first_id"),
            first_post["community"].alias("first_community"),
            (F.min("spread_at") - first_post["created_utc"]).alias("seconds_to_spread"),
            sum_or_zero("comments").alias("total_comments"),
        )
        .filter("communities >= 2")
    )


def compute_engagement_growth(listings: DataFrame) -> DataFrame:
    """Compute engagement deltas between consecutive snapshots of each post.

    Duplicates are adjacent after sorting and are filtered out there, avoiding an extra shuffle.
    """
    tracked_cols = [*FETCH_ORDER, "score", "num_comments", "has_author"]
    snapshots = listings.withColumn("has_author", F.isnotnull("author")).select(
        "id", *tracked_cols
    )
    previous = F.col("previous")[0]
    hours = micros_between(previous.fetched_at, "fetched_at") / _MICROS_PER_HOUR
    comment_gain = F.col("num_comments").cast("bigint") - previous.num_comments
    return (
        ordered.with_previous(snapshots, ["id"], FETCH_ORDER, tracked_cols)
        .filter(
            (previous.fetched_at != F.col("fetched_at"))
            | (previous.run_id != F.col("run_id"))
        )
        .select(
            "id",
            "run_id",
            "fetched_at",
            hours.alias("hours"),
            (F.col("score").cast("bigint") - previous.score).alias("score_gain"),
            comment_gain.alias("comment_gain"),
            safe_ratio(comment_gain, hours).alias("comments_per_hour"),
            (previous.has_author & ~F.col("has_author")).alias("author_deleted"),
        )
    )


def fit_engagement_regression(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the OLS fit and correlation of ln(1 + comments) on title sentiment per community."""
    x, y = F.col("sentiment"), F.log1p("num_comments")
    sentiment_varies = F.max(x) - F.min(x) >= TOLERANCE
    comments_vary = F.max("num_comments") > F.min("num_comments")
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        scorer.score(posts.filter("num_comments >= 0"), "title")
        .groupBy("community")
        .agg(
            F.count("*").alias("posts"),
            F.when(sentiment_varies, F.regr_slope(y, x)).alias("slope"),
            F.when(sentiment_varies, F.regr_intercept(y, x)).alias("intercept"),
            F.when(sentiment_varies & comments_vary, correlation).alias("correlation"),
        )
    )
