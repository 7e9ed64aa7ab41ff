"""Author profiles, coordinated posting detection and reply graph analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.campaign import CANDIDATES, Pair
from postpulse.functions.numbers import TOLERANCE
from postpulse.functions.text import null_if_deleted_author, names, title_key
from postpulse.functions.times import from_epoch
from postpulse.operators.graphs import connected_components
from postpulse.operators.page_rank import page_rank
from postpulse.operators.scoring import Scorer
from postpulse.storage.workspace import checkpoint


def build_author_profiles(
    posts: DataFrame, scorer: Scorer, keywords: Sequence[str] = CANDIDATES
) -> DataFrame:
    """Summarize each author's post count, communities, active days and sentiment per candidate."""
    scored = scorer.score(posts.filter(F.isnotnull("author")), "title").select(
        "author",
        "community",
        F.to_date(from_epoch("created_utc")).alias("date"),
        *(
            F.when(names("title", word), F.col("sentiment")).alias(f"_{word}")
            for word in keywords
        ),
    )
    # Grouping sets aggregate each author's posts by community and by day in a single pass.
    grouping_sets = [["author", "community"], ["author", "date"]]
    subtotals = scored.groupingSets(grouping_sets, "author", "community", "date").agg(
        F.count("*").alias("posts"),
        *(F.count(f"_{word}").alias(f"{word}_posts") for word in keywords),
        *(F.sum(f"_{word}").alias(f"{word}_total") for word in keywords),
    )
    is_community_row = F.isnotnull("community")

    def total(column: str) -> Column:
        return F.sum(F.when(is_community_row, F.col(column)))

    top_community = F.min(
        F.when(is_community_row, F.struct(-F.col("posts"), "community"))
    )
    return subtotals.groupBy("author").agg(
        total("posts").alias("posts"),
        F.count("community").alias("communities"),
        F.count("date").alias("active_days"),
        top_community["community"].alias("top_community"),
        *(total(f"{word}_posts").alias(f"{word}_posts") for word in keywords),
        *(
            F.try_divide(total(f"{word}_total"), total(f"{word}_posts")).alias(
                f"{word}_sentiment"
            )
            for word in keywords
        ),
    )


def find_coordinated_groups(posts: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Group authors transitively linked by posting the same headline within `within_seconds`."""
    authored_posts = checkpoint(
        posts.filter(F.isnotnull("author")).select(
            "author", title_key("title").alias("headline"), "created_utc"
        )
    )
    edges = _build_headline_edges(
        authored_posts.filter("headline != ''"), within_seconds
    )
    members = connected_components(edges).toDF("author", "group_author")
    groups = (
        members.join(authored_posts.groupBy("author").count(), "author")
        .groupBy("group_author")
        .agg(F.count("*").alias("group_size"), F.sum("count").alias("group_posts"))
    )
    return members.join(checkpoint(groups), "group_author").select(
        "author", *groups.columns
    )


def _build_headline_edges(posts: DataFrame, within_seconds: int) -> DataFrame:
    """Build at most two edges per post, with the same connectivity as a pairwise range join.

    Posts are bucketed into intervals of `within_seconds`. All posts in a bucket are within range,
    so each links to the bucket's minimum author. Consecutive buckets are linked if the last post
    of one is within range of the first post of the next.
    """
    bucket_key = ["headline", "slot"]
    posts = posts.withColumn("slot", F.floor(F.col("created_utc") / within_seconds))
    buckets = checkpoint(
        posts.groupBy(*bucket_key).agg(
            F.min("author").alias("dst"),
            (F.min("author") != F.max("author")).alias("shared"),
            F.min("created_utc").alias("opens"),
            F.max("created_utc").alias("closes"),
        )
    )
    bucket_edges = posts.join(buckets.filter("shared"), bucket_key).selectExpr(
        "author AS src", "dst"
    )
    previous = F.lag(F.struct("dst", "closes")).over(
        Window.partitionBy("headline").orderBy("slot")
    )
    cross_bucket_edges = (
        buckets.withColumn("previous", previous)
        .filter(F.col("opens") - F.col("previous.closes") <= within_seconds)
        .selectExpr("previous.dst AS src", "dst")
    )
    return bucket_edges.unionByName(cross_bucket_edges)


def _extract_replies(posts: DataFrame, comments: DataFrame, *columns: str) -> DataFrame:
    """Return replies from author `src` to a post or comment by `dst`, excluding self-replies."""
    comments = checkpoint(comments.filter(null_if_deleted_author("author").isNotNull()))
    posts = posts.filter(null_if_deleted_author("author").isNotNull())
    targets = comments.selectExpr(
        "false AS is_post", "id AS target", "author AS dst"
    ).unionByName(posts.selectExpr("true AS is_post", "id AS target", "author AS dst"))
    join_key_exprs = (
        "parent_id IS NULL AS is_post",
        "coalesce(parent_id, post_id) AS target",
    )
    replies = comments.selectExpr(*join_key_exprs, "author AS src", *columns)
    return replies.join(targets, ["is_post", "target"]).filter("src != dst")


def build_reply_edges(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Build author edges whose `weight` is the number of replies from `src` to `dst`."""
    return (
        _extract_replies(posts, comments)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )


def summarize_replies_by_affiliation(
    posts: DataFrame,
    scored_comments: DataFrame,
    scorer: Scorer,
    pair: Pair = CANDIDATES,
) -> DataFrame:
    """Compute reply count, share and mean sentiment for each pair of author affiliations.

    Authors are assigned to the candidate with the higher total sentiment in their posts, or to
    `neither`.
    """
    posts = checkpoint(posts)
    sign = names("title", pair[0]).cast("int") - names("title", pair[1]).cast("int")
    net_sentiment = F.sum(sign * F.col("sentiment"))
    label = F.when(net_sentiment > TOLERANCE, pair[0]).when(
        net_sentiment < -TOLERANCE, pair[1]
    )
    labels = checkpoint(
        scorer.score(posts.filter(sign != 0), "title").groupBy("author").agg(label)
    )
    share = F.col("replies") / F.sum("replies").over(Window.partitionBy("from_camp"))
    return (
        _extract_replies(posts, scored_comments, "sentiment")
        .join(labels.toDF("src", "from_camp"), "src", "left")
        .join(labels.toDF("dst", "to_camp"), "dst", "left")
        .fillna("neither", ["from_camp", "to_camp"])
        .groupBy("from_camp", "to_camp")
        .agg(F.count("*").alias("replies"), F.avg("sentiment").alias("mean_sentiment"))
        .select(
            "from_camp", "to_camp", "replies", share.alias("share"), "mean_sentiment"
        )
    )


def rank_authors_by_influence(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute replies received and PageRank `influence` for each author in the reply graph."""
    edges = checkpoint(build_reply_edges(posts, comments))
    reply_counts = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("replies")
    )
    return (
        page_rank(edges)
        .join(reply_counts, "node", "left")
        .selectExpr(
            "node AS author",
            "coalesce(replies, 0) AS replies_received",
            "rank AS influence",
        )
    )
