"""Word-level analysis of post titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.campaign import CANDIDATES, Pair
from postpulse.functions.text import distinct_words, matched_keywords, words
from postpulse.functions.times import from_epoch, month_key, week_start
from postpulse.operators.matching import match_terms, filter_single_keyword_posts
from postpulse.operators.ordered import get_top_n_per_group
from postpulse.operators.scoring import POLARITY_SCALE, Scorer
from postpulse.storage.workspace import checkpoint


def find_top_sentiment_words(
    mentions: DataFrame, lexicon_entries: DataFrame, limit: int = 10
) -> DataFrame:
    """Find the words contributing most to positive and negative sentiment per keyword and month."""
    group_keys = ["keyword", "month_key", "direction"]
    contribution = F.col("occurrences") * F.col("pol_i")
    word_counts = (
        mentions.filter(F.isnotnull("timestamp"))
        .withColumn("month_key", month_key("timestamp"))
        .withColumn("word", F.explode(words("title")))
        .groupBy("keyword", "month_key", "word")
        .agg(F.count("*").alias("occurrences"))
        .join(lexicon_entries.filter("pol_i != 0"), "word")
        .withColumn(
            "direction", F.when(contribution > 0, "positive").otherwise("negative")
        )
    )
    return get_top_n_per_group(
        word_counts, group_keys, [F.abs(contribution).desc(), F.asc("word")], limit
    ).select(
        *group_keys,
        "position",
        "word",
        "occurrences",
        (contribution / POLARITY_SCALE).alias("total_polarity")
    )


def find_trending_words(
    posts: DataFrame, limit: int = 20, min_posts: int = 5
) -> DataFrame:
    """Find the top title words by week-over-week growth in post count, excluding the first week."""
    # Keep titles without words as null-word rows, since they may determine the first week.
    weekly_counts = checkpoint(
        posts.withColumn("week_start", week_start(from_epoch("created_utc")))
        .withColumn("word", F.explode_outer(distinct_words("title")))
        .groupBy("week_start", "word")
        .agg(F.count("*").alias("posts"))
    )
    first_week = weekly_counts.select(F.min("week_start")).scalar()
    prev_week_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    trending_words = (
        weekly_counts.filter(F.isnotnull("word"))
        .withColumn(
            "previous_posts",
            F.coalesce(F.max("posts").over(prev_week_window), F.lit(0)),
        )
        .filter(
            (F.col("posts") >= min_posts) & (F.col("posts") > F.col("previous_posts"))
        )
        .filter(F.col("week_start") > first_week)
        .withColumn("growth", (F.col("posts") + 1) / (F.col("previous_posts") + 1))
    )
    order_by = [F.desc("growth"), F.desc("posts"), F.asc("word")]
    return get_top_n_per_group(trending_words, ["week_start"], order_by, limit).select(
        "week_start", "position", "word", "posts", "previous_posts", "growth"
    )


def summarize_term_mentions(
    posts: DataFrame, terms: DataFrame, scorer: Scorer
) -> DataFrame:
    """Summarize title matches per term and month: posts, communities and mean sentiment."""
    posts_with_month = posts.withColumn(
        "month_key", month_key(from_epoch("created_utc"))
    )
    return (
        match_terms(scorer.score(posts_with_month, "title"), terms)
        .groupBy("term", "month_key")
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("community").alias("communities"),
            F.avg("sentiment").alias("mean_sentiment"),
        )
    )


def find_distinctive_words(
    posts: DataFrame, pair: Pair = CANDIDATES, limit: int = 25
) -> DataFrame:
    """Find the title words that best distinguish each of two candidates from the other.

    `z_score` is the log odds ratio of a title containing the word divided by its standard error,
    with 0.5 added to each cell of the 2x2 contingency table. Titles that mention both candidates
    are excluded, as are the candidate names themselves.
    """
    # Append an empty-string sentinel to every title to compute the totals in the same pass.
    word_counts = checkpoint(
        filter_single_keyword_posts(posts, pair)
        .withColumn("word", F.explode(F.array_append(distinct_words("title"), "")))
        .groupBy("word")
        .agg(
            F.array(*(F.count_if(F.col("keyword") == name) for name in pair)).alias(
                "uses"
            )
        )
    )
    totals = word_counts.filter("word = ''").select("uses").scalar()
    present_counts = [F.col("uses")[index] + 0.5 for index in (0, 1)]
    absent_counts = [
        F.col("totals")[index] - F.col("uses")[index] + 0.5 for index in (0, 1)
    ]
    log_odds_ratio = F.log(
        (present_counts[0] * absent_counts[1]) / (present_counts[1] * absent_counts[0])
    )
    z_score = log_odds_ratio / F.sqrt(
        sum(1 / count for count in present_counts + absent_counts)
    )
    index = (F.col("lean") < 0).cast("int")
    distinctive_words = (
        word_counts.filter(
            (F.col("word") != "") & (F.size(matched_keywords("word", pair)) == 0)
        )
        .withColumn("totals", totals)
        .withColumn("lean", z_score)
        .filter("lean != 0")
        .select(
            F.lit(list(pair))[index].alias("keyword"),
            "word",
            F.col("uses")[index].alias("posts"),
            F.col("uses")[1 - index].alias("rival_posts"),
            F.abs("lean").alias("z_score"),
        )
    )
    order_by = [F.round("z_score", 9).desc(), F.asc("word")]
    return get_top_n_per_group(distinctive_words, ["keyword"], order_by, limit)
