"""Compare candidates with each other, across communities and across policies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.analytics.daily import filter_after_start
from postpulse.campaign import CANDIDATES, POLICIES, REPORT_START, Campaign, Pair
from postpulse.functions.numbers import TOLERANCE, mean_where, sum_or_zero
from postpulse.functions.text import matched_keywords
from postpulse.functions.times import (
    TimestampLike,
    from_epoch,
    timestamp_literal,
    month_key,
)
from postpulse.operators.matching import explode_by_keyword, filter_single_keyword_posts
from postpulse.operators.scoring import Scorer
from postpulse.storage.workspace import checkpoint

# Default group for unknown or ungrouped communities.
OTHER_GROUP = "other"


def counts_by_keyword(keywords: Sequence[str], suffix: str) -> list[Column]:
    """Return a row count expression for each keyword, aliased `<keyword>_<suffix>`."""
    return [
        F.count_if(F.col("keyword") == word).alias(f"{word}_{suffix}")
        for word in keywords
    ]


def sentiment_by_keyword(keywords: Sequence[str]) -> list[Column]:
    """Return a mean `<keyword>_sentiment` expression for each keyword (null if it has no rows)."""
    return [
        mean_where(F.col("keyword") == word, "sentiment").alias(f"{word}_sentiment")
        for word in keywords
    ]


def compare_candidates_daily(
    mentions: DataFrame, pair: Pair = CANDIDATES, start: TimestampLike = REPORT_START
) -> DataFrame:
    """Compare daily mentions and sentiment, with the first candidate's share and sentiment gap."""
    first_count, second_count = (F.col(f"{word}_mentions") for word in pair)
    first_sentiment, second_sentiment = (F.col(f"{word}_sentiment") for word in pair)
    return (
        filter_after_start(mentions.filter(F.col("keyword").isin(*pair)), start)
        .groupBy("date")
        .agg(*counts_by_keyword(pair, "mentions"), *sentiment_by_keyword(pair))
        .select(
            "date",
            first_count,
            second_count,
            (first_count / (first_count + second_count)).alias(f"{pair[0]}_share"),
            first_sentiment,
            second_sentiment,
            (first_sentiment - second_sentiment).alias("sentiment_gap"),
        )
    )


def compute_community_sentiment_gap(
    posts: DataFrame, scorer: Scorer, pair: Pair = CANDIDATES
) -> DataFrame:
    """Compute the sentiment `gap` between two candidates and Welch's `t_value` per community.

    Titles that mention both are excluded because their sentiment cannot be attributed to either.
    """

    def variance_of_mean(word: str) -> Column:
        keyword_sentiment = F.when(F.col("keyword") == word, F.col("sentiment"))
        return F.try_divide(F.var_samp(keyword_sentiment), F.count(keyword_sentiment))

    first, second = pair
    standard_error = F.sqrt(variance_of_mean(first) + variance_of_mean(second))
    return (
        scorer.score(filter_single_keyword_posts(posts, pair), "title")
        .groupBy("community")
        .agg(
            *counts_by_keyword(pair, "posts"),
            *sentiment_by_keyword(pair),
            F.when(standard_error >= TOLERANCE, standard_error).alias("error"),
        )
        .withColumn("gap", F.col(f"{first}_sentiment") - F.col(f"{second}_sentiment"))
        .withColumn("t_value", F.try_divide("gap", "error"))
        .drop("error")
    )


def aggregate_group_sentiment(scored: DataFrame, communities: DataFrame) -> DataFrame:
    """Roll up counts and sentiment per keyword at each `level`: `community`, `group` and `all`."""
    per_community = (
        scored.groupBy("community", "keyword")
        .agg(
            F.count("*").alias("messages"),
            F.sum("num_comments").alias("comments"),
            F.sum("sentiment").alias("total"),
        )
        .join(communities, "community", "left")
        .fillna({"grp": OTHER_GROUP})
    )
    grouping_sets = [["grp", "community", "keyword"], ["grp", "keyword"], ["keyword"]]
    level = (
        F.when(F.grouping("grp") == 1, "all")
        .when(F.grouping("community") == 1, "group")
        .otherwise("community")
    )
    totals = per_community.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.alias("level"),
        F.sum("messages").alias("messages"),
        sum_or_zero("comments").alias("total_comments"),
        (F.sum("total") / F.sum("messages")).alias("mean_sentiment"),
    )
    return totals.select(
        "level", *grouping_sets[0], "messages", "total_comments", "mean_sentiment"
    )


def aggregate_policy_sentiment(
    posts: DataFrame,
    scorer: Scorer,
    keywords: Sequence[str] = CANDIDATES,
    policies: Sequence[str] = POLICIES,
) -> DataFrame:
    """Aggregate monthly counts, sentiment and share of candidate posts by candidate and policy."""
    # Also count every mention under a null policy to get the candidate's total in a single pass.
    policy_keys = F.array_append(
        matched_keywords("title", policies), F.lit(None).cast("string")
    )
    candidate_posts = F.max("posts").over(Window.partitionBy("month_key", "keyword"))
    return (
        scorer.score(explode_by_keyword(posts, keywords), "title")
        .withColumn("policy_key", F.explode(policy_keys))
        .groupBy(
            month_key(from_epoch("created_utc")).alias("month_key"),
            "keyword",
            "policy_key",
        )
        .agg(
            F.count("*").alias("posts"),
            F.avg("sentiment").alias("mean_sentiment"),
            sum_or_zero("num_comments").alias("total_comments"),
        )
        .withColumn("share_of_candidate", F.col("posts") / candidate_posts)
        .filter(F.isnotnull("policy_key"))
    )


def rank_candidates(
    posts: DataFrame,
    scorer: Scorer,
    campaign: Campaign,
    communities: Sequence[str] | None = None,
) -> DataFrame:
    """Rank candidates by mean sentiment per community, before and after the vote.

    Includes post counts and shares. Candidates with no mentions get a null sentiment and rank
    (`place`). Sentiments within `TOLERANCE` are treated as ties.
    """
    created = F.col("created_utc")
    mean_sentiment = F.col("mean_sentiment")
    start, vote, end = (
        timestamp_literal(ts).cast("double")
        for ts in (campaign.start, campaign.vote_day, campaign.end)
    )
    selected = (
        posts
        if communities is None
        else posts.filter(posts.community.isin(list(communities)))
    )
    matched_candidates = matched_keywords("title", campaign.candidates)
    matched_posts = selected.filter(
        created.between(start, end) & (F.size(matched_candidates) > 0)
    )
    keyword_score = F.when(
        F.array_contains("named", F.col("keyword")), F.col("sentiment")
    )
    period_window = Window.partitionBy("community", "period")
    higher_scores = F.filter("tones", lambda score: score > mean_sentiment + TOLERANCE)
    return (
        scorer.score(matched_posts, "title")
        .withColumn("named", matched_candidates)
        .withColumn("period", F.when(created < vote, "before").otherwise("after"))
        .withColumn("keyword", F.explode(F.lit(list(campaign.candidates))))
        .groupBy("community", "period", "keyword")
        .agg(
            F.count(keyword_score).alias("posts"),
            F.avg(keyword_score).alias("mean_sentiment"),
        )
        .withColumn("share", F.col("posts") / F.sum("posts").over(period_window))
        .withColumn("tones", F.collect_list(mean_sentiment).over(period_window))
        .withColumn(
            "place", F.when(mean_sentiment.isNotNull(), F.size(higher_scores) + 1)
        )
        .select(
            "community", "period", "keyword", "posts", "share", mean_sentiment, "place"
        )
    )


def compute_lagged_correlations(
    mentions: DataFrame, communities: DataFrame, max_lag: int = 7
) -> DataFrame:
    """Compute lagged Pearson correlations of daily sentiment between community groups.

    Returns one row per keyword, ordered pair of groups and lag. The correlation is null if fewer
    than three days overlap or either series is constant.
    """
    grouped = filter_after_start(mentions, None).join(
        communities.dropna(subset="grp"), "community"
    )
    daily = grouped.groupBy("keyword", "grp", "date").agg(
        F.avg("sentiment").alias("tone")
    )
    daily = checkpoint(daily)
    leading = daily.selectExpr(
        "keyword", "grp AS leader", "date AS led_on", "tone AS lead"
    )
    lagging = daily.selectExpr("keyword", "grp AS follower", "date", "tone AS follow")
    x = F.when(F.isnotnull("follow"), F.col("lead"))
    y = F.col("follow")
    has_variance = [F.max(series) - F.min(series) >= TOLERANCE for series in (x, y)]
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    correlation = F.when((F.count(y) >= 3) & has_variance[0] & has_variance[1], pearson)
    return (
        leading.join(lagging.select("keyword", "follower").distinct(), "keyword")
        .filter("leader != follower")
        .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .withColumn("date", F.date_add("led_on", "lag_days"))
        .join(lagging, ["keyword", "follower", "date"], "left")
        .groupBy("keyword", "leader", "follower", "lag_days")
        .agg(F.count(y).alias("days"), correlation.alias("correlation"))
    )
