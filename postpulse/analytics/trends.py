"""Volume and sentiment trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.analytics.daily import filter_after_start
from postpulse.campaign import REPORT_START, VOTE_DAY
from postpulse.functions.numbers import (
    TOLERANCE,
    mean_where,
    safe_ratio,
    sum_or_zero,
    weighted_mean,
)
from postpulse.functions.times import TimestampLike, timestamp_literal, week_start
from postpulse.operators.ordered import get_top_n_per_group
from postpulse.operators.scoring import Scorer


def compute_rolling_weekly_totals(
    scored: DataFrame, start: TimestampLike = REPORT_START
) -> DataFrame:
    """Compute rolling 7-day totals per topic, filling gaps between its first and last dates."""
    topic_window = Window.partitionBy("topic").orderBy("date")
    week_window = topic_window.rowsBetween(-6, 0)
    gap_days = F.coalesce(
        F.datediff(F.lead("date").over(topic_window), "date") - 1, F.lit(0)
    )
    has_messages = F.col("step") == 0
    daily_totals = (
        filter_after_start(scored, start)
        .groupBy("topic", "date")
        .agg(F.count("*").alias("messages"), F.sum("sentiment").alias("total"))
        .withColumn("steps", F.sequence(F.lit(0), gap_days))
        .withColumn("step", F.explode("steps"))
        .select(
            "topic",
            F.date_add("date", "step").alias("date"),
            F.when(has_messages, F.col("messages")).otherwise(0).alias("day_messages"),
            F.when(has_messages, F.col("total")).alias("total"),
        )
    )
    return (
        daily_totals.withColumn(
            "week_messages", F.sum("day_messages").over(week_window)
        )
        .withColumn(
            "week_sentiment",
            F.try_divide(F.sum("total").over(week_window), "week_messages"),
        )
        .drop("total")
    )


def detect_volume_spikes(
    mentions: DataFrame, baseline_days: int = 28, threshold: float = 3
) -> DataFrame:
    """Find days when the z-score of a keyword's mention count exceeds `threshold`.

    The baseline covers the preceding `baseline_days`, counting days without mentions as 0. It uses
    exact decimal sums so that a zero-variance baseline is detected and never flags a spike.
    """
    keyword_window = Window.partitionBy("keyword").orderBy(F.unix_date("date"))
    baseline_window = keyword_window.rangeBetween(-baseline_days, -1)
    count = F.col("mentions").cast("decimal(18, 0)")
    total = F.sum(count).over(baseline_window)
    sum_squares = F.sum(count * count).over(baseline_window)
    variance_numerator = (sum_squares * baseline_days - total * total).cast("double")
    z_score = F.try_divide(F.col("mentions") - F.col("baseline_mean"), "baseline_sd")
    return (
        filter_after_start(mentions, None)
        .groupBy("keyword", "date")
        .agg(F.count("*").alias("mentions"), F.avg("sentiment").alias("mean_sentiment"))
        .withColumns(
            {
                "baseline_mean": total.cast("double") / baseline_days,
                "baseline_sd": F.sqrt(
                    variance_numerator / (baseline_days * (baseline_days - 1))
                ),
                "age": F.datediff("date", F.min("date").over(keyword_window)),
            }
        )
        .filter((F.col("age") >= baseline_days) & (z_score > threshold + TOLERANCE))
        .select(
            "keyword",
            "date",
            "mentions",
            "baseline_mean",
            "baseline_sd",
            z_score.alias("z_score"),
            "mean_sentiment",
        )
    )


def compare_before_after(
    mentions: DataFrame, event_date: TimestampLike = VOTE_DAY, window_days: int = 14
) -> DataFrame:
    """Compare volume and sentiment before and after `event_date`, per community and keyword.

    Each period spans `window_days`. The event date belongs to the after period.
    """
    day_offset = F.datediff("timestamp", timestamp_literal(event_date))
    return (
        mentions.filter(day_offset.between(-window_days, window_days - 1))
        .groupBy("community", "keyword")
        .agg(
            F.count_if(day_offset < 0).alias("mentions_before"),
            F.count_if(day_offset >= 0).alias("mentions_after"),
            mean_where(day_offset < 0, "sentiment").alias("sentiment_before"),
            mean_where(day_offset >= 0, "sentiment").alias("sentiment_after"),
        )
        .withColumn("shift", F.col("sentiment_after") - F.col("sentiment_before"))
    )


def compute_weekly_sentiment(mentions: DataFrame) -> DataFrame:
    """Count mentions by sentiment sign and compute mean sentiment per keyword and week.

    Returns unweighted, vote-weighted and comment-weighted means.
    """
    sentiment = F.col("sentiment")
    return (
        mentions.filter(F.isnotnull("timestamp"))
        .groupBy("keyword", week_start("timestamp").alias("week_start"))
        .agg(
            F.count_if(sentiment > 0).alias("positive"),
            F.count_if(sentiment == 0).alias("neutral"),
            F.count_if(sentiment < 0).alias("negative"),
            F.avg(sentiment).alias("mean_sentiment"),
            weighted_mean("sentiment", "score").alias("score_weighted"),
            weighted_mean("sentiment", "num_comments").alias("comment_weighted"),
        )
    )


def get_most_commented(
    mentions: DataFrame, scorer: Scorer, limit: int = 10
) -> DataFrame:
    """Return the most-commented mentions per keyword and day, with their share of daily comments.

    Only the top-ranked titles are scored.
    """
    group_keys = ["keyword", "date"]
    valid_mentions = filter_after_start(mentions, None).filter(
        F.isnotnull("num_comments")
    )
    daily_totals = valid_mentions.groupBy(*group_keys).agg(
        F.sum("num_comments").alias("day_comments")
    )
    top_mentions = get_top_n_per_group(
        valid_mentions, group_keys, [F.desc("num_comments"), F.asc("id")], limit
    )
    return scorer.score(top_mentions.join(daily_totals, group_keys), "title").select(
        *group_keys,
        "position",
        "id",
        "title",
        "num_comments",
        "sentiment",
        safe_ratio(F.col("num_comments"), F.col("day_comments")).alias("share_of_day"),
    )


def compute_monthly_changes(scored: DataFrame) -> DataFrame:
    """Compute monthly totals and month-over-month changes per community and keyword.

    Months are based on `timestamp`. `sentiment_change` is null after a month without messages.
    """
    month_index = F.year("month") * 12 + F.month("month")
    prev_month_window = (
        Window.partitionBy("community", "keyword")
        .orderBy(month_index)
        .rangeBetween(-1, -1)
    )
    prev_entries = F.coalesce(F.max("total_entries").over(prev_month_window), F.lit(0))
    prev_sentiment = F.max("mean_sentiment").over(prev_month_window)
    return (
        filter_after_start(scored, None)
        .groupBy("community", "keyword", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("total_entries"),
            sum_or_zero("num_comments").alias("total_comments"),
            F.sum("sentiment").alias("total_sentiment"),
            F.avg("sentiment").alias("mean_sentiment"),
        )
        .withColumns(
            {
                "entries_change": F.col("total_entries") - prev_entries,
                "sentiment_change": F.col("mean_sentiment") - prev_sentiment,
            }
        )
    )


def detect_change_points(mentions: DataFrame, min_mentions: int = 10) -> DataFrame:
    """Find the strongest sentiment change point per community and keyword.

    `strength` is the binary segmentation statistic: the absolute difference of the segment means
    times the square root of their effective sample size. `date` starts the second segment. Both
    segments need at least `min_mentions`; ties go to the earliest date.
    """
    series_keys = ["community", "keyword"]
    series_window = Window.partitionBy(*series_keys).orderBy("date")
    segment_windows = {
        "before": series_window.rowsBetween(Window.unboundedPreceding, -1),
        "after": Window.partitionBy(*series_keys).orderBy(F.desc("date")),
    }
    counts = {
        side: F.sum("mentions").over(window) for side, window in segment_windows.items()
    }
    means = {
        side: F.sum("total").over(window) / counts[side]
        for side, window in segment_windows.items()
    }
    std_error_factor = F.sqrt(1 / counts["before"] + 1 / counts["after"])
    candidate_splits = (
        filter_after_start(mentions, None)
        .groupBy(*series_keys, "date")
        .agg(F.count("*").alias("mentions"), F.sum("sentiment").alias("total"))
        .select(
            *series_keys,
            "date",
            *(count.alias(f"mentions_{side}") for side, count in counts.items()),
            *(mean.alias(f"sentiment_{side}") for side, mean in means.items()),
            (F.abs(means["after"] - means["before"]) / std_error_factor).alias(
                "strength"
            ),
        )
        .filter(F.col("mentions_before") >= min_mentions)
        .filter(F.col("mentions_after") >= min_mentions)
    )
    order_by = [F.round("strength", 9).desc(), F.asc("date")]
    return get_top_n_per_group(candidate_splits, series_keys, order_by, 1).drop(
        "position"
    )
