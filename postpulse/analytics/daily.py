"""Daily reports: sentiment box plot statistics with post and comment counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.campaign import REPORT_START
from postpulse.functions.numbers import TOLERANCE
from postpulse.functions.times import TimestampLike, timestamp_literal
from postpulse.operators.joins import broadcast_if_small, join_null_safe
from postpulse.operators.quantiles import (
    QUARTILES,
    compute_box_plot_stats,
    classify_outlier,
)
from postpulse.operators.scoring import ModifiedLexicon, Scorer
from postpulse.storage.workspace import checkpoint

REPORT_KEY = ("community", "keyword", "date")

# Stored columns that hold source metadata rather than message content.
_METADATA_COLUMNS = {
    "message_id",
    "community",
    "keyword",
    "topic",
    "partition_no",
    "offset_no",
    "appended_at",
    "generation",
}


def filter_after_start(df: DataFrame, start: TimestampLike | None) -> DataFrame:
    """Keep rows with `timestamp` strictly after `start` (any non-null if None) and add `date`."""
    in_range = (
        F.isnotnull("timestamp")
        if start is None
        else F.col("timestamp") > timestamp_literal(start)
    )
    return df.filter(in_range).withColumn("date", F.to_date("timestamp"))


def build_daily_report(
    scored: DataFrame, start: TimestampLike = REPORT_START
) -> DataFrame:
    """Compute message and comment counts and sentiment box plots per community, keyword and day."""
    stats = compute_box_plot_stats(
        filter_after_start(scored, start),
        REPORT_KEY,
        "sentiment",
        {"total_comments": "num_comments"},
    )
    return stats.withColumnRenamed("n", "number_of_posts")


def build_modifier_report(
    scored: DataFrame, scorer: ModifiedLexicon, start: TimestampLike = REPORT_START
) -> DataFrame:
    """Compute daily mean and quartiles of stored scores, and count posts affected by modifiers."""
    analyzed = scorer.read(
        filter_after_start(scored, start), "combined_text", "reading"
    )
    flagged = analyzed.withColumn(
        "modified", (F.col("reading.modified_words") > 0).cast("int")
    )
    totals = {"modified_posts": "modified", "total": "sentiment"}
    return compute_box_plot_stats(flagged, REPORT_KEY, "sentiment", totals).selectExpr(
        *REPORT_KEY,
        "n AS number_of_posts",
        "modified_posts",
        "total / n AS mean_sentiment",
        *QUARTILES,
    )


def compare_scorers(
    messages: DataFrame,
    old_scorer: Scorer,
    new_scorer: Scorer,
    start: TimestampLike = REPORT_START,
) -> DataFrame:
    """Return old and new statistics for days on which the scorers disagree on any title.

    `report_changes` flags a change in any quartile or whisker. Stored data is not modified.
    """

    def differs(old_col: str, new_col: str) -> Column:
        return F.abs(F.col(new_col) - F.col(old_col)) > TOLERANCE

    scored = new_scorer.score(
        old_scorer.score(filter_after_start(messages, start), "title", "old"),
        "title",
        "new",
    )
    scored = checkpoint(scored.select(*REPORT_KEY, "old", "new"))
    scored = scored.withColumn("changed", differs("old", "new").cast("int"))
    reports = (
        compute_box_plot_stats(
            scored, REPORT_KEY, version, {"changes": "changed", "total": version}
        )
        .withColumn("mean", F.col("total") / F.col("n"))
        .select(*REPORT_KEY, F.struct("*").alias(version))
        for version in ("old", "new")
    )
    box_plot_cols = ("whisker_low", *QUARTILES, "whisker_high")
    metrics = [
        (version, name)
        for name in ("mean", *box_plot_cols)
        for version in ("old", "new")
    ]
    report_changed = F.greatest(
        *(differs(f"old.{name}", f"new.{name}") for name in box_plot_cols)
    )
    changed_days = join_null_safe(*reports, REPORT_KEY, "inner").filter(
        "old.changes > 0"
    )
    return changed_days.select(
        *REPORT_KEY,
        F.col("old.n").alias("messages"),
        F.col("old.changes").alias("changed_messages"),
        *(F.col(version)[name].alias(f"{version}_{name}") for version, name in metrics),
        report_changed.alias("report_changes"),
    )


def find_daily_outliers(
    scored: DataFrame, start: TimestampLike = REPORT_START
) -> DataFrame:
    """Return sentiment outliers per topic and day, with the `side` of the box plot they fall on."""
    keys = ["topic", "date"]
    df = checkpoint(
        filter_after_start(scored, start).select("message_id", *keys, "id", "sentiment")
    )
    stats = checkpoint(
        compute_box_plot_stats(df, keys, "sentiment").select(*keys, "q1", "q3")
    )
    classified = df.join(broadcast_if_small(stats), keys).withColumn(
        "side", classify_outlier("sentiment")
    )
    return classified.filter(F.isnotnull("side")).select(*df.columns, "side")


def build_table_overview(
    scored_table: DataFrame, start: TimestampLike = REPORT_START
) -> DataFrame:
    """Report table shape, plus the months and dates after `start`, per community and keyword."""

    def concat_distinct(value: Column) -> Column:
        recent_value = F.when(F.col("timestamp") > timestamp_literal(start), value)
        return F.array_join(F.sort_array(F.collect_set(recent_value)), ",")

    return scored_table.groupBy("community", "keyword").agg(
        F.count("*").alias("n_rows"),
        F.lit(len(set(scored_table.columns) - _METADATA_COLUMNS)).alias("n_columns"),
        concat_distinct(F.nullif("month_key", F.lit(""))).alias("months"),
        concat_distinct(F.to_date("timestamp").cast("string")).alias("dates"),
    )
