"""Event-time window aggregations."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.payloads import decode_posts
from postpulse.operators.scoring import Scorer, score_titles
from postpulse.sources.logs import ALL_POSTS, MessageLog, Subscription
from postpulse.storage.tables import AppendTable, KeyedTable
from postpulse.streaming.sinks import start_append_stream, write_changes


def get_sliding_window_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of message counts and sentiment by keyword and sliding window."""
    schema = (
        "keyword string, window_start timestamp, window_end timestamp, messages bigint, "
        "negative_messages bigint, mean_sentiment double"
    )
    return KeyedTable(spark, folder, schema, keys=["keyword", "window_start"])


def start_sliding_sentiment(
    log: MessageLog,
    scorer: Scorer,
    table: KeyedTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_POSTS,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamingQuery:
    """Upsert the sliding windows updated by each batch.

    Windows accept arbitrarily late messages; state grows by one row per keyword and slide interval.
    """
    windowed_df = (
        score_titles(log.stream(subscription, table.checkpoint), scorer, "timestamp")
        .groupBy("keyword", F.window("timestamp", window_duration, slide_duration))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("sentiment") < 0).alias("negative_messages"),
            F.avg("sentiment").alias("mean_sentiment"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    return write_changes(windowed_df, table, trigger)


def get_closed_day_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of finalized daily message counts by keyword."""
    return AppendTable(
        spark, folder, "keyword string, date date, number_of_posts bigint"
    )


def start_closed_days(
    log: MessageLog,
    table: AppendTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_POSTS,
    watermark_delay: str = "7 days",
) -> StreamingQuery:
    """Append a day's count and evict its state once event time is `watermark_delay` past its end.

    This is the only job that drops late messages, in exchange for bounded state and final rows.
    Use `analytics.log_health.late_messages` to check in advance how many would be dropped.
    """
    daily_counts_df = (
        decode_posts(log.stream(subscription, table.checkpoint), "timestamp")
        .filter(F.isnotnull("timestamp"))
        .withWatermark("timestamp", watermark_delay)
        .groupBy("keyword", F.window("timestamp", "1 day"))
        .agg(F.count("*").alias("number_of_posts"))
        .withColumn("date", F.to_date("window.start"))
    )
    return start_append_stream(daily_counts_df, table, trigger, closes_windows=True)
