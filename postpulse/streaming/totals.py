"""Running totals per month, day and candidate.

Late messages are never dropped. The state store holds one row per result row, and partial
aggregation before the shuffle keeps high-volume topics from causing skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.joins import join_null_safe
from postpulse.operators.payloads import decode, decode_posts
from postpulse.operators.scoring import Scorer, score_titles
from postpulse.sources.logs import ALL_POSTS, MessageLog, Subscription
from postpulse.storage.scored import ScoredTable
from postpulse.storage.tables import KeyedTable
from postpulse.streaming.scoring import WATERMARK, start_scoring
from postpulse.streaming.sinks import (
    for_each_batch,
    print_sample,
    await_queries,
    write_changes,
    write_complete,
)


def monthly_totals(
    messages: DataFrame, scorer: Scorer, keys: Sequence[str]
) -> DataFrame:
    """Total the messages, comments and title sentiment by `keys`, which include `month_key`."""
    return (
        score_titles(messages, scorer, "timestamp", "month_key", "num_comments")
        .withWatermark("timestamp", WATERMARK)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("total_entries"),
            F.sum("num_comments").alias("total_comments"),
            F.sum("sentiment").alias("total_sentiment"),
        )
    )


def monthly_table(spark: SparkSession, folder: str, by: str = "keyword") -> KeyedTable:
    """Return the table of monthly totals by `keyword`, `community` or `topic`."""
    schema = (
        f"{by} string, month_key string, total_entries bigint, total_comments bigint, "
        "total_sentiment double"
    )
    return KeyedTable(spark, folder, schema, keys=[by, "month_key"])


def start_monthly_totals(
    log: MessageLog,
    scorer: Scorer,
    table: KeyedTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_POSTS,
) -> StreamingQuery:
    """Upsert the running totals for the months updated by each batch."""
    totals_df = monthly_totals(
        log.stream(subscription, table.checkpoint), scorer, table.keys
    )
    return write_changes(totals_df, table, trigger)


def print_monthly_totals(
    log: MessageLog,
    scorer: Scorer,
    table: KeyedTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_POSTS,
) -> StreamingQuery:
    """Upsert totals like `start_monthly_totals` and print a sample of each batch's changes."""

    def write_and_print(batch_df: DataFrame, version: int) -> None:
        table.write(batch_df, version)
        print_sample(table.written(since=version), version, table.folder)

    totals_df = monthly_totals(
        log.stream(subscription, table.checkpoint), scorer, table.keys
    )
    return for_each_batch(totals_df, table, write_and_print, trigger)


def daily_activity(messages: DataFrame) -> DataFrame:
    """Count messages and comments by community, keyword and day.

    Messages with a missing or unparseable timestamp are grouped under a null date.
    """
    return (
        decode_posts(messages, "timestamp", "num_comments")
        .groupBy("community", "keyword", F.to_date("timestamp").alias("date"))
        .agg(
            F.count("*").alias("number_of_posts"),
            F.sum("num_comments").alias("total_comments"),
        )
    )


def get_daily_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table for `daily_activity`."""
    schema = (
        "community string, keyword string, date date, number_of_posts bigint, "
        "total_comments bigint"
    )
    return KeyedTable(spark, folder, schema, keys=["community", "keyword", "date"])


def start_daily_activity(
    log: MessageLog,
    table: KeyedTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_POSTS,
) -> StreamingQuery:
    """Overwrite the table with the complete daily totals after each batch."""
    totals_df = daily_activity(log.stream(subscription, table.checkpoint))
    return write_complete(totals_df, table, trigger)


def get_candidate_count_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of message counts by the payload's raw `candidate_key`."""
    schema = "candidate_key string, messages bigint"
    return KeyedTable(spark, folder, schema, keys=["candidate_key"])


def start_candidate_counts(
    log: MessageLog,
    table: KeyedTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_POSTS,
) -> StreamingQuery:
    """Upsert running counts after each batch. A missing `candidate_key` is counted under null."""
    messages = decode(log.stream(subscription, table.checkpoint), "candidate_key")
    counts_df = messages.groupBy("candidate_key").agg(F.count("*").alias("messages"))
    return write_changes(counts_df, table, trigger)


def run_scores_with_daily_totals(
    log: MessageLog,
    scorer: Scorer,
    scored_table: ScoredTable,
    daily_table: KeyedTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_POSTS,
) -> None:
    """Run scoring and daily totals concurrently until both finish. If either fails, stop both."""
    scoring_query = start_scoring(log, scorer, scored_table, trigger, subscription)
    try:
        await_queries(
            scoring_query, start_daily_activity(log, daily_table, trigger, subscription)
        )
    finally:
        scoring_query.stop()


def reconcile_daily_totals(daily_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Full outer join the daily totals with aggregates of the scored table on keyword and date."""
    daily_totals_df = daily_df.groupBy("keyword", "date").agg(
        F.sum("number_of_posts").alias("number_of_posts"),
        F.sum("total_comments").alias("total_comments"),
    )
    scored_totals_df = scored_df.groupBy(
        "keyword", F.to_date("timestamp").alias("date")
    ).agg(
        F.count("*").alias("scored_rows"), F.sum("sentiment").alias("total_sentiment")
    )
    return join_null_safe(
        daily_totals_df, scored_totals_df, ["keyword", "date"], "full"
    )
