"""Validate post messages, writing valid ones as typed rows and quarantining the rest."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.payloads import decode_posts
from postpulse.schemas import POST_FIELDS, TYPED_POST_SCHEMA
from postpulse.sources.logs import ALL_POSTS, MessageLog, Subscription
from postpulse.storage.screened import ValidatedTable
from postpulse.streaming.sinks import start_append_stream


def validate(messages: DataFrame) -> DataFrame:
    """Decode the messages and add `reason`: the first failed check, or null if valid."""
    reason = (
        F.when(F.isnull("msg_value") | (F.length("msg_value") == 0), "empty")
        .when(F.col("broken"), "malformed")
        .when(F.isnull("id"), "no_id")
        .when(F.isnull("title"), "no_title")
        .when(F.isnull("timestamp"), "bad_timestamp")
    )
    return decode_posts(messages, *POST_FIELDS).withColumn("reason", reason)


def quarantine_table(spark: SparkSession, path: str) -> ValidatedTable:
    """Return the table storing valid messages as typed posts and invalid ones with their raw bytes."""
    return ValidatedTable(spark, path, TYPED_POST_SCHEMA)


def quarantine(messages: DataFrame, table: ValidatedTable) -> None:
    """Write every message to a new table as either accepted or rejected."""
    validated = table.arrange(validate(messages))
    validated.write.partitionBy(table.partition_by).parquet(table.folder)


def start_quarantine(
    log: MessageLog,
    table: ValidatedTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_POSTS,
) -> StreamingQuery:
    """Start the streaming equivalent of `quarantine`, writing each message exactly once."""
    messages = log.stream(subscription, table.checkpoint)
    return start_append_stream(table.arrange(validate(messages)), table, trigger)


def rejection_rates(table: ValidatedTable) -> DataFrame:
    """Return rejected message counts per topic and `reason`, with their share of the topic total."""
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))
    counts = table.read().groupBy("topic", "reason").agg(F.count("*").alias("messages"))
    return counts.withColumn("share_of_topic", share).filter(F.isnotnull("reason"))
