"""Deduplicate a stream of repeated posts to one row per candidate and post.

A duplicate can arrive months later, so these jobs use no watermark and keep a small state row
per mention on disk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.scoring import Scorer, score_titles
from postpulse.schemas import ARRIVAL_ORDER, MENTION_KEY
from postpulse.sources.logs import ALL_POSTS, MessageLog, Subscription
from postpulse.storage.tables import BatchTable, KeyedTable
from postpulse.streaming.sinks import write_changes


def first_seen(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first occurs, with aggregates over that batch.

    Requires update output mode. Unlike `dropDuplicates`, this can choose which row to keep, and it
    partially aggregates before the shuffle. A key is new as long as all its rows have the same
    batch timestamp, which Spark preserves when it replays a batch.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("_is_new"), *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )


def first_mention_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table holding the first message per keyword and post."""
    schema = (
        "keyword string, id string, message_id bigint, community string, timestamp timestamp, "
        "num_comments int, sentiment double"
    )
    return BatchTable(spark, folder, schema)


def start_first_mentions(
    log: MessageLog,
    scorer: Scorer,
    table: BatchTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_POSTS,
) -> StreamingQuery:
    """Append the first message per keyword and post, dropping later duplicates."""
    messages = log.stream(subscription, table.checkpoint)
    scored_df = score_titles(messages, scorer, "id", "timestamp", "num_comments")
    first_message = F.min_by(
        _build_value_struct(table.columns), F.struct(*ARRIVAL_ORDER)
    ).alias("first")
    mentions = first_seen(
        scored_df.filter(F.isnotnull("id")), MENTION_KEY, first_message
    )
    return write_changes(mentions.select(*MENTION_KEY, "first.*"), table, trigger)


def get_latest_mention_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table holding the latest message and `versions` count per keyword and post."""
    schema = (
        "keyword string, id string, message_id bigint, community string, author string, "
        "score int, num_comments int, sentiment double, versions bigint"
    )
    return KeyedTable(spark, folder, schema, keys=MENTION_KEY)


def start_latest_mentions(
    log: MessageLog,
    scorer: Scorer,
    table: KeyedTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_POSTS,
) -> StreamingQuery:
    """Upsert the latest row for each mention. An older message never replaces a newer one."""
    messages = log.stream(subscription, table.checkpoint)
    value_struct = _build_value_struct(
        [column for column in table.columns if column != "versions"]
    )
    mentions = (
        score_titles(messages, scorer, "id", "author", "score", "num_comments")
        .filter(F.isnotnull("id"))
        .groupBy(*MENTION_KEY)
        .agg(
            F.max_by(value_struct, F.struct(*ARRIVAL_ORDER)).alias("last"),
            F.count("*").alias("versions"),
        )
    )
    return write_changes(
        mentions.select(*MENTION_KEY, "last.*", "versions"), table, trigger
    )


def _build_value_struct(columns: Sequence[str]) -> Column:
    return F.struct(*(column for column in columns if column not in MENTION_KEY))
