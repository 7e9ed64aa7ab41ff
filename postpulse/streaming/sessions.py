"""Sessionize comments by author.

A late comment may extend or merge sessions of any age. Spark's `session_window` supports that
only in complete mode, which rewrites every session after each batch. This job uses the output
table as its state instead, so each batch writes only the sessions it changes.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.text import null_if_deleted_author
from postpulse.functions.times import from_epoch
from postpulse.operators.joins import narrow_to
from postpulse.operators.payloads import decode
from postpulse.operators.scoring import Scorer
from postpulse.sources.logs import ALL_COMMENTS, MessageLog, Subscription
from postpulse.storage.tables import KeyedTable
from postpulse.storage.workspace import cached
from postpulse.streaming.sinks import for_each_batch

_DAY_SECONDS = 86_400
# Merge a batch's dates into at most this many ranges to keep the filter predicate small.
_MAX_FILTER_RANGES = 32


def get_session_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the session table. A session merged into another gets a tombstone (0 messages)."""
    schema = (
        "author string, first_at timestamp, last_at timestamp, messages bigint, "
        "total_sentiment double"
    )
    keys = ["author", "first_at"]
    return KeyedTable(
        spark, folder, schema, keys, live="messages > 0", cluster_by=["first_at"]
    )


def read_sessions(table: KeyedTable) -> DataFrame:
    """Read the stored sessions and compute their `mean_sentiment`."""
    mean = F.try_divide("total_sentiment", "messages")
    return table.read().withColumn("mean_sentiment", mean).drop("total_sentiment")


def start_sessions(
    log: MessageLog,
    scorer: Scorer,
    table: KeyedTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_COMMENTS,
    gap_seconds: int = 1800,
) -> StreamingQuery:
    """Upsert each author's sessions. Inactivity longer than `gap_seconds` ends a session."""
    comments = decode(
        log.stream(subscription, table.checkpoint), "author", "created_utc", "text"
    )
    comments = comments.filter(
        null_if_deleted_author("author").isNotNull() & F.isnotnull("created_utc")
    )

    def upsert_sessions(batch_df: DataFrame, version: int) -> None:
        with cached(
            _aggregate_partial_sessions(scorer.score(batch_df, "text"), gap_seconds)
        ) as new_df:
            stored_df = _prune_stored_sessions(
                table.read(before=version), new_df, gap_seconds
            )
            table.write(_merge_sessions(stored_df, new_df, gap_seconds), version)

    return for_each_batch(
        comments.select("author", "created_utc", "text"),
        table,
        upsert_sessions,
        trigger,
    )


def _aggregate_partial_sessions(comments: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each author's comments into time buckets of `gap_seconds`.

    A bucket never spans two sessions. Even a high-volume bot yields at most one row per bucket.
    """
    event_time = from_epoch("created_utc")
    return (
        comments.groupBy(
            "author", F.floor(F.col("created_utc") / gap_seconds).alias("slot")
        )
        .agg(
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            F.count("*").alias("messages"),
            F.sum("sentiment").alias("total_sentiment"),
        )
        .drop("slot")
    )


def _prune_stored_sessions(
    sessions: DataFrame, new_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the stored sessions that could merge with the new partial sessions.

    Files between the batch's dates are skipped, so a late comment adds only its day to the scan.
    """
    epoch_day = F.floor(F.unix_seconds("time") / _DAY_SECONDS)
    times_df = new_df.select(F.explode(F.array("first_at", "last_at")).alias("time"))
    days = sorted(times_df.select(F.collect_set(epoch_day)).first()[0])
    largest_gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
        : _MAX_FILTER_RANGES - 1
    ]
    bounds = sorted(
        [*days[:1], *(day for gap in largest_gaps for day in gap), *days[-1:]]
    )
    overlaps_batch = F.lit(False)
    for first_day, last_day in zip(bounds[::2], bounds[1::2]):
        range_start = F.timestamp_seconds(F.lit(first_day * _DAY_SECONDS - gap_seconds))
        range_end = F.timestamp_seconds(
            F.lit((last_day + 1) * _DAY_SECONDS + gap_seconds)
        )
        overlaps_batch |= (F.col("last_at") >= range_start) & (
            F.col("first_at") <= range_end
        )
    return narrow_to(sessions.filter(overlaps_batch), new_df, "author")


def _merge_sessions(
    stored_df: DataFrame, new_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return new and updated sessions, plus a tombstone (0 messages) for each one they replace."""
    author_window = Window.partitionBy("author").orderBy("first_at", "is_new")
    prev_end = F.max("last_at").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = F.unix_seconds("first_at") - F.unix_seconds(prev_end)
    partials_df = (
        stored_df.withColumn("is_new", F.lit(False))
        .unionByName(new_df.withColumn("is_new", F.lit(True)))
        .withColumn(
            "start",
            F.when(idle_seconds <= gap_seconds, None).otherwise(F.col("first_at")),
        )
        .withColumn("start", F.max("start").over(author_window))
    )
    is_superseded = ~F.col("is_new") & (F.col("first_at") != F.col("start"))
    affected_keys = F.array_compact(
        F.array("start", F.when(is_superseded, F.col("first_at")))
    )
    is_live = F.col("first_at") == F.col("start")
    return (
        partials_df.withColumn("first_at", F.explode(affected_keys))
        .groupBy("author", "first_at")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum(F.when(is_live, F.col("messages")).otherwise(0)).alias("messages"),
            F.sum("total_sentiment").alias("total_sentiment"),
            F.bool_or(F.col("is_new") | ~is_live).alias("changed"),
        )
        .filter("changed")
    )
