"""Join candidate posts to the comments from their first hour, regardless of arrival order.

Spark's stream-stream join would put all of a post's comments in one task and produce a cross
product of duplicates. Instead, events are deduplicated and stored by period and post hash bucket.
Each batch is joined only to the relevant periods and buckets, and skewed join keys can be split.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.joins import join_null_safe, narrow_to
from postpulse.operators.payloads import decode, decode_posts
from postpulse.sources.logs import ALL_COMMENTS, ALL_POSTS, MessageLog, Subscription
from postpulse.storage.tables import BatchTable, CompactingTable
from postpulse.storage.workspace import cached
from postpulse.streaming.sinks import for_each_batch

_PAIR_KEY = ("keyword", "post_id", "comment_id")
_EVENT_SCHEMA = "keyword string, post_id string, comment_id string, time bigint, bucket int, period bigint"
_NUM_BUCKETS = 256
_PERIOD_SECONDS = 30 * 86_400


def early_comments(
    posts: DataFrame, comments: DataFrame, within_seconds: int
) -> DataFrame:
    """Join posts to comments written 0 to `within_seconds` later, with the minimum delay per keyword.

    Both inputs need `post_id` and `time` in epoch seconds; posts also need `keyword`, and comments
    `comment_id`. Post timestamps are binned into slots of `within_seconds`, so each comment joins
    to at most two rows per keyword, even if its post was resent with many different timestamps.
    """
    slot = F.floor(F.col("time") / within_seconds)
    binned_posts = posts.groupBy("keyword", "post_id", slot.alias("slot")).agg(
        F.collect_set("time").alias("times")
    )
    binned_comments = comments.select(
        "post_id",
        "comment_id",
        "time",
        F.explode(F.array(slot - 1, slot)).alias("slot"),
    )
    delay = F.col("time") - F.array_max(
        F.filter("times", lambda post_time: post_time <= F.col("time"))
    )
    return (
        binned_comments.join(binned_posts, ["post_id", "slot"])
        .select(*_PAIR_KEY, delay.alias("delay_seconds"))
        .filter(F.col("delay_seconds") <= within_seconds)
    )


def get_pair_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the post-comment pair table. Messages resent with a new timestamp can repeat a pair."""
    schema = "keyword string, post_id string, comment_id string, delay_seconds bigint"
    return BatchTable(spark, folder, schema)


def read_pairs(table: BatchTable) -> DataFrame:
    """Read and deduplicate the stored pairs, keeping the minimum delay for each."""
    return (
        table.read()
        .groupBy(*_PAIR_KEY)
        .agg(F.min("delay_seconds").alias("delay_seconds"))
    )


def start_early_comments(
    post_log: MessageLog,
    comment_log: MessageLog,
    table: BatchTable,
    trigger: str | None = None,
    comment_subscription: Subscription = ALL_COMMENTS,
    within_seconds: int = 3600,
) -> StreamingQuery:
    """Append each post-comment pair once both messages have arrived, even if months apart."""
    if not 0 < within_seconds <= _PERIOD_SECONDS:
        raise ValueError(f"within_seconds must lie between 1 and {_PERIOD_SECONDS}")
    posts = decode_posts(
        post_log.stream(ALL_POSTS, table.checkpoint), "id", "created_utc"
    )
    comments = decode(
        comment_log.stream(comment_subscription, table.checkpoint),
        "id",
        "post_id",
        "created_utc",
    )
    events = (
        posts.selectExpr("keyword", "id AS post_id", "created_utc AS time")
        .dropna()
        .unionByName(
            comments.selectExpr(
                "post_id", "id AS comment_id", "created_utc AS time"
            ).dropna(),
            allowMissingColumns=True,
        )
    )
    folder = f"{table.checkpoint}/events"
    state_table = CompactingTable(
        table.spark, folder, _EVENT_SCHEMA, ["period"], sort_by=["bucket"]
    )
    pruning_columns = {
        "bucket": F.pmod(F.hash("post_id"), F.lit(_NUM_BUCKETS)),
        "period": F.floor(F.col("time") / _PERIOD_SECONDS),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as batch_events:
            stored_events = _prune_stored_events(
                state_table.read(before=batch_id), batch_events, within_seconds
            )
            with cached(
                join_null_safe(
                    batch_events, stored_events, state_table.columns, "left_anti"
                )
            ) as new_events:
                state_table.write(new_events, batch_id)
                table.write(
                    _find_new_pairs(stored_events, new_events, within_seconds), batch_id
                )

    return for_each_batch(
        events.withColumns(pruning_columns), table, process_batch, trigger
    )


def _prune_stored_events(
    stored_events: DataFrame, new_events: DataFrame, within_seconds: int
) -> DataFrame:
    """Prune stored events to the 30-day periods, buckets and posts that new events can match."""
    shifts = (-within_seconds, 0, within_seconds)
    candidate_periods = F.array(
        *(F.floor((F.col("time") + shift) / _PERIOD_SECONDS) for shift in shifts)
    )
    pruning_keys = new_events.select(
        F.explode(candidate_periods).alias("period"), "bucket"
    )
    periods, buckets = pruning_keys.select(
        F.collect_set("period"), F.collect_set("bucket")
    ).first()
    pruned_events = stored_events.filter(
        F.col("period").isin(periods) & F.col("bucket").isin(buckets)
    )
    return narrow_to(pruned_events, new_events, "post_id")


def _find_new_pairs(
    stored_events: DataFrame, new_events: DataFrame, within_seconds: int
) -> DataFrame:
    is_post = F.isnull("comment_id")
    is_comment = F.isnotnull("comment_id")
    all_comments = stored_events.unionByName(new_events).filter(is_comment)
    new_post_pairs = early_comments(
        new_events.filter(is_post), all_comments, within_seconds
    )
    stored_post_pairs = early_comments(
        stored_events.filter(is_post), new_events.filter(is_comment), within_seconds
    )
    return new_post_pairs.unionByName(stored_post_pairs)
