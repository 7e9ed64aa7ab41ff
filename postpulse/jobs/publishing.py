"""Serialize listing rows as keyed JSON messages and publish them to their topics."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.campaign import CANDIDATES, POLICIES
from postpulse.functions.text import matched_keywords
from postpulse.functions.times import (
    TimestampLike,
    format_time,
    from_epoch,
    timestamp_literal,
    month_key,
)
from postpulse.functions.topics import (
    POLICY_TOPIC,
    RAW_TOPIC,
    as_topic_keyword,
    post_topic,
)
from postpulse.operators.latest import get_latest_posts
from postpulse.operators.matching import explode_by_keyword
from postpulse.operators.payloads import decode_posts, encode_payload, with_topic_parts
from postpulse.schemas import DELETED_AUTHOR
from postpulse.sources.logs import ALL_POSTS, WritableMessageLog, MessageLog
from postpulse.storage.tables import KeyedTable
from postpulse.streaming.sinks import write_changes

logger = logging.getLogger(__name__)

# Fields of a published payload, in serialization order.
PAYLOAD_FIELDS = (
    "id",
    "title",
    "selftext",
    "timestamp",
    "created_utc",
    "author",
    "score",
    "num_comments",
    "month_key",
)

# The line written for each candidate message: its timestamp, author and keyword.
MENTION_LINE_FORMAT = "post on %s by %s mentions %s"


@dataclass(frozen=True)
class PublishReport:
    """Metrics for a publishing run. `posts_scanned` is counted before any date or keyword filter."""

    posts_scanned: int
    messages_sent: int
    elapsed_ms: float

    @property
    def posts_per_ms(self) -> float:
        """The throughput of the run."""
        return self.posts_scanned / self.elapsed_ms

    def __str__(self) -> str:
        return (
            f"Scanned {self.posts_scanned} posts and sent {self.messages_sent} messages "
            f"in {self.elapsed_ms:.2f} ms ({self.posts_per_ms:.2f} posts/ms)"
        )


def build_candidate_messages(mentions: DataFrame) -> DataFrame:
    """Build one message per mention (a post with a `keyword`), routed by keyword and community."""
    return _encode_messages(
        mentions, post_topic("keyword", "community"), key_member="candidate_key"
    )


def filter_created_between(
    posts: DataFrame, start: TimestampLike | None, end: TimestampLike | None
) -> DataFrame:
    """Filter to posts created between `start` and `end`, inclusive. `None` means unbounded."""
    if start is not None:
        posts = posts.filter(
            F.col("created_utc") >= timestamp_literal(start).cast("double")
        )
    if end is not None:
        posts = posts.filter(
            F.col("created_utc") <= timestamp_literal(end).cast("double")
        )
    return posts


def publish_candidates(
    listings: DataFrame,
    destination: WritableMessageLog,
    keywords: Sequence[str] = CANDIDATES,
    communities: Sequence[str] | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    lines_folder: str | None = None,
) -> PublishReport:
    """Publish one message per listing row and keyword in its title, without deduplicating rows.

    Args:
        listings: Rows conforming to `LISTING_SCHEMA`.
        destination: The message log to publish to.
        keywords: The candidate keywords to match.
        communities: The communities to publish. Defaults to all.
        start: Exclude posts created before this time.
        end: Exclude posts created after this time.
        lines_folder: If set, append one human-readable line per message to this directory.
    """

    def extract_mentions(posts: DataFrame) -> DataFrame:
        return explode_by_keyword(filter_created_between(posts, start, end), keywords)

    keywords = list(map(as_topic_keyword, keywords))
    listings = _filter_communities(listings, communities)
    report = _send(
        listings,
        lambda posts: build_candidate_messages(extract_mentions(posts)),
        destination,
    )
    if lines_folder:
        created_at = format_time(from_epoch("created_utc"))
        line = F.format_string(
            MENTION_LINE_FORMAT, created_at, _author_or_deleted(), "keyword"
        )
        extract_mentions(listings).select(line).write.mode("append").text(lines_folder)
    return report


def start_publishing(
    listings: DataFrame,
    destination: WritableMessageLog,
    checkpoint: str,
    trigger: str | None = None,
    keywords: Sequence[str] = CANDIDATES,
    communities: Sequence[str] | None = None,
) -> StreamingQuery:
    """Start the streaming equivalent of `publish_candidates` on a stream of listings."""
    keywords = list(map(as_topic_keyword, keywords))
    mentions = explode_by_keyword(_filter_communities(listings, communities), keywords)
    return destination.send_stream(
        build_candidate_messages(mentions), checkpoint, trigger
    )


def publish_metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the streaming publisher's scanned and matched row counts per community."""
    schema = "community string, posts_scanned long, posts_matched long, last_fetched_at timestamp"
    return KeyedTable(spark, path, schema, keys=["community"])


def start_publish_metrics(
    listings: DataFrame,
    table: KeyedTable,
    trigger: str | None = None,
    keywords: Sequence[str] = CANDIDATES,
    communities: Sequence[str] | None = None,
) -> StreamingQuery:
    """Store counts after each micro-batch, alongside `start_publishing`, without reading post bodies."""
    by_community = _filter_communities(listings, communities).groupBy("community")
    counts = by_community.agg(
        F.count("*").alias("posts_scanned"),
        F.count_if(F.size(matched_keywords("title", keywords)) > 0).alias(
            "posts_matched"
        ),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return write_changes(counts, table, trigger)


def read_publish_metrics(
    table: KeyedTable, log: MessageLog, communities: Sequence[str]
) -> DataFrame:
    """Return stored metrics and published message counts per community, including idle ones."""
    community_col = F.explode(
        F.lit(sorted(set(communities))).cast("array<string>")
    ).alias("community")
    by_community = with_topic_parts(log.read(ALL_POSTS)).groupBy("community")
    return (
        table.spark.range(1)
        .select(community_col)
        .join(table.read(), "community", "left")
        .join(
            by_community.agg(F.count("*").alias("messages_sent")), "community", "left"
        )
        .select(
            "community",
            "posts_scanned",
            "posts_matched",
            "messages_sent",
            "last_fetched_at",
        )
        .fillna(0)
    )


def publish_policies(
    listings: DataFrame,
    destination: WritableMessageLog,
    policies: Sequence[str] = POLICIES,
) -> PublishReport:
    """Publish one message to the policy feed per listing row and policy in its title."""

    def build_messages(posts: DataFrame) -> DataFrame:
        return _encode_messages(
            explode_by_keyword(posts, policies),
            F.lit(POLICY_TOPIC),
            key_member="policy_key",
        )

    return _send(listings, build_messages, destination)


def publish_raw(listings: DataFrame, destination: WritableMessageLog) -> PublishReport:
    """Publish every listing row to the raw feed, without a message key."""
    return _send(
        listings, lambda posts: _encode_messages(posts, F.lit(RAW_TOPIC)), destination
    )


def publish_unsent(
    listings: DataFrame,
    destination: WritableMessageLog,
    previous_logs: Sequence[MessageLog] = (),
    keywords: Sequence[str] = CANDIDATES,
) -> PublishReport:
    """Publish each post's latest version, skipping keywords it was already published for.

    Deduplicates against both the destination and `previous_logs`, so a rerun publishes nothing.
    """
    keywords = list(map(as_topic_keyword, keywords))
    message_dfs = (log.read(ALL_POSTS) for log in (destination, *previous_logs))
    sent_keywords = (
        decode_posts(reduce(DataFrame.unionByName, message_dfs), "id")
        .filter(F.col("keyword").isin(keywords))
        .groupBy("id")
        .agg(F.collect_set("keyword").alias("sent_for"))
    )
    post_columns = (
        "community",
        "title",
        "selftext",
        "created_utc",
        "author",
        "score",
        "num_comments",
    )

    def build_messages(post_versions: DataFrame) -> DataFrame:
        # Both sides are already partitioned by id, so the join does not reshuffle the post bodies.
        posts = get_latest_posts(post_versions, *post_columns).join(
            sent_keywords, "id", "left"
        )
        is_unsent = "sent_for IS NULL OR NOT array_contains(sent_for, keyword)"
        return build_candidate_messages(
            explode_by_keyword(posts, keywords).filter(is_unsent)
        )

    return _send(listings, build_messages, destination)


def _filter_communities(
    listings: DataFrame, communities: Sequence[str] | None
) -> DataFrame:
    if communities is None:
        return listings
    return listings.filter(F.col("community").isin(list(communities)))


def _author_or_deleted() -> Column:
    return F.coalesce("author", F.lit(DELETED_AUTHOR))


def _encode_messages(
    posts: DataFrame, topic: Column, key_member: str | None = None
) -> DataFrame:
    """Encode posts. If `key_member` is set, `keyword` fills that payload field and the message key."""
    created_at = from_epoch("created_utc")
    key = F.col("keyword") if key_member else F.lit(None)
    payload = encode_payload(
        *PAYLOAD_FIELDS, *([key.alias(key_member)] if key_member else [])
    )
    derived_columns = {
        "timestamp": format_time(created_at),
        "month_key": month_key(created_at),
        "author": _author_or_deleted(),
    }
    return posts.withColumns(derived_columns).select(
        topic.alias("topic"),
        key.cast("binary").alias("msg_key"),
        payload.alias("msg_value"),
    )


def _send(
    listings: DataFrame,
    build_messages: Callable[[DataFrame], DataFrame],
    destination: WritableMessageLog,
) -> PublishReport:
    """Send the messages, counting input and output rows in the same pass."""
    scanned, sent = Observation(), Observation()
    row_count = F.count(F.lit(1)).alias("rows")
    start_time = time.perf_counter()
    destination.send(
        build_messages(listings.observe(scanned, row_count)).observe(sent, row_count)
    )
    elapsed_ms = (time.perf_counter() - start_time) * 1000
    try:
        report = PublishReport(scanned.get["rows"], sent.get["rows"], elapsed_ms)
    except Py4JJavaError:
        # Spark prunes empty stages from the plan, which also discards their observed metrics.
        report = PublishReport(
            listings.count(), build_messages(listings).count(), elapsed_ms
        )
    logger.info("%s", report)
    return report
