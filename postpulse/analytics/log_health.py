"""Health metrics for topics, consumer groups and fetch runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.campaign import CANDIDATES
from postpulse.functions.numbers import safe_ratio, sum_or_zero
from postpulse.functions.text import matched_keywords
from postpulse.functions.times import micros_between
from postpulse.operators.joins import broadcast_if_small
from postpulse.operators.latest import get_latest_commits
from postpulse.operators.ordered import with_previous, with_running_max
from postpulse.operators.payloads import decode, with_topic_parts
from postpulse.schemas import ARRIVAL_ORDER, GROUP_PARTITION_KEY, PARTITION_KEY
from postpulse.storage.workspace import checkpoint

# Watermark delays to evaluate, in seconds.
WATERMARK_DELAYS = {"10_minutes": 600, "1_day": 86_400, "7_days": 604_800}


def topic_catalog(messages: DataFrame, communities: DataFrame) -> DataFrame:
    """List post topics with their size, `tracked` flag and number of case variants."""
    topics = messages.groupBy("topic").agg(
        F.count("*").alias("messages"),
        F.count_distinct("partition_no").alias("partitions"),
        F.min("appended_at").alias("first_at"),
        F.max("appended_at").alias("last_at"),
    )
    variant_count = F.count("*").over(Window.partitionBy(F.lower("topic")))
    return (
        with_topic_parts(topics)
        .join(
            communities.selectExpr("community", "true AS listed"), "community", "left"
        )
        .select(
            "topic",
            "keyword",
            "community",
            *topics.columns[1:],
            F.isnotnull("listed").alias("tracked"),
            (variant_count - 1).alias("case_variants"),
        )
    )


def with_offset_deltas(messages: DataFrame) -> DataFrame:
    """Compare each offset with the previous one in its partition, in arrival order.

    Adds `previous_offset`, the discontinuity `kind` (`gap`, `reset` or null) and `missing_offsets`.
    """
    previous_offset = F.col("previous")[0].offset_no
    delta = F.col("offset_no") - previous_offset
    return with_previous(messages, PARTITION_KEY, ARRIVAL_ORDER, ["offset_no"]).select(
        *messages.columns,
        previous_offset.alias("previous_offset"),
        F.when(delta > 1, "gap").when(delta < 1, "reset").alias("kind"),
        F.when(delta > 1, delta - 1).alias("missing_offsets"),
    )


def find_offset_discontinuities(messages: DataFrame) -> DataFrame:
    """Return the messages at which a partition has an offset gap or reset."""
    metadata_cols = ["message_id", *PARTITION_KEY, "appended_at"]
    return (
        with_offset_deltas(messages.select(*metadata_cols, "offset_no"))
        .filter(F.isnotnull("kind"))
        .select(
            *metadata_cols, "previous_offset", "offset_no", "kind", "missing_offsets"
        )
    )


def build_data_loss_report(scored_table: DataFrame) -> DataFrame:
    """Report rows written, missing offsets and resets per topic partition in a scored table."""
    df = scored_table.select(*PARTITION_KEY, *ARRIVAL_ORDER, "offset_no", "sentiment")
    return (
        with_offset_deltas(df)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count("*").alias("rows_written"),
            F.sum("sentiment").alias("total_sentiment"),
            sum_or_zero("missing_offsets").alias("missing_offsets"),
            F.count_if(F.col("kind") == "reset").alias("offset_resets"),
        )
    )


def get_partition_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return each partition's message count and its first and last offsets in arrival order."""
    arrival_order = F.struct(*ARRIVAL_ORDER)
    return messages.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("messages"),
        F.min_by("offset_no", arrival_order).alias("first_offset"),
        F.max_by("offset_no", arrival_order).alias("last_offset"),
    )


def late_messages(messages: DataFrame) -> DataFrame:
    """Count messages that lag their topic's running max event time beyond each watermark delay."""
    events = decode(messages, "timestamp").select(
        "topic", *ARRIVAL_ORDER, F.unix_seconds("timestamp").alias("time")
    )
    lag = F.col("so_far") - F.col("time")
    return (
        with_running_max(checkpoint(events), ["topic"], ARRIVAL_ORDER, "time")
        .groupBy("topic")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.isnull("time")).alias("no_time"),
            *(
                F.count_if(lag > seconds).alias(f"late_{name}")
                for name, seconds in WATERMARK_DELAYS.items()
            ),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute committed offset and lag per consumer group and partition of the topics it reads.

    Messages are bucketed into intervals between committed offsets, so each is counted once
    regardless of the number of groups. Each group then sums the intervals from its offset onward.
    """
    latest_commits = checkpoint(get_latest_commits(commits))
    bounds = latest_commits.groupBy(*PARTITION_KEY).agg(
        F.collect_set("next_offset").alias("cuts")
    )
    interval_start = F.array_max(
        F.filter("cuts", lambda offset: offset <= F.col("offset_no"))
    )
    intervals = (
        messages.join(broadcast_if_small(bounds), list(PARTITION_KEY), "left")
        .groupBy(*PARTITION_KEY, interval_start.alias("start"))
        .agg(
            F.count("*").alias("messages"),
            F.max("offset_no").alias("last_offset"),
            F.min("appended_at").alias("oldest"),
        )
    )
    is_unread = F.expr("next_offset IS NULL OR start >= next_offset")
    return (
        latest_commits.select("group_name", "topic")
        .distinct()
        .join(intervals, "topic")
        .join(latest_commits, list(GROUP_PARTITION_KEY), "left")
        .groupBy(*GROUP_PARTITION_KEY, "next_offset")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.sum(F.when(is_unread, F.col("messages")).otherwise(0)).alias(
                "unread_messages"
            ),
            F.min(F.when(is_unread, F.col("oldest"))).alias("oldest_unread_at"),
        )
    )


def compute_fetch_throughput(
    runs: DataFrame, listings: DataFrame, keywords: Sequence[str] = CANDIDATES
) -> DataFrame:
    """Compute fetched and keyword-matched post counts, latency and throughput per fetch run."""
    post_counts = listings.groupBy("run_id").agg(
        F.count("*").alias("posts_fetched"),
        F.count_if(F.size(matched_keywords("title", keywords)) > 0).alias(
            "posts_matched"
        ),
    )
    latency_ms = micros_between("started_at", "ended_at") / 1000
    return (
        runs.join(post_counts, "run_id", "left")
        .fillna(0, ["posts_fetched", "posts_matched"])
        .select(
            "run_id",
            "community",
            "posts_fetched",
            "posts_matched",
            latency_ms.alias("latency_ms"),
            safe_ratio(F.col("posts_fetched"), latency_ms).alias("posts_per_ms"),
        )
    )


def throughput_lines(throughput: DataFrame) -> DataFrame:
    """Format each row from `compute_fetch_throughput` as a human-readable `line`."""
    formatted_metrics = (
        F.when(F.isnull(name), "n/a").otherwise(F.format_string("%.2f", name))
        for name in ("latency_ms", "posts_per_ms")
    )
    template = "run %d: %d posts fetched, latency %s ms, throughput %s posts/ms"
    return throughput.select(
        F.format_string(template, "run_id", "posts_fetched", *formatted_metrics).alias(
            "line"
        )
    )
