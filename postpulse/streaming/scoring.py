"""Streaming job that scores messages from post topics and appends them to the scored table."""

import hashlib
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.scoring import Scorer, score_messages
from postpulse.schemas import MESSAGE_KEY
from postpulse.sources.logs import ALL_POSTS, MessageLog, Subscription
from postpulse.storage import files
from postpulse.storage.scored import ScoredTable
from postpulse.streaming.sinks import (
    AVAILABLE_NOW,
    start_append_stream,
    checkpoint_matches,
    await_queries,
)

# Reports event-time progress in the query metrics. Most posts are published long after they were
# created, so no job uses this watermark for time-based aggregation, and it never drops rows.
WATERMARK = "10 minutes"

# Observation name for each batch's `broken` and `late` counts in the query progress.
QUALITY_METRICS = "payload_quality"


def start_scoring(
    log: MessageLog,
    scorer: Scorer,
    table: ScoredTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_POSTS,
    text_fields: Sequence[str] = ("title",),
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Append a scored row per subscribed message, including duplicate, late and malformed ones.

    The checkpoint location defaults to a directory inside the table.

    Raises:
        CheckpointMismatch: The table was written with a different checkpoint; see `recover`.
    """
    generation_id = table.last_generation()
    sink = table.generation(generation_id)
    messages = log.stream(subscription, checkpoint or sink.checkpoint)
    if generation_id and not files.exists(
        table.spark, _get_catch_up_marker_path(table)
    ):
        existing_keys = table.read(before=generation_id).select(*MESSAGE_KEY)
        messages = messages.join(existing_keys, list(MESSAGE_KEY), "left_anti")
    scored_df = score_messages(messages, scorer, text_fields).withWatermark(
        "timestamp", WATERMARK
    )
    return start_append_stream(
        sink.gather(_with_quality_metrics(scored_df)), sink, trigger, checkpoint
    )


def start_topic_scoring(
    log: MessageLog,
    scorer: Scorer,
    keyword: str,
    community: str,
    root: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Score the topic for one keyword and community into `ScoredTable.of_topic` under `root`."""
    table = ScoredTable.of_topic(log.spark, root, keyword, community)
    return start_scoring(
        log, scorer, table, trigger, Subscription.to_posts(keyword, community)
    )


def recover(
    log: MessageLog,
    scorer: Scorer,
    table: ScoredTable,
    subscription: Subscription = ALL_POSTS,
    text_fields: Sequence[str] = ("title",),
) -> None:
    """Backfill a table whose checkpoint was lost and create a new checkpoint.

    Replays the log from the earliest offset and writes the missing messages to a new generation.
    Existing rows are unchanged. With a valid checkpoint this behaves like a normal run. An
    interrupted recovery can be completed by either a normal run or another recovery.
    """
    if not table.positions:
        raise ValueError("Only a table that keeps log positions can be recovered.")
    generation_id = table.last_generation()
    sink = table.generation(generation_id)
    if not checkpoint_matches(sink, sink.checkpoint):
        files.make_folder(table.spark, table.generation(generation_id + 1).folder)
    replay_subscription = replace(subscription, start="earliest")
    await_queries(
        start_scoring(
            log, scorer, table, AVAILABLE_NOW, replay_subscription, text_fields
        )
    )
    files.touch(table.spark, _get_catch_up_marker_path(table))


def start_community_scoring(
    log: MessageLog,
    scorer: Scorer,
    table: ScoredTable,
    communities: Sequence[str],
    trigger: str | None = None,
) -> StreamingQuery:
    """Score the topics of the given communities, which may change between runs.

    After a change, the table is first backfilled in a new generation: added topics are read from
    the earliest offset, retained topics resume where they stopped, and removed topics keep their
    existing rows.
    """
    subscription = Subscription.to_communities(communities)
    marker = f"_follows_{hashlib.sha256(subscription.pattern.encode()).hexdigest()}"
    generation_id = table.last_generation()
    latest_dir = table.generation(generation_id).folder
    if files.exists(table.spark, latest_dir) and not files.exists(
        table.spark, f"{latest_dir}/{marker}"
    ):
        generation_id += 1
    files.touch(table.spark, f"{table.generation(generation_id).folder}/{marker}")
    if generation_id and not files.exists(
        table.spark, _get_catch_up_marker_path(table)
    ):
        recover(log, scorer, table, subscription)
    return start_scoring(log, scorer, table, trigger, subscription)


def _get_catch_up_marker_path(table: ScoredTable) -> str:
    """Return the path of the marker written once the latest generation passes all earlier ones."""
    return f"{table.generation(table.last_generation()).folder}/_caught_up"


def _with_quality_metrics(scored_df: DataFrame) -> DataFrame:
    is_late = F.col("timestamp") < F.col("appended_at") - F.expr(
        f"INTERVAL {WATERMARK}"
    )
    return scored_df.observe(
        QUALITY_METRICS,
        F.count_if("broken").alias("broken"),
        F.count_if(is_late).alias("late"),
    )
