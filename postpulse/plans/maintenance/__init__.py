"""Queries that create a table, run a maintenance job on it and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.campaign import ELECTION, Campaign
from postpulse.functions.times import timestamp_literal
from postpulse.jobs import backfill, compaction, erasure, merging, quarantine
from postpulse.jobs.refresh import IncrementalReport
from postpulse.operators.scoring import score_messages
from postpulse.plans.forum import Forum
from postpulse.schemas import MESSAGE_KEY
from postpulse.storage.scored import ScoredTable
from postpulse.storage.workspace import allocate_folder, scratch_folder
from postpulse.streaming.scoring import start_scoring
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries

# The months around the election, when post bodies are also worth scoring.
BACKFILL_MONTHS = ("2024-10", "2024-11")

# Cutoff time for the first post-election report.
FIRST_REPORT_AT = "2024-11-10 00:00:00"


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid post messages and return them with their rejection reason."""
    table = quarantine.quarantine_table(spark, allocate_folder(spark, "quarantine"))
    quarantine.quarantine(Forum(spark, data_dir).table("post_messages"), table)
    payload_size = F.length("msg_value").alias("value_bytes")
    return table.rejected().select("message_id", "topic", "reason", payload_size)


def stream_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the post stream and return rejection rates by topic and reason."""
    table = quarantine.quarantine_table(spark, allocate_folder(spark, "quarantine"))
    log = Forum(spark, data_dir).log("post_messages")
    await_queries(quarantine.start_quarantine(log, table, AVAILABLE_NOW))
    return quarantine.rejection_rates(table)


def backfill_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table scored on titles, then backfill `BACKFILL_MONTHS` using titles and bodies."""
    forum = Forum(spark, data_dir)
    table = backfill.monthly_scored_table(
        spark, allocate_folder(spark, "scored_by_month")
    )
    backfill.create_table(forum.table("post_messages"), forum.lexicon, table)
    backfill.backfill(forum.lexicon, table, BACKFILL_MONTHS, ["title", "selftext"])
    return table.read().select(
        "message_id", "keyword", "event_month", "scored_on", "sentiment"
    )


def merge_listings_into_mentions(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Build the mentions table from messages, then upsert newer listings into it."""
    forum = Forum(spark, data_dir)
    table = merging.mention_table(spark, allocate_folder(spark, "mentions"))
    merging.create_from_messages(forum.table("post_messages"), table)
    merging.merge_listings(forum.table("post_listings"), table, campaign.candidates)
    return table.read()


def refresh_daily_report(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Build the first post-election report, then refresh it incrementally with later messages."""
    forum = Forum(spark, data_dir)
    folder = allocate_folder(spark, "incremental_report")
    report = IncrementalReport(spark, folder, forum.lexicon, campaign.report_start)
    messages = forum.table("post_messages")
    in_first_report = F.col("appended_at") < timestamp_literal(FIRST_REPORT_AT)
    report.refresh(messages.filter(in_first_report))
    report.refresh(messages.filter(~in_first_report))
    return report.read()


def compact_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the scoring job's output table and summarize its contents and file counts."""
    forum = Forum(spark, data_dir)
    scored = ScoredTable(spark, allocate_folder(spark, "scored"))
    for log in forum.in_steps("post_messages", periods=3):
        await_queries(start_scoring(log, forum.lexicon, scored, AVAILABLE_NOW))
    return compaction.compact(scored, allocate_folder(spark, "compacted")).summary()


def erase_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored table with the authors and bodies of deleted posts erased."""
    forum = Forum(spark, data_dir)
    cleaned = ScoredTable(spark, allocate_folder(spark, "scored"))
    with scratch_folder(spark, "before_erasure") as folder:
        table = ScoredTable(spark, folder)
        table.create(score_messages(forum.table("post_messages"), forum.lexicon))
        erased_keys = erasure.erase_deleted(
            table, forum.table("post_listings"), cleaned
        )
    joined = cleaned.read().join(
        erased_keys.withColumn("erased", F.lit(True)), list(MESSAGE_KEY), "left"
    )
    output_cols = (
        "message_id",
        "community",
        "keyword",
        "id",
        "author",
        "selftext",
        "sentiment",
    )
    return joined.select(*output_cols, F.isnotnull("erased").alias("erased"))
