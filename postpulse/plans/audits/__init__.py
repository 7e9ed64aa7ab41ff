"""Data quality audits for message logs, payloads and fetch runs."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import ingestion, log_health, payload_quality
from postpulse.campaign import ELECTION, Campaign
from postpulse.plans.forum import Forum
from postpulse.storage.workspace import checkpoint, allocate_folder


def topic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List post topics, flagging untracked communities and names that differ only in case."""
    forum = Forum(spark, data_dir)
    return log_health.topic_catalog(
        forum.table("post_messages"), forum.table("communities")
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps and resets in each topic's log."""
    return log_health.find_offset_discontinuities(
        Forum(spark, data_dir).table("post_messages")
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per topic that a 10-minute, 1-day or 1-week watermark would drop."""
    return log_health.late_messages(Forum(spark, data_dir).table("post_messages"))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per feed partition."""
    forum = Forum(spark, data_dir)
    return log_health.compute_consumer_lag(
        forum.table("feed_messages"), forum.table("offset_commits")
    )


def fetch_run_throughput(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Return post count, latency and throughput per fetch run, and write them as text lines."""
    forum = Forum(spark, data_dir)
    tables = forum.table("fetch_runs"), forum.table("post_listings")
    runs = checkpoint(log_health.compute_fetch_throughput(*tables, campaign.candidates))
    log_health.throughput_lines(runs).write.text(
        allocate_folder(spark, "throughput_lines")
    )
    return runs


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each post payload field, reporting its JSON types and when they were seen."""
    return payload_quality.profile_payload_fields(
        Forum(spark, data_dir).table("post_messages")
    )


def repair_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message timestamps, using epoch time to correct those written in local time."""
    return payload_quality.reconcile_timestamps(
        Forum(spark, data_dir).table("post_messages")
    )


def duplicate_inflation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicates distort each topic's post count, comments and mean sentiment."""
    scored = Forum(spark, data_dir).scored_messages("id", "num_comments")
    return payload_quality.measure_duplicate_inflation(scored)


def publish_coverage_audit(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Compute the fraction of each community's candidate posts published to a topic."""
    forum = Forum(spark, data_dir)
    posts = forum.posts("community", "title")
    return ingestion.compute_publish_coverage(
        posts, forum.mentions(), campaign.candidates
    )


def post_discovery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from post creation to first fetch for each community."""
    return ingestion.compute_discovery_latency(
        Forum(spark, data_dir).table("post_listings")
    )


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between fetches that exceed five times the community's typical interval."""
    return ingestion.fetch_outages(Forum(spark, data_dir).table("fetch_runs"))


def message_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per topic with a mismatched key, candidate, title, month or timestamp."""
    return ingestion.count_routing_errors(Forum(spark, data_dir).table("post_messages"))


def keyword_match_audit(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """List words that contain a keyword as a substring, with their post counts and sentiment."""
    forum = Forum(spark, data_dir)
    keywords = (*campaign.candidates, *campaign.policies)
    return ingestion.summarize_keyword_matches(
        forum.posts("title"), forum.lexicon, keywords
    )
