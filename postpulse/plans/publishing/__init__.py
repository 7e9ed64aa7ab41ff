"""Publish post listings and return the messages read back from their topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.campaign import ELECTION, Campaign
from postpulse.jobs import publishing
from postpulse.operators.payloads import with_payload
from postpulse.plans.forum import Forum
from postpulse.sources.logs import TopicFolder
from postpulse.storage.workspace import allocate_folder
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries


def publish_candidate_posts(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Publish a message per listing and candidate in its title, routed by candidate and community."""
    topics = _create_topic_folder(spark)
    listings = Forum(spark, data_dir).table("post_listings")
    lines_folder = allocate_folder(spark, "mention_lines")
    publishing.publish_candidates(
        listings, topics, campaign.candidates, lines_folder=lines_folder
    )
    return _read_published_messages(topics, *publishing.PAYLOAD_FIELDS, "candidate_key")


def publish_date_range(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Publish candidate messages for posts created during the campaign period."""
    topics = _create_topic_folder(spark)
    listings = Forum(spark, data_dir).table("post_listings")
    publishing.publish_candidates(
        listings, topics, campaign.candidates, start=campaign.start, end=campaign.end
    )
    return _read_published_messages(
        topics, "candidate_key", "id", "title", "timestamp"
    ).drop("msg_key")


def publish_policy_posts(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Publish a message to the policy feed per listing and policy in its title."""
    topics = _create_topic_folder(spark)
    listings = Forum(spark, data_dir).table("post_listings")
    publishing.publish_policies(listings, topics, campaign.policies)
    return _read_published_messages(
        topics, "id", "title", "timestamp", "month_key", "policy_key"
    )


def publish_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a message to the unfiltered feed for every listing."""
    topics = _create_topic_folder(spark)
    publishing.publish_raw(Forum(spark, data_dir).table("post_listings"), topics)
    return _read_published_messages(
        topics, "id", "title", "timestamp", "author", "month_key"
    ).drop("msg_key")


def publish_unsent_posts(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Publish only the posts that are not already in a candidate's topics."""
    forum = Forum(spark, data_dir)
    topics = _create_topic_folder(spark)
    existing_logs = [forum.log("post_messages")]
    publishing.publish_unsent(
        forum.table("post_listings"), topics, existing_logs, campaign.candidates
    )
    detail_columns = ("title", "timestamp", "num_comments")
    published = _read_published_messages(topics, "id", *detail_columns)
    return published.selectExpr("msg_key AS keyword", "id", "topic", *detail_columns)


def stream_publish_live_listing(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Publish candidate messages as listings arrive, restarting the job from its checkpoint."""
    topics = _create_topic_folder(spark)
    checkpoint = allocate_folder(spark, "publisher")
    keywords = campaign.candidates
    for listings in Forum(spark, data_dir).landing_listings():
        await_queries(
            publishing.start_publishing(
                listings, topics, checkpoint, AVAILABLE_NOW, keywords
            )
        )
    return _read_published_messages(
        topics, "id", "title", "timestamp", "author", "num_comments", "month_key"
    )


def stream_publish_tracked_communities(
    spark: SparkSession, data_dir: str, campaign: Campaign = ELECTION
) -> DataFrame:
    """Return the streaming publisher's scanned post and sent message counts per tracked community."""
    forum = Forum(spark, data_dir)
    topics = _create_topic_folder(spark)
    root = allocate_folder(spark, "publisher")
    metrics_table = publishing.publish_metrics_table(spark, f"{root}/tally")
    communities = forum.communities()
    stream_args = (AVAILABLE_NOW, campaign.candidates, communities)
    for listings in forum.landing_listings():
        await_queries(
            publishing.start_publishing(
                listings, topics, f"{root}/checkpoint", *stream_args
            ),
            publishing.start_publish_metrics(listings, metrics_table, *stream_args),
        )
    return publishing.read_publish_metrics(metrics_table, topics, communities)


def _create_topic_folder(spark: SparkSession) -> TopicFolder:
    return TopicFolder(spark, allocate_folder(spark, "topics"))


def _read_published_messages(topics: TopicFolder, *fields: str) -> DataFrame:
    messages = with_payload(topics.read(), *fields)
    return messages.select("topic", F.col("msg_key").cast("string"), *fields)
