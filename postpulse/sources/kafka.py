"""Kafka-backed message log. Requires the `spark-sql-kafka-0-10` package on the classpath."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.session import configure, temporary_settings
from postpulse.sources.logs import ALL_TOPICS, Subscription
from postpulse.streaming.sinks import start_query

CONNECTOR = "kafka"
_V1_SOURCE_LIST_SETTING = "spark.sql.sources.useV1SourceList"


def from_records(records: DataFrame, topic_prefix: str = "") -> DataFrame:
    """Convert Kafka records to messages. The offset serves as `message_id`; see `MESSAGE_KEY`."""
    return records.select(
        F.col("offset").alias("message_id"),
        F.substr("topic", F.lit(len(topic_prefix) + 1)).alias("topic"),
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_records(messages: DataFrame, topic_prefix: str = "") -> DataFrame:
    """Convert messages to the schema that the Kafka sink expects."""
    return messages.select(
        F.concat(F.lit(topic_prefix), "topic").alias("topic"),
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
    )


class KafkaLog:
    """A message log backed by the topics of a Kafka cluster.

    `options` are passed through to the connector, for example security settings,
    `maxOffsetsPerTrigger`, or `minPartitions` to read a hot partition with several tasks.
    `topic_prefix` is prepended to every topic name on the cluster; jobs see unprefixed names.
    """

    has_offsets = True

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
        topic_prefix: str = "",
    ):
        self.spark = configure(spark)
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self._prefix = topic_prefix

    def reader_options(self, subscription: Subscription) -> dict[str, str]:
        """Build the connector options for a subscription."""
        options = {
            "startingOffsets": subscription.start,
            "failOnDataLoss": "false" if subscription.tolerate_loss else "true",
        }
        if subscription.topics:
            options["subscribe"] = ",".join(
                self._prefix + topic for topic in subscription.topics
            )
        elif self._prefix:
            options["subscribePattern"] = (
                f"{re.escape(self._prefix)}(?:{subscription.pattern})"
            )
        else:
            options["subscribePattern"] = subscription.pattern
        if subscription.group:
            options["groupIdPrefix"] = subscription.group
        return {**options, **self._options}

    def read(self, subscription: Subscription = ALL_TOPICS) -> DataFrame:
        """Read all messages currently in the subscribed topics."""
        options = {**self.reader_options(subscription), "startingOffsets": "earliest"}
        return from_records(
            self.spark.read.load(format=CONNECTOR, **options), self._prefix
        )

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        """Stream the subscribed topics. The connector checkpoints its own starting offsets."""
        records = self.spark.readStream.load(
            format=CONNECTOR, **self.reader_options(subscription)
        )
        return from_records(records, self._prefix)

    def send(self, messages: DataFrame) -> None:
        """Send a batch of messages with at-least-once delivery."""
        # The connector's V1 write path runs outside the query, so `observe` would get no metrics.
        v1_sources = set(self.spark.conf.get(_V1_SOURCE_LIST_SETTING).split(",")) - {
            CONNECTOR
        }
        with temporary_settings(
            self.spark, {_V1_SOURCE_LIST_SETTING: ",".join(v1_sources)}
        ):
            records = to_records(messages, self._prefix)
            records.write.save(format=CONNECTOR, mode="append", **self._options)

    def send_stream(
        self, messages: DataFrame, checkpoint: str, trigger: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that sends messages with at-least-once delivery."""
        writer = to_records(messages, self._prefix).writeStream.format(CONNECTOR)
        return start_query(
            self.spark, writer.options(**self._options), checkpoint, trigger
        )
