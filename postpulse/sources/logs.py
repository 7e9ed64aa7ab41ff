"""Message logs. All implementations return `MESSAGE_SCHEMA`, so any job can run on any log."""

import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.topics import (
    COMMENT_TOPIC,
    POST_TOPIC_FORMAT,
    POST_TOPIC_PATTERN,
    as_topic_keyword,
)
from postpulse.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA
from postpulse.sources.files import read_files, stream_files
from postpulse.storage import files
from postpulse.storage.tables import AppendTable
from postpulse.streaming.sinks import start_append_stream

START_POSITIONS = ("earliest", "latest")
_ENVELOPE_SCHEMA = "msg_key binary, msg_value binary, topic string"
_FOLDER_PARTITIONS = 12
# A `TopicFolder` message ID has the row index in this many low bits and a file hash in the rest.
_ROW_INDEX_BITS = 28


@dataclass(frozen=True)
class Subscription:
    """The topic selection and read options for a consumer.

    Attributes:
        topics: Exact topic names. If empty, `pattern` is used instead.
        pattern: A regular expression that the whole topic name must match.
        start: The starting position for the first run; later runs resume from the checkpoint.
        group: The consumer's name, which a broker shows as its consumer group.
        tolerate_loss: Continue when messages have expired or a topic was recreated. Only a broker
            reliably detects this; for a folder, `analytics.log_health.build_data_loss_report`
            detects it afterwards.
    """

    topics: Sequence[str] = ()
    pattern: str = ".*"
    start: str = "earliest"
    group: str | None = None
    tolerate_loss: bool = True

    def __post_init__(self) -> None:
        if self.start not in START_POSITIONS:
            raise ValueError(
                f"start must be one of {START_POSITIONS}, not {self.start!r}"
            )

    @classmethod
    def to_posts(cls, keyword: str, community: str) -> "Subscription":
        """Subscribe to the post topic for one keyword and community."""
        return cls(topics=[POST_TOPIC_FORMAT % (as_topic_keyword(keyword), community)])

    @classmethod
    def to_communities(cls, communities: Sequence[str]) -> "Subscription":
        """Subscribe to the post topics for all keywords in these communities (case-sensitive)."""
        community_pattern = "|".join(map(re.escape, sorted(set(communities)))) or "(?!)"
        return cls(pattern=POST_TOPIC_FORMAT % ("[^_]+", f"(?:{community_pattern})"))

    def covers(self) -> Column:
        """Return a predicate that is true when a message's `topic` matches the subscription."""
        if self.topics:
            return F.col("topic").isin(*self.topics)
        return F.col("topic").rlike(rf"(?s)\A(?:{self.pattern})\z")


ALL_TOPICS = Subscription()
ALL_POSTS = Subscription(pattern=POST_TOPIC_PATTERN)
ALL_COMMENTS = Subscription(topics=[COMMENT_TOPIC])


class MessageLog(Protocol):
    """A readable message source. If `has_offsets` is false, `offset_no` is always null."""

    spark: SparkSession
    has_offsets: bool

    def read(self, subscription: Subscription = ALL_TOPICS) -> DataFrame:
        """Read all messages currently in the subscribed topics."""

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        """Stream the subscribed topics for the query that uses `checkpoint`."""


class WritableMessageLog(MessageLog, Protocol):
    """A message log that also accepts writes, as rows of `topic`, `msg_key` and `msg_value`."""

    def send(self, messages: DataFrame) -> None:
        """Append a batch of messages."""

    def send_stream(
        self, messages: DataFrame, checkpoint: str, trigger: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that appends messages."""


class ArchiveLog:
    """Broker records archived as Parquet with their log positions, in a file or a growing folder.

    Streams read only the files that match the glob pattern `file_names`.
    """

    has_offsets = True
    _stored_schema = MESSAGE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        file_names: str = "*",
    ):
        self.spark = spark
        self.path = path
        self._files_per_batch = files_per_batch
        self._file_names = file_names

    def read(self, subscription: Subscription = ALL_TOPICS) -> DataFrame:
        """Read all messages currently in the subscribed topics."""
        records = read_files(self.spark, self.path, self._stored_schema)
        return self._as_messages(records).filter(subscription.covers())

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        """Stream the subscribed topics for the query that uses `checkpoint`."""
        records = stream_files(
            self.spark,
            self.path,
            self._stored_schema,
            files_per_batch=self._files_per_batch,
            tolerate_loss=subscription.tolerate_loss,
            file_names=self._file_names,
        )
        predicate = subscription.covers() & self._after_start(subscription, checkpoint)
        return self._as_messages(records).filter(predicate)

    def _as_messages(self, records: DataFrame) -> DataFrame:
        return records

    def _after_start(self, subscription: Subscription, checkpoint: str) -> Column:
        """Return a predicate that selects messages after the starting position.

        The first run from `latest` saves the log's end position in the checkpoint for later runs.
        """
        marker_folder = f"{checkpoint}/start_after"
        if subscription.start == "latest" and not files.glob(
            self.spark, f"{checkpoint}/*"
        ):
            position = F.struct(F.unix_micros("appended_at"), "message_id")
            end_position = self.read(subscription).select(F.max(position)).first()[0]
            if end_position:
                files.touch(
                    self.spark, f"{marker_folder}/{end_position[0]}_{end_position[1]}"
                )
        markers = files.glob(self.spark, f"{marker_folder}/*")
        if not markers:
            return F.lit(True)
        micros, message_id = map(int, posixpath.basename(markers[0]).split("_"))
        start_time = F.timestamp_micros(F.lit(micros))
        appended_at, tiebreaker = map(F.col, ARRIVAL_ORDER)
        return (appended_at > start_time) | (
            (appended_at == start_time) & (tiebreaker > message_id)
        )


class TopicFolder(ArchiveLog):
    """A folder that emulates a broker, with one Parquet subfolder per topic.

    As on a broker, the message key determines the partition. A file's modification time is the
    arrival time, and its row order is the arrival order. There are no offsets.
    """

    has_offsets = False
    _stored_schema = _ENVELOPE_SCHEMA

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        super().__init__(spark, path, files_per_batch)
        files.make_folder(spark, path)

    def send(self, messages: DataFrame) -> None:
        """Append a batch of messages."""
        table = self._table()
        if table.last_version() >= 0:
            raise ValueError(
                f"A stream writes to {self.path}; readers would not see a batch."
            )
        table.gather(messages).write.mode("append").partitionBy("topic").parquet(
            self.path
        )

    def send_stream(
        self, messages: DataFrame, checkpoint: str, trigger: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that appends messages with exactly-once delivery."""
        table = self._table()
        return start_append_stream(
            table.gather(messages), table, trigger, checkpoint=checkpoint
        )

    def _table(self) -> AppendTable:
        return AppendTable(self.spark, self.path, _ENVELOPE_SCHEMA, ["topic"])

    def _as_messages(self, records: DataFrame) -> DataFrame:
        base_id = F.shiftleft(
            F.xxhash64("topic", "_metadata.file_name"), _ROW_INDEX_BITS
        )
        return records.select(
            base_id.bitwiseXOR(F.col("_metadata.row_index")).alias("message_id"),
            "topic",
            F.pmod(F.hash("msg_key"), F.lit(_FOLDER_PARTITIONS)).alias("partition_no"),
            F.lit(None).cast("bigint").alias("offset_no"),
            F.col("_metadata.file_modification_time").alias("appended_at"),
            "msg_key",
            "msg_value",
        )
