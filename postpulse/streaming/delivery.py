"""Forward messages unchanged, from a given start position or consumer groups' committed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.joins import broadcast_if_small
from postpulse.operators.latest import get_latest_commits, get_latest_per_key
from postpulse.operators.payloads import with_payload
from postpulse.schemas import ARRIVAL_ORDER, GROUP_PARTITION_KEY, MESSAGE_SCHEMA
from postpulse.sources.logs import ALL_TOPICS, MessageLog, Subscription
from postpulse.storage.tables import AppendTable, BatchTable, KeyedTable
from postpulse.streaming.sinks import start_append_stream, for_each_batch


def get_archive_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of raw archived messages, which `ArchiveLog` can replay."""
    return AppendTable(spark, folder, MESSAGE_SCHEMA)


def start_archiving(
    log: MessageLog,
    table: AppendTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_TOPICS,
) -> StreamingQuery:
    """Archive every message from the subscription's start position onward."""
    return start_append_stream(
        log.stream(subscription, table.checkpoint), table, trigger
    )


class ConsumerGroupDelivery:
    """Delivers each consumer group's unread messages, resuming from its committed offsets."""

    def __init__(self, spark: SparkSession, folder: str):
        offset_schema = (
            "group_name string, topic string, partition_no int, next_offset bigint"
        )
        offset_state_schema = (
            f"{offset_schema}, appended_at timestamp, message_id bigint"
        )
        delivered_schema = f"group_name string, {MESSAGE_SCHEMA}, id string"
        self._taken_over = BatchTable(spark, f"{folder}/taken_over", offset_schema)
        self._delivered = BatchTable(
            spark, f"{folder}/delivered", delivered_schema, ["group_name"]
        )
        self._moved = KeyedTable(
            spark, f"{folder}/positions", offset_state_schema, GROUP_PARTITION_KEY
        )

    def start(
        self, log: MessageLog, commits: DataFrame, trigger: str | None = None
    ) -> StreamingQuery:
        """Start delivery from each group's latest commit. `commits` is only read on the first run.

        A commit subscribes its group to the whole topic; partitions without a commit are delivered
        from the earliest offset. Batches may arrive out of order.
        """
        if not log.has_offsets:
            raise ValueError(
                "This log has no offsets, so saved positions mean nothing in it."
            )
        self._taken_over.write(get_latest_commits(commits), version=0)
        initial_offsets = self._taken_over.read()
        subscriptions = initial_offsets.select("group_name", "topic").distinct()
        unread_messages = (
            with_payload(log.stream(ALL_TOPICS, self._moved.checkpoint), "id")
            .join(broadcast_if_small(subscriptions), "topic")
            .join(
                broadcast_if_small(initial_offsets), list(GROUP_PARTITION_KEY), "left"
            )
            .filter("next_offset IS NULL OR offset_no >= next_offset")
        )
        return for_each_batch(unread_messages, self._moved, self._store, trigger)

    def delivered(self, since: int = 0) -> DataFrame:
        """Return messages delivered from batch `since` onward, with `group_name` and payload `id`."""
        # Empty partition values are read back as null. Group names are never null, so restore "".
        return self._delivered.written(since).fillna({"group_name": ""})

    def positions(self) -> DataFrame:
        """Return each group's current `next_offset` per partition."""
        updated_offsets = self._moved.read().drop(*ARRIVAL_ORDER)
        unchanged_offsets = self._taken_over.read().join(
            updated_offsets, list(GROUP_PARTITION_KEY), "left_anti"
        )
        return updated_offsets.unionByName(unchanged_offsets)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._delivered.write(batch_df, batch_id)
        batch_offsets = self.delivered(since=batch_id).withColumn(
            "next_offset", F.col("offset_no") + 1
        )
        all_offsets = batch_offsets.select(self._moved.columns).union(
            self._moved.read(before=batch_id)
        )
        value_columns = ["next_offset", *ARRIVAL_ORDER]
        latest_offsets = get_latest_per_key(
            all_offsets, GROUP_PARTITION_KEY, ARRIVAL_ORDER, value_columns
        )
        self._moved.replace(latest_offsets, batch_id)
