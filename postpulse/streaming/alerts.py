"""Alerts on streaks of negative posts within a topic partition.

Whether a message completes a streak depends only on the last few non-neutral messages before it.
These are kept between micro-batches in a small state table. Each batch is scanned using
`with_previous`, so even a single skewed partition is distributed across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.ordered import get_top_n_per_group, with_previous
from postpulse.operators.scoring import Scorer, score_titles
from postpulse.schemas import ARRIVAL_ORDER, PARTITION_KEY
from postpulse.sources.logs import ALL_POSTS, MessageLog, Subscription
from postpulse.storage.tables import BatchTable, KeyedTable
from postpulse.storage.workspace import cached
from postpulse.streaming.sinks import for_each_batch

_ALERT_MESSAGE_SCHEMA = (
    "message_id bigint, topic string, partition_no int, appended_at timestamp"
)


def find_negative_streaks(non_neutral_df: DataFrame, length: int) -> DataFrame:
    """Return each message that is the `length`-th consecutive negative in its topic partition.

    Expects only non-zero `sentiment`. Adds the streak's `first_message_id` and `mean_sentiment`.
    """
    lagged_df = with_previous(
        non_neutral_df,
        PARTITION_KEY,
        ARRIVAL_ORDER,
        ["message_id", "sentiment"],
        length,
    )
    sentiments = F.concat(
        F.array("sentiment"), F.slice("previous.sentiment", 1, length - 1)
    )
    preceding_sentiment = F.coalesce(
        F.col("previous.sentiment")[length - 1], F.lit(1.0)
    )
    sentiment_sum = F.aggregate(sentiments, F.lit(0.0), lambda acc, x: acc + x)
    first_message_id = F.concat(F.array("message_id"), "previous.message_id")[
        length - 1
    ]
    return lagged_df.filter(
        F.forall(sentiments, lambda x: x < 0) & (preceding_sentiment > 0)
    ).select(
        *non_neutral_df.columns,
        first_message_id.alias("first_message_id"),
        (sentiment_sum / length).alias("mean_sentiment"),
    )


def get_alert_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the alert table, with one row for each message that completed a streak."""
    return BatchTable(
        spark,
        folder,
        f"{_ALERT_MESSAGE_SCHEMA}, first_message_id bigint, mean_sentiment double",
    )


def start_streak_alerts(
    log: MessageLog,
    scorer: Scorer,
    table: BatchTable,
    trigger: str | None = None,
    subscription: Subscription = ALL_POSTS,
    length: int = 5,
) -> StreamingQuery:
    """Append an alert when a topic partition delivers `length` consecutive negative posts.

    Neutral posts are ignored, and each streak raises only one alert, even if it continues.
    """
    state_table = KeyedTable(
        table.spark,
        f"{table.checkpoint}/tails",
        f"{_ALERT_MESSAGE_SCHEMA}, sentiment double",
        keys=[*PARTITION_KEY, *ARRIVAL_ORDER],
    )
    newest_first = [F.desc(column) for column in ARRIVAL_ORDER]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.filter("sentiment != 0")) as new_df:
            state_df = state_table.read(before=batch_id).withColumn(
                "is_new", F.lit(False)
            )
            non_neutral_df = state_df.unionByName(
                new_df.withColumn("is_new", F.lit(True))
            )
            state_table.replace(
                get_top_n_per_group(
                    non_neutral_df, PARTITION_KEY, newest_first, length
                ),
                batch_id,
            )
            table.write(
                find_negative_streaks(non_neutral_df, length).filter("is_new"), batch_id
            )

    scored_df = score_titles(log.stream(subscription, table.checkpoint), scorer)
    return for_each_batch(
        scored_df.select(state_table.columns), table, process_batch, trigger
    )
