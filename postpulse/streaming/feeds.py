"""Feed consumers that parse each message into a summary row and quarantine invalid messages."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions import topics
from postpulse.functions.text import one_line, preview
from postpulse.operators.payloads import with_payload
from postpulse.sources.logs import ALL_POSTS, MessageLog, Subscription
from postpulse.storage.screened import ValidatedTable
from postpulse.streaming.sinks import start_append_stream, print_sample, start_query

# Truncation lengths for displayed text, in characters.
TITLE_PREFIX_LENGTH = 10
PREVIEW_LENGTH = 30

# Output line format for each message type.
CANDIDATE_LINE_FORMAT = "Candidate Post: %s mentions %s"
POLICY_LINE_FORMAT = "Policy Post: %s discusses %s"
RAW_LINE_FORMAT = "Raw Post: %s on %s"
COMMENT_LINE_FORMAT = "Processed Message: %s"


@dataclass(frozen=True)
class Feed:
    """A feed consumer's subscription, payload fields and output columns.

    Attributes:
        subscription: The topics to read and the consumer group name.
        required: Required payload fields. A message missing any of them is rejected.
        optional: Additional payload fields used in the output.
        schema: The output schema as a DDL string.
        view: Builds the derived output columns from the payload fields.
    """

    subscription: Subscription
    required: Sequence[str]
    optional: Sequence[str]
    schema: str
    view: Callable[[], dict[str, Column]]

    def following(self, topics: Sequence[str] = (), start: str | None = None) -> "Feed":
        """Return a copy with different topics or a different start position for its first run."""
        current = self.subscription
        updated = replace(
            current, topics=topics or current.topics, start=start or current.start
        )
        return replace(self, subscription=updated)


def _extract_title_prefix() -> Column:
    return F.substring("title", 1, TITLE_PREFIX_LENGTH)


CANDIDATE_FEED = Feed(
    Subscription(topics=[topics.CANDIDATE_TOPIC], group="candidate_group"),
    required=["candidate_key", "title"],
    optional=["selftext", "sentiment"],
    schema=(
        "candidate string, title_start string, title_preview string, selftext_preview string, "
        "sentiment double, line string"
    ),
    view=lambda: {
        "candidate": F.col("candidate_key"),
        "title_start": _extract_title_prefix(),
        "title_preview": preview("title", PREVIEW_LENGTH),
        "selftext_preview": preview("selftext", PREVIEW_LENGTH),
        "line": F.format_string(
            CANDIDATE_LINE_FORMAT, _extract_title_prefix(), "candidate_key"
        ),
    },
)

POLICY_FEED = Feed(
    Subscription(topics=[topics.POLICY_TOPIC], group="policy_group"),
    required=["policy_key", "title"],
    optional=[],
    schema="policy_key string, title string, line string",
    view=lambda: {"line": F.format_string(POLICY_LINE_FORMAT, "title", "policy_key")},
)

RAW_FEED = Feed(
    Subscription(topics=[topics.RAW_TOPIC], group="raw_posts_group"),
    required=["title", "month_key"],
    optional=[],
    schema="title_start string, month_key string, line string",
    view=lambda: {
        "title_start": _extract_title_prefix(),
        "line": F.format_string(RAW_LINE_FORMAT, _extract_title_prefix(), "month_key"),
    },
)

COMMENT_FEED = Feed(
    Subscription(topics=[topics.COMMENT_TOPIC], start="earliest"),
    required=["text", "title"],
    optional=["id"],
    schema="id string, title string, clean_text string, line string",
    view=lambda: {
        "clean_text": one_line("text"),
        "line": F.format_string(COMMENT_LINE_FORMAT, "title"),
    },
)

TITLE_FEED = Feed(
    ALL_POSTS,
    required=[],
    optional=["title", "num_comments"],
    schema="title string, num_comments int",
    view=dict,
)

FEEDS = {
    "candidate": CANDIDATE_FEED,
    "policy": POLICY_FEED,
    "raw": RAW_FEED,
    "comments": COMMENT_FEED,
    "titles": TITLE_FEED,
}


def parse_feed(messages: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's output columns, and a rejection `reason` where a required field is missing."""
    missing_field_reasons = (
        F.when(F.isnull(field), f"no_{field}") for field in feed.required
    )
    reason = F.coalesce(*missing_field_reasons, F.lit(None).cast("string"))
    decoded = with_payload(messages, *feed.required, *feed.optional)
    return decoded.withColumns({**feed.view(), "reason": reason})


def get_feed_table(spark: SparkSession, root: str, feed: Feed) -> ValidatedTable:
    """Return the feed's table under `root`. Each consumer group has its own folder and checkpoint."""
    group = feed.subscription.group
    return ValidatedTable(spark, f"{root}/{group}" if group else root, feed.schema)


def start_feed(
    log: MessageLog, feed: Feed, table: ValidatedTable, trigger: str | None = None
) -> StreamingQuery:
    """Write every message in the feed to the table as either accepted or rejected."""
    messages = log.stream(feed.subscription, table.checkpoint)
    return start_append_stream(
        table.arrange(parse_feed(messages, feed)), table, trigger
    )


def print_feed(
    log: MessageLog, feed: Feed, table: ValidatedTable, trigger: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run `start_feed` and a second query that prints a sample of each batch's accepted rows."""
    write_query = start_feed(log, feed, table, trigger)
    checkpoint = f"{table.checkpoint}_console"
    accepted_df = parse_feed(log.stream(feed.subscription, checkpoint), feed).filter(
        F.isnull("reason")
    )
    writer = accepted_df.select(table.accepted_columns).writeStream.foreachBatch(
        lambda batch_df, batch_id: print_sample(batch_df, batch_id, table.folder)
    )
    return write_query, start_query(log.spark, writer, checkpoint, trigger)
