"""Maintain a mentions table by upserting counts from newer listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.campaign import CANDIDATES
from postpulse.operators.latest import latest_mentions, get_latest_posts
from postpulse.operators.matching import explode_by_keyword
from postpulse.operators.payloads import decode_posts
from postpulse.schemas import MENTION_KEY
from postpulse.storage.tables import KeyedTable

_COUNT_COLUMNS = ("score", "num_comments")
_SCHEMA = "keyword string, id string, action string, score int, num_comments int, as_of timestamp"


def mention_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each mention's counts at `as_of`. `action` is its last merge action."""
    return KeyedTable(spark, path, _SCHEMA, keys=MENTION_KEY)


def create_from_messages(messages: DataFrame, table: KeyedTable) -> None:
    """Initialize the table from each mention's latest message. An existing table is left unchanged."""
    if table.last_version() < 0:
        mentions = latest_mentions(
            decode_posts(messages, "id", *_COUNT_COLUMNS),
            *_COUNT_COLUMNS,
            "appended_at"
        )
        table.write(
            mentions.withColumns(
                {"action": F.lit("kept"), "as_of": F.col("appended_at")}
            )
        )


def merge_listings(
    listings: DataFrame, table: KeyedTable, keywords: Sequence[str] = CANDIDATES
) -> None:
    """Upsert mentions: insert new ones and update those fetched after their stored `as_of`.

    Only inserted and updated rows are written, so the merge is idempotent.
    """
    source = explode_by_keyword(
        get_latest_posts(listings, "title", *_COUNT_COLUMNS, "fetched_at"), keywords
    )
    changes = (
        source.join(
            table.read().select(*MENTION_KEY, "as_of"), list(MENTION_KEY), "left"
        )
        .filter("as_of IS NULL OR fetched_at > as_of")
        .withColumn(
            "action", F.when(F.isnull("as_of"), "inserted").otherwise("updated")
        )
        .withColumn("as_of", F.col("fetched_at"))
    )
    table.write(changes)
