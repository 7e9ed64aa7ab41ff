"""Create a scored table partitioned by month and backfill individual partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import concat_text
from postpulse.functions.times import month_key
from postpulse.operators.payloads import decode_posts
from postpulse.operators.scoring import Scorer
from postpulse.schemas import POST_FIELDS
from postpulse.storage.scored import SCORED_SCHEMA
from postpulse.storage.tables import PartitionOverwriteTable

# Maps payload field names to their labels in `scored_on`.
_TEXT_LABELS = {"selftext": "body"}


def monthly_scored_table(spark: SparkSession, path: str) -> PartitionOverwriteTable:
    """Return the scored table partitioned by `event_month`; `scored_on` names the scored fields."""
    schema = f"{SCORED_SCHEMA}, scored_on string, event_month string"
    return PartitionOverwriteTable(spark, path, schema, "event_month")


def create_table(
    messages: DataFrame,
    scorer: Scorer,
    table: PartitionOverwriteTable,
    text_fields: Sequence[str] = ("title",),
) -> None:
    """Score all messages into a new table. An existing table is left unchanged."""
    posts = decode_posts(messages, *POST_FIELDS).withColumn(
        "event_month", month_key("timestamp")
    )
    table.write(_scored(posts, scorer, text_fields), version=0)


def backfill(
    scorer: Scorer,
    table: PartitionOverwriteTable,
    months: Sequence[str],
    text_fields: Sequence[str],
) -> None:
    """Rescore stored posts on `text_fields` and overwrite the given month partitions (yyyy-MM).

    Reads and writes only those partitions, without a shuffle, and works even if the source
    messages have expired. The job is idempotent and safe to retry after a failure.
    """
    posts = table.read().filter(F.col("event_month").isin(*months))
    table.write(_scored(posts, scorer, text_fields))


def _scored(posts: DataFrame, scorer: Scorer, text_fields: Sequence[str]) -> DataFrame:
    label = "_and_".join(_TEXT_LABELS.get(field, field) for field in text_fields)
    derived_columns = {
        "combined_text": concat_text(text_fields),
        "scored_on": F.lit(label),
    }
    return scorer.score(posts.withColumns(derived_columns), "combined_text")
