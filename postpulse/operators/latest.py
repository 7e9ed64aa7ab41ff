"""Deduplicate repeated fetches and resent messages, keeping the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.schemas import (
    ARRIVAL_ORDER,
    FETCH_ORDER,
    GROUP_PARTITION_KEY,
    MENTION_KEY,
)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with the `columns` of its last row when sorted by `order_by`.

    Map-side partial aggregation keeps this cheap however many versions a key has.
    """
    latest = F.max_by(F.struct(*dict.fromkeys(columns)), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def get_latest_posts(listings: DataFrame, *columns: str) -> DataFrame:
    """Return each post `id` with the given columns from its most recent fetch."""
    return get_latest_per_key(listings, ["id"], FETCH_ORDER, columns)


def latest_mentions(messages: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the latest decoded message for each `keyword` and non-null `id`."""
    messages_with_id = messages.filter(F.isnotnull("id"))
    return get_latest_per_key(messages_with_id, MENTION_KEY, ARRIVAL_ORDER, columns)


def get_latest_comments(messages: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the latest decoded message per non-null `id`, reflecting any edits."""
    return get_latest_per_key(
        messages.filter(F.isnotnull("id")), ["id"], ARRIVAL_ORDER, columns
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest `next_offset` per consumer group and partition, even after a rewind."""
    order_by = ["committed_at", "commit_id"]
    return get_latest_per_key(commits, GROUP_PARTITION_KEY, order_by, ["next_offset"])
