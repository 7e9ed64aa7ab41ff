"""Redact the author and body from every stored copy of a deleted post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.joins import broadcast_if_small
from postpulse.schemas import DELETED_AUTHOR, MESSAGE_KEY
from postpulse.storage.scored import ScoredTable
from postpulse.storage.workspace import materialize

# The forum's placeholder for a deleted body.
DELETED_BODY = "[deleted]"


def erase_deleted(
    source: ScoredTable, listings: DataFrame, target: ScoredTable
) -> DataFrame:
    """Copy `source` to `target` with deleted posts redacted, and return the changed rows' keys.

    A post is deleted if any message has the deleted-author placeholder or any listing has a null
    author. Null and empty bodies are preserved, and redaction is idempotent. Parquet files are
    immutable, so the source retains the original values until its owner removes the directory.
    """
    stored = source.read()
    stored_deleted_ids = stored.filter(F.col("author") == DELETED_AUTHOR).select("id")
    deleted_ids = stored_deleted_ids.union(
        listings.filter(F.isnull("author")).select("id")
    ).distinct()
    deleted_posts = materialize(
        deleted_ids.withColumn("deleted", F.lit(True)), "deleted_posts"
    )
    flagged = stored.join(broadcast_if_small(deleted_posts), "id", "left")

    is_deleted = F.col("deleted")
    body = F.col("selftext")
    redacted_columns = {
        "author": F.when(is_deleted, DELETED_AUTHOR).otherwise(F.col("author")),
        "selftext": F.when(is_deleted & (body != ""), DELETED_BODY).otherwise(body),
    }
    target.create(flagged.withColumns(redacted_columns))
    is_unchanged = F.least(
        *(value.eqNullSafe(F.col(name)) for name, value in redacted_columns.items())
    )
    return materialize(
        flagged.filter(~is_unchanged).select(*MESSAGE_KEY), "erased_rows"
    )
