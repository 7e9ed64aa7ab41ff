"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import rebind_to_session, clone_session
from postpulse.storage.workspace import checkpoint

# A million rows with a few key and numeric columns take tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_ROW = 24


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check a table or checkpoint against the row and byte limits (keys can be free text)."""
    row_size = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_ROW
    row_count, total_bytes = (
        df.select(row_size.alias("size")).select(F.count("*"), F.sum("size")).first()
    )
    return row_count <= max_rows and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Measure a table or checkpoint, and add a broadcast hint if it is small enough.

    Spark cannot predict that an aggregate is small, and would shuffle the large side before
    finding out. Above the limit both sides are shuffled, and adaptive execution splits hot keys.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def narrow_to(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` to a materialized `wanted` if its keys fit a broadcast; else keep all rows.

    This avoids shuffling the full history when a job processes a small batch.
    """
    if not fits_broadcast(wanted.select(key)):
        return rows
    return rows.join(F.broadcast(wanted.select(key)), key, "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like `left.join(right, keys, how)`, except that a null key matches a null key."""
    left, right = (
        df.withColumn("_key", F.struct(*keys)).drop(*keys) for df in (left, right)
    )
    return left.join(right, "_key", how).select("_key.*", "*").drop("_key")


class RepeatedJoin:
    """Joins large, materialized `rows` to a new lookup each iteration, without reshuffling them.

    `weights` is materialized and has two columns: every possible lookup key, and its row count or
    a bound on it. At most `max_keys` keys are broadcast. If there are more, only the hot keys with
    over 1 / `max_keys` of the total weight are broadcast. The remaining rows have no hot keys, and
    are partitioned and sorted once.
    """

    def __init__(
        self, rows: DataFrame, weights: DataFrame, max_keys: int = MAX_BROADCAST_ROWS
    ):
        self._rows, (self._key, weight_col) = rows, weights.columns
        self.broadcasts_all = fits_broadcast(weights, max_keys)
        if self.broadcasts_all:
            return
        total_weight = weights.select(F.sum(weight_col)).first()[0]
        hot_keys = weights.filter(
            F.col(weight_col) / total_weight * max_keys > 1
        ).select(self._key)
        self._hot_keys = F.broadcast(checkpoint(hot_keys))
        cold_rows = rows.join(self._hot_keys, self._key, "left_anti")
        # Disable AQE, because checkpointing an adaptive plan loses its output partitioning.
        no_aqe_session = clone_session(
            rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        )
        partitioned = (
            rebind_to_session(no_aqe_session, cold_rows)
            .repartition(self._key)
            .sortWithinPartitions(self._key)
        )
        self._other_rows = rebind_to_session(rows.sparkSession, checkpoint(partitioned))

    def to(self, lookup: DataFrame) -> DataFrame:
        """Inner-join the rows to a lookup that has at most one row per key."""
        if self.broadcasts_all:
            return self._rows.join(F.broadcast(lookup), self._key)
        lookup = checkpoint(lookup)
        hot_lookup = F.broadcast(lookup.join(self._hot_keys, self._key, "left_semi"))
        cold_joined = self._other_rows.join(lookup.hint("merge"), self._key)
        return self._rows.join(hot_lookup, self._key).unionByName(cold_joined)
