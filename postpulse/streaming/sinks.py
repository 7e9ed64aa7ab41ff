"""Streaming sinks, checkpoint validation and query lifecycle helpers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postpulse.session import temporary_default_settings
from postpulse.storage import files
from postpulse.storage.tables import (
    AppendTable,
    BatchTable,
    KeyedTable,
    get_last_logged_batch_id,
)

AVAILABLE_NOW = "available-now"
SAMPLE_ROWS = 20

_POLL_SECONDS = 1
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Use RocksDB because jobs that keep state for every post would outgrow the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, the default manager spawns several processes for every rename.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


class CheckpointMismatch(RuntimeError):
    """Raised when the checkpoint does not match the table, so continuing would lose rows."""


def checkpoint_matches(table: AppendTable | BatchTable, checkpoint: str) -> bool:
    """Return whether the table has every committed batch and none beyond the offset log.

    Sinks skip batch IDs they have already written, so with a new or stale checkpoint a
    stream would silently drop its first batches.
    """
    last_committed = get_last_logged_batch_id(table.spark, f"{checkpoint}/commits")
    last_started = get_last_logged_batch_id(table.spark, f"{checkpoint}/offsets")
    written_by_batch_job = files.exists(table.spark, f"{table.folder}/_SUCCESS")
    return (
        last_committed <= table.last_version() <= last_started
        and not written_by_batch_job
    )


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str | None = None,
    closes_windows: bool = False,
) -> StreamingQuery:
    """Start a streaming query with the library defaults. Session settings take precedence.

    Set `closes_windows` to run a no-data micro-batch when only the watermark has advanced.
    """
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    settings = {
        **_ROCKSDB_STATE_SETTINGS,
        "spark.sql.streaming.noDataMicroBatches.enabled": str(closes_windows).lower(),
    }
    if files.get_filesystem_scheme(spark, checkpoint) == "file":
        settings.update(_CHECKPOINT_MANAGER_SETTINGS)
    with temporary_default_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint).start()


def start_append_stream(
    df: DataFrame,
    table: AppendTable,
    trigger: str | None = None,
    checkpoint: str | None = None,
    closes_windows: bool = False,
) -> StreamingQuery:
    """Append each row to the table exactly once."""
    checkpoint = checkpoint or table.checkpoint
    _validate_checkpoint(table, checkpoint)
    writer = (
        df.select(table.columns)
        .writeStream.format("parquet")
        .option("path", table.folder)
    )
    writer = writer.outputMode("append").partitionBy(*table.partition_by)
    return start_query(table.spark, writer, checkpoint, trigger, closes_windows)


def for_each_batch(
    df: DataFrame,
    table: BatchTable,
    write_batch: Callable[[DataFrame, int], None],
    trigger: str | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Call `write_batch(batch_df, version)` for each micro-batch not yet written to the table.

    `write_batch` must finish by writing that version to `table`, which commits the batch. Table
    directories are listed only at startup, so batch latency does not grow with table history.
    """

    def write_idempotently(batch_df: DataFrame, version: int) -> None:
        with table.written_alone(known_versions):
            if table.has_version(version):
                # A replayed batch must still be evaluated, or its state would not be committed.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, version)

    _validate_checkpoint(table, table.checkpoint)
    known_versions = table.versions()
    writer = df.writeStream.outputMode(mode).foreachBatch(write_idempotently)
    return start_query(table.spark, writer, table.checkpoint, trigger)


def write_changes(
    df: DataFrame, table: BatchTable, trigger: str | None = None
) -> StreamingQuery:
    """Write each batch's new and updated rows. On a `KeyedTable` this is an upsert."""
    return for_each_batch(df, table, table.write, trigger)


def write_complete(
    totals_df: DataFrame, table: KeyedTable, trigger: str | None = None
) -> StreamingQuery:
    """Overwrite the table with the complete result of a small aggregation after each batch."""
    return for_each_batch(totals_df, table, table.replace, trigger, mode="complete")


def print_sample(df: DataFrame, version: int, folder: str) -> None:
    """Print a batch's row count, its output location and a sample of its rows."""
    row_count = df.count()
    sample_size = min(row_count, SAMPLE_ROWS)
    print(
        f"Batch {version}: a sample of {sample_size} of {row_count} rows; all go to {folder}"
    )
    df.show(SAMPLE_ROWS, truncate=False)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def _validate_checkpoint(table: AppendTable | BatchTable, checkpoint: str) -> None:
    if not checkpoint_matches(table, checkpoint):
        raise CheckpointMismatch(
            f"{table.folder} was not written under the checkpoint {checkpoint}. "
            "Restore its checkpoint, recover the table, or write to a new folder."
        )
