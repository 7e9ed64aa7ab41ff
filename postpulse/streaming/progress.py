"""Record a streaming query's per-batch metrics in a table."""

import logging
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from postpulse.storage.scored import ScoredTable
from postpulse.storage.tables import CompactingTable
from postpulse.streaming.scoring import QUALITY_METRICS

logger = logging.getLogger(__name__)

PROGRESS_SCHEMA = (
    "batch_id bigint, started_at timestamp, input_rows bigint, duration_ms bigint, "
    "rows_per_second double, broken_payloads bigint, late_messages bigint"
)
_BATCH_LOG_FORMAT = (
    "Batch %(batch_id)s: %(input_rows)s messages, %(broken_payloads)s broken payloads"
)

# Spark retains progress for only the last 100 batches, so fewer must complete between polls.
_POLL_SECONDS = 2


def get_scoring_progress_table(scored_table: ScoredTable) -> CompactingTable:
    """Return the batch metrics table for the latest generation's scoring job, across restarts."""
    folder = scored_table.generation(scored_table.last_generation()).folder
    return CompactingTable(scored_table.spark, f"{folder}/_progress", PROGRESS_SCHEMA)


def record_progress(query: StreamingQuery, table: CompactingTable) -> None:
    """Block until the query terminates, logging and storing metrics as each batch completes.

    If the process is killed after a batch completes but before its metrics are stored, the next
    run backfills that batch with null metrics, so every batch has a row.
    """
    last_batch_id = (
        table.read().select(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    )
    for new_metrics in filter(None, _poll_finished_batches(query, after=last_batch_id)):
        batch_ids = {metrics["batch_id"] for metrics in new_metrics}
        backfill_rows = [
            {"batch_id": batch_id}
            for batch_id in set(range(last_batch_id + 1, max(batch_ids))) - batch_ids
        ]
        arrow_table = pa.Table.from_pylist(new_metrics + backfill_rows)
        table.write(table.spark.createDataFrame(arrow_table, table.schema))
        last_batch_id = max(batch_ids)


def _poll_finished_batches(query: StreamingQuery, after: int) -> Iterator[list[dict]]:
    """Yield new batch metrics on each poll until the query stops, then raise its error, if any."""
    is_active = True
    while is_active:
        with suppress(StreamingQueryException):
            query.awaitTermination(_POLL_SECONDS)
        is_active = query.isActive
        new_metrics = [
            _extract_batch_metrics(progress)
            for progress in query.recentProgress
            if progress.batchId > after and "addBatch" in progress.durationMs
        ]
        for metrics in new_metrics:
            level = logging.WARNING if metrics["broken_payloads"] else logging.INFO
            logger.log(level, _BATCH_LOG_FORMAT, metrics)
            after = metrics["batch_id"]
        yield new_metrics
    query.awaitTermination()


def _extract_batch_metrics(progress: StreamingQueryProgress) -> dict[str, object]:
    quality_metrics = progress.observedMetrics.get(QUALITY_METRICS)
    return {
        "batch_id": progress.batchId,
        "started_at": datetime.fromisoformat(progress.timestamp),
        "input_rows": progress.numInputRows,
        "duration_ms": progress.batchDuration,
        "rows_per_second": progress.processedRowsPerSecond,
        "broken_payloads": quality_metrics.broken if quality_metrics else None,
        "late_messages": quality_metrics.late if quality_metrics else None,
    }
