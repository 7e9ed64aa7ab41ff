"""Compact the small files written by a streaming query into fewer, larger files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numbers import sum_or_zero
from postpulse.operators.joins import broadcast_if_small, join_null_safe
from postpulse.storage.scored import PARTITION_COLUMNS, ScoredTable
from postpulse.storage.workspace import checkpoint

TARGET_FILE_BYTES = 256 * 1024 * 1024


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted table's rows do not match the source."""


@dataclass(frozen=True)
class CompactionResult:
    """A compacted table, with the `folder_profile` from before and after compaction."""

    table: ScoredTable
    before: DataFrame
    after: DataFrame

    def summary(self) -> DataFrame:
        """Return the new table's totals and before/after file counts per community and keyword."""
        summary = (
            self.table.read()
            .groupBy(*PARTITION_COLUMNS)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("id").alias("distinct_posts"),
                sum_or_zero("num_comments").alias("total_comments"),
                F.sum("sentiment").alias("total_sentiment"),
            )
        )
        for name, profile in {
            "files_before": self.before,
            "files_after": self.after,
        }.items():
            file_counts = profile.select(*PARTITION_COLUMNS, F.col("files").alias(name))
            summary = join_null_safe(summary, file_counts, PARTITION_COLUMNS, "inner")
        return summary

    def verify(self) -> None:
        """Raise `CompactionMismatchError` if any partition's row count or checksum changed."""
        old = self.before.selectExpr(*PARTITION_COLUMNS, "content AS old")
        new = self.after.selectExpr(*PARTITION_COLUMNS, "content AS new")
        if (
            not join_null_safe(old, new, PARTITION_COLUMNS, "full")
            .filter("NOT old <=> new")
            .isEmpty()
        ):
            raise CompactionMismatchError(
                f"{self.table.root} does not hold the rows of its source"
            )


def compact(
    source: ScoredTable, target_root: str, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Copy committed rows to a new table with the same schema and partitioning, and verify it.

    Output files are about `target_bytes` each, and a partition's file count never increases. Each
    file is written by its own task, so large partitions are written in parallel. The source is not
    modified, but its streaming query must be stopped during compaction.
    """
    before = checkpoint(folder_profile(source))
    num_files = F.least("files", F.ceil(F.col("bytes") / target_bytes))
    num_tasks = max(before.select(sum_or_zero(num_files)).first()[0], 1)
    file_counts = broadcast_if_small(
        before.select(*PARTITION_COLUMNS, num_files.alias("_files"))
    )
    file_index = F.pmod(F.xxhash64("message_id", "id"), "_files")
    task_id = F.pmod(F.hash(*PARTITION_COLUMNS) + file_index, F.lit(num_tasks)).cast(
        "int"
    )
    joined = join_null_safe(source.read(), file_counts, PARTITION_COLUMNS, "inner")

    target = ScoredTable(source.spark, target_root, source.positions, source.layout)
    target.create_as_partitioned(joined.repartitionById(num_tasks, task_id))
    result = CompactionResult(target, before, checkpoint(folder_profile(target)))
    result.verify()
    return result


def folder_profile(table: ScoredTable) -> DataFrame:
    """Profile committed data per community and keyword: `files`, `bytes` and `content`.

    `content` holds the row count and an order-independent checksum of all columns.
    """
    row_hash = F.xxhash64(*table.generation(0).columns).cast("decimal(20, 0)")
    return (
        table.read(F.col("_metadata.file_path"), F.col("_metadata.file_size"))
        .groupBy(*PARTITION_COLUMNS, "file_path", "file_size")
        .agg(F.count("*").alias("n_rows"), F.sum(row_hash).alias("checksum"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.struct(F.sum("n_rows"), F.sum("checksum")).alias("content"),
        )
    )
