"""Parquet tables with idempotent, atomic batch writes.

`AppendTable` is the output of Spark's built-in streaming file sink. That sink is append-only, so
jobs that update rows or write from `foreachBatch` use `BatchTable` or a subclass: each numbered
batch is written to a new subfolder, which is committed once Spark adds the `_SUCCESS` marker.
"""

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postpulse.operators.joins import join_null_safe
from postpulse.operators.latest import get_latest_per_key
from postpulse.session import configure
from postpulse.storage import files


def get_last_logged_batch_id(spark: SparkSession, folder: str) -> int:
    """Return the highest batch ID in a streaming query's log folder, or -1 if there is none."""
    file_names = map(posixpath.basename, files.glob(spark, f"{folder}/[0-9]*"))
    return max((int(name.partition(".")[0]) for name in file_names), default=-1)


class Table:
    """A folder-backed table with a declared schema. Also holds its streaming writer's checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = configure(spark)
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = list(partition_by)
        self.checkpoint = f"{folder}/_checkpoint"

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns to avoid writing many small files.

        Adaptive query execution still splits skewed partitions into tasks of the advisory size.
        """
        rows = rows.select(self.columns)
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)


class AppendTable(Table):
    """A table written by Spark's streaming file sink, or by a single batch write."""

    def last_version(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return get_last_logged_batch_id(self.spark, f"{self.folder}/_spark_metadata")

    def read(self) -> DataFrame:
        """Read the committed rows."""
        if not files.exists(self.spark, self.folder):
            return self._empty()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder)
            .select(self.columns)
        )


class BatchTable(Table):
    """An append-only table that stores each numbered batch (version) at most once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema, partition_by)
        self._own = files.FolderAllocator(spark)
        self._known: dict[int, str] | None = None

    def versions(self) -> dict[int, str]:
        """Return a mapping of committed versions to their folders, oldest first."""
        if self._known is not None:
            return dict(self._known)
        folders = map(
            posixpath.dirname, files.glob(self.spark, f"{self.folder}/batch=*/_SUCCESS")
        )
        return {
            int(folder.rpartition("=")[2].partition("-")[0]): folder
            for folder in folders
        }

    @contextmanager
    def written_alone(self, known_versions: dict[int, str]) -> Iterator[None]:
        """Track versions in `known_versions` instead of listing files. Requires a single writer."""
        self._known = known_versions
        try:
            yield
        finally:
            self._known = None

    def has_version(self, version: int) -> bool:
        """Return whether the given version is committed."""
        return version in self.versions()

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self.versions(), default=-1)

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Write the rows as `version` (by default the next one), unless it already exists."""
        version = self.last_version() + 1 if version is None else version
        if not self.has_version(version):
            self._add(rows, version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`."""
        return self.written(before=before)

    def written(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the rows written in the version range [`since`, `before`)."""
        return self._load(self._folders(since, before)).select(self.columns)

    def _add(self, rows: DataFrame, version: int) -> None:
        self._save(rows, version, "changes")

    def _prefix(self, version: int) -> str:
        return f"{self.folder}/batch={version:010d}"

    def _save(self, rows: DataFrame, version: int, batch_type: str) -> str:
        path = self._own.new(f"{self._prefix(version)}-{batch_type}")
        writer = rows.select(self.columns).write.partitionBy(self.partition_by)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        if self._known is not None:
            self._known[version] = path
        return path

    def _folders(self, since: int, before: int | None) -> list[str]:
        return [
            folder
            for version, folder in self.versions().items()
            if since <= version and (before is None or version < before)
        ]

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._empty()
        reader = self.spark.read.schema(f"{self.schema}, batch string")
        return reader.option("basePath", self.folder).parquet(*folders)


class CompactingTable(BatchTable):
    """An append-only table with consecutive versions from 0 that compacts older batches on write.

    Compaction follows a binary counter: the n-th batch is merged with earlier ones until its batch
    count equals the value of n's lowest set bit. So n batches occupy O(log n) folders, and each row
    is rewritten at most log2(n) times. Only the current and previous versions can be read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema, partition_by)
        self._order = [*partition_by, *sort_by]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`."""
        before = self.last_version() + 1 if before is None else before
        return self._load(self._covering(0, before)).select(self.columns)

    def _add(self, rows: DataFrame, version: int) -> None:
        rows_to_compact = self._load(self._covering(version & version + 1, version))
        merged = rows.select(self.columns).union(rows_to_compact.select(self.columns))
        merged = merged.hint("rebalance", *self.partition_by)
        active_folders = {
            posixpath.basename(folder) for folder in self._covering(0, version)
        }
        self._own.remove_all_but([f"{self.folder}/{name}" for name in active_folders])
        super()._add(
            merged.sortWithinPartitions(self._order) if self._order else merged, version
        )

    def _covering(self, since: int, before: int) -> list[str]:
        versions, folders = self.versions(), []
        while before > since:
            folders.append(versions[before - 1])
            before &= before - 1
        return folders


class PartitionOverwriteTable(BatchTable):
    """A table whose `write` atomically overwrites the partitions present in the input.

    Unlike Spark's dynamic partition overwrite, it deletes no files, so concurrent readers are
    unaffected and the new rows can be derived from the existing ones.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partition_column: str
    ):
        super().__init__(spark, folder, schema, [partition_column])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version of each partition, prior to version `before` if given."""
        latest_partitions = {
            posixpath.basename(partition_path): partition_path
            for folder in self._folders(0, before)
            for partition_path in files.glob(self.spark, f"{folder}/*=*")
        }
        return self._load(list(latest_partitions.values())).select(self.columns)


class KeyedTable(BatchTable):
    """A merge-on-read table with unique keys. `write` upserts and expects at most one row per key.

    An upsert writes only the changed rows, so its cost is independent of table size; `read`
    merges them with the latest full snapshot. A snapshot is written every `fold_every` versions.
    To delete a key, upsert a tombstone: a row that fails the SQL predicate `live`. Snapshots are
    sorted by `cluster_by` to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        live: str = "true",
        fold_every: int = 25,
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema)
        self.keys = list(keys)
        self._live = live
        self._fold_every = fold_every
        self._cluster_by = list(cluster_by)
        self._last_full: str | None = None

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write the rows as a full snapshot at the given version.

        Folders written by this instance before the previous snapshot are deleted.
        That snapshot is retained for concurrent readers and in case this batch is replayed.
        """
        previous_snapshot, self._last_full = self._last_full, self._save(
            rows, version, "full"
        )
        if previous_snapshot:
            self._own.remove_older_than(previous_snapshot)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row for each key, prior to version `before` if given."""
        folders = self._folders(0, before)
        snapshot_indices = (
            i
            for i, folder in enumerate(folders)
            if "-full-" in posixpath.basename(folder)
        )
        folders = folders[max(snapshot_indices, default=0) :]
        rows = self._load(folders[:1]).select(self.columns)
        if folders[1:]:
            changes = self._newest(folders[1:])
            unchanged = join_null_safe(
                rows, changes.select(self.keys), self.keys, "left_anti"
            )
            rows = changes.select(self.columns).unionByName(unchanged)
        return rows.filter(self._live)

    def _add(self, rows: DataFrame, version: int) -> None:
        super()._add(rows, version)
        if version and version % self._fold_every == 0:
            rows = self.read()
            self.replace(
                rows.orderBy(self._cluster_by) if self._cluster_by else rows, version
            )

    def _newest(self, folders: Sequence[str]) -> DataFrame:
        changes = self._load(folders)
        if len(folders) == 1:
            return changes
        value_columns = [column for column in self.columns if column not in self.keys]
        return get_latest_per_key(changes, self.keys, ["batch"], value_columns)
