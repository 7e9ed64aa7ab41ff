"""Batch and streaming file readers with explicit schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.times import JSON_TIMESTAMP_OPTIONS
from postpulse.session import configure
from postpulse.storage import files

# Splittable formats that preserve nulls and line breaks.
FILE_FORMATS = ("parquet", "orc", "json")

# Saturates a large cluster while bounding a batch's shuffle size and the work redone on failure.
BYTES_PER_BATCH = 1 << 40

# By default, Spark ignores a new file whose modification time is a week older than the latest one.
_MAX_FILE_AGE = "36500d"


def read_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a single file or all files in a folder."""
    return configure(spark).read.schema(schema).format(file_format).load(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    tolerate_loss: bool = False,
    file_names: str = "*",
) -> DataFrame:
    """Stream existing and new files that match the `file_names` glob pattern, oldest first.

    Each micro-batch is limited to `files_per_batch` files if set, otherwise to `BYTES_PER_BATCH`.
    Spark skips files that are missing when their batch starts. With `tolerate_loss`, it also skips
    files deleted while the batch runs.
    """
    reader = configure(spark).readStream.schema(schema).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if files.is_file(spark, path):
        # The streaming source accepts a folder or a glob pattern, but not a plain file path.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    return reader.load(
        path,
        ignoreMissingFiles=tolerate_loss,
        pathGlobFilter=file_names,
        maxFileAge=_MAX_FILE_AGE,
    )


def names_up_to(last: str) -> str:
    """Build a glob pattern for file names that sort at or before `last`, without listing them."""
    escaped = [char if char.isalnum() else f"\\{char}" for char in last]
    prefixes = ["".join(escaped[:length]) for length in range(len(last) + 1)]
    less_than_patterns = (
        f"{prefix}[!{next_char}-\uffff]*"
        for prefix, next_char in zip(prefixes, escaped)
    )
    return f"{{{','.join([*less_than_patterns, *prefixes[1:]])}}}"


def append_json_lines(df: DataFrame, folder: str) -> None:
    """Append `df` to a folder as JSON Lines, the format in which fetchers deliver listings."""
    df.write.mode("append").options(**JSON_TIMESTAMP_OPTIONS).json(folder)
