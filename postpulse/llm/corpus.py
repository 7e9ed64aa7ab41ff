"""Shared DataFrame helpers for corpus operators: word splitting, row keys and materialization."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.joins import broadcast_if_small
from postpulse.operators.ordered import with_running_sum
from postpulse.session import configure, temporary_default_settings
from postpulse.storage.workspace import checkpoint, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame in the shared workspace and clean up its shuffle files."""
    with temporary_default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it repeatedly."""
    return F.transform(F.array(value), body)[0]


def constant(value: object, data_type: str) -> Column:
    """Convert a list or dict to a single literal that Spark builds once rather than per row."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def row_digest() -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tiebreaker."""
    return F.xxhash64(F.struct("*").cast("string"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_row_key(docs: DataFrame, key_col: str, max_rows_per_key: int = 1) -> DataFrame:
    """Add a unique, non-null row key: a struct of `id` and `repeat` that sorts in document order.

    Rows with a duplicate id are numbered in `repeat` by content hash. If an id has no more than
    `max_rows_per_key` rows, they share a key instead. When ids are unique, this costs a single
    scan of the id column.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    default_key = F.struct(doc_id.alias("id"), F.lit(0).cast("long").alias("repeat"))
    duplicates = (
        docs.groupBy(doc_id.alias(key_col))
        .count()
        .filter(F.col("count") > max_rows_per_key)
    )
    if not duplicates.count():
        return docs.withColumn(key_col, default_key)

    duplicate_ids = broadcast_if_small(
        store(duplicates.select(key_col), "repeated-ids")
    )
    duplicate_rows = docs.join(
        duplicate_ids, doc_id == F.col(key_col), "left_semi"
    ).select(
        F.struct("*").alias("row"),
        doc_id.alias("id"),
        row_digest().alias("content"),
        F.monotonically_increasing_id().alias("serial"),
    )
    numbered = with_running_sum(
        checkpoint(duplicate_rows), ["id"], ["content", "serial"], F.lit(1)
    )
    row_key = F.struct("id", (F.col("so_far") - 1).alias("repeat"))
    other_rows = docs.join(
        duplicate_ids, doc_id == F.col(key_col), "left_anti"
    ).withColumn(key_col, default_key)
    return other_rows.union(numbered.select("row.*", row_key.alias(key_col)))


def join_results(
    docs: DataFrame, key_col: str, results: DataFrame, narrow: bool = True
) -> DataFrame:
    """Replace the row key in `key_col` with the matching `results` row as a struct, or null.

    `results` must be materialized and have at most one row per `place`. If `narrow` is set, it is
    measured and broadcast when small enough. Otherwise the join shuffles the documents.
    """
    result_col = unique_column_name(docs, "found")
    values = F.struct(*(column for column in results.columns if column != "place"))
    lookup = results.select(F.col("place").alias(key_col), values.alias(result_col))
    joined = docs.join(
        broadcast_if_small(lookup) if narrow else lookup, key_col, "left"
    )
    return joined.drop(key_col).withColumnRenamed(result_col, key_col)
