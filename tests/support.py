"""Test data builders and assertion helpers. All posts and names are synthetic."""

import io
import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from postpulse.sources.logs import ArchiveLog
from postpulse.storage.tables import BatchTable

BASE_TIME = datetime(2024, 11, 1)
LEXICON = {
    "good": 5000,
    "great": 10000,
    "bad": -5000,
    "awful": -10000,
    "plain": 0,
    "schön": 3000,
}

# Maps DuckDB type names to Spark's where they differ. DuckDB widens integer sums to HUGEINT.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "BLOB": "binary",
}

_ids = count(1)


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from `BASE_TIME`, e.g. `at(hours=2)`."""
    return BASE_TIME + timedelta(**offset)


def epoch(timestamp: datetime) -> float:
    """Convert a UTC timestamp to epoch seconds."""
    return timestamp.replace(tzinfo=UTC).timestamp()


def message(
    payload: dict | bytes | None, topic: str = "posts_drask_Town", **position
) -> dict:
    """Build a broker record. By default, the offset and append time increase with each call."""
    message_id = next(_ids)
    return {
        "message_id": message_id,
        "topic": topic,
        "partition_no": 0,
        "offset_no": message_id,
        "appended_at": at(seconds=message_id),
        "msg_value": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
        **position,
    }


def make_listing(post_id: str, title: str | None, **overrides) -> dict:
    """Build a listing row representing one fetched snapshot of a post."""
    defaults = {
        "run_id": 1,
        "community": "Town",
        "fetched_at": BASE_TIME,
        "created_utc": epoch(BASE_TIME),
    }
    return {"id": post_id, "title": title, "author": "ana", **defaults, **overrides}


def tokenize_text(text: str | None) -> list[str]:
    """Split text into lowercase words without using Spark."""
    return regex.findall(r"\p{L}+", (text or "").lower())


def compute_expected_sentiment(text: str | None) -> float:
    """Compute the reference sentiment score from `LEXICON` without using Spark."""
    scores = [LEXICON[word] for word in tokenize_text(text) if word in LEXICON]
    return sum(scores) / len(scores) / 10_000 if scores else 0.0


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing columns are set to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(
    folder: Path, parts: int | None = None, **tables: Iterable[dict | tuple]
) -> str:
    """Write each forum table as a single Parquet file or a directory of `parts` files.

    Tables that are not provided are written empty.
    """
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(
            tables.get(name, ()), schema.replace(" timestamp", " timestamp_ntz")
        )
        path = folder / f"{name}.parquet"
        if parts:
            path.mkdir()
            for part in range(parts):
                pq.write_table(table[part::parts], path / f"part-{part}.parquet")
        else:
            pq.write_table(table, path)
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every Parquet file under `folder`, keyed by path."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


class AppendableLog(ArchiveLog):
    """An archive log that tests can append to, one message file at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        super().__init__(spark, str(folder), files_per_batch=1)

    def add(self, *messages: dict) -> Path:
        """Write the messages to a new file, which a stream reads as one micro-batch."""
        file_id = next(_ids)
        path = Path(self.path, f"{file_id}.parquet")
        pq.write_table(make_arrow_table(messages, MESSAGE_SCHEMA), path)
        os.utime(path, (epoch(at(seconds=file_id)),) * 2)
        return path


@contextmanager
def crash_after_write(table: BatchTable) -> Iterator[None]:
    """Inject a crash between a batch write and its checkpoint commit; expect the stream to fail."""
    original_write = table.write

    def write_then_crash(batch_df: DataFrame, version: int) -> None:
        original_write(batch_df, version)
        raise RuntimeError("crash made up for the test")

    with patch.object(table, "write", write_then_crash):
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return conn


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, rows: list[Sequence] | None = None
) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result.

    Pass `rows` to reuse rows that have already been collected.
    """
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        expected_types = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        )
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(df.collect() if rows is None else rows, expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that rounding error cannot reorder rows."""
    exact_values = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]
