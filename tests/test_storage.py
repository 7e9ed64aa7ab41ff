"""Tests for table storage, the shared workspace and session settings."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postpulse.session import configure, temporary_default_settings
from postpulse.storage import workspace
from postpulse.storage.tables import BatchTable, KeyedTable
from tests.support import get_parquet_mtimes, make_dataframe, collect_sorted_rows

SCHEMA = "key string, value int"


def test_batch_write_is_idempotent(spark, out):
    table = BatchTable(spark, out, SCHEMA)
    for version, rows in [(0, [("a", 1)]), (1, [("a", 2)]), (1, [("a", 2)])]:
        table.write(make_dataframe(spark, rows, SCHEMA), version)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1)]


def test_failed_write_is_not_committed_and_can_be_retried(spark, out):
    table = BatchTable(spark, out, SCHEMA)
    df = spark.range(4).selectExpr("'a' AS key", "id")
    failing_expr = F.when(F.col("id") == 3, F.raise_error("lost executor")).otherwise(0)
    with pytest.raises(Exception, match="lost executor"):
        table.write(df.withColumn("value", failing_expr), 0)
    assert table.last_version() == -1 and table.read().isEmpty()
    table.write(df.withColumn("value", F.lit(1)), 0)
    assert collect_sorted_rows(table.read()) == [("a", 1)] * 4


def test_upserts_with_null_keys_deletes_and_compaction(spark, out):
    table = KeyedTable(
        spark, out, SCHEMA, ["key"], live="NOT value <=> 0", fold_every=3
    )
    batches = [
        {"a": 1, None: 1, "b": 1},
        {None: 2},
        {"a": None, "b": 0},
        {},
        {"b": 5},
        {None: 0},
    ]
    expected = {}
    for batch in batches:
        table.write(make_dataframe(spark, batch.items(), SCHEMA))
        expected = {
            key: value for key, value in (expected | batch).items() if value != 0
        }
        stored_rows = table.read().collect()
        assert len(stored_rows) == len(expected) and dict(stored_rows) == expected


def test_replace_removes_only_snapshots_from_current_run(spark, out):
    KeyedTable(spark, out, SCHEMA, ["key"]).replace(
        make_dataframe(spark, [("a", 0)], SCHEMA), 0
    )
    previous_run_mtimes = get_parquet_mtimes(Path(out))
    table = KeyedTable(spark, out, SCHEMA, ["key"])
    for version in range(1, 5):
        table.replace(make_dataframe(spark, [("b", version)], SCHEMA), version)
    assert collect_sorted_rows(table.read()) == [("b", 4)]
    assert [table.has_version(version) for version in range(5)] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert previous_run_mtimes.items() <= get_parquet_mtimes(Path(out)).items()


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert workspace.allocate_folder(spark, "x").startswith(f"{checkpoint_dir}/x-")
    assert workspace.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_user_settings_take_precedence_over_defaults(spark):
    session = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    session.conf.set(partitions_key, "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    with temporary_default_settings(
        configure(session), {partitions_key: "5", "some.setting": "on"}
    ):
        assert (session.conf.get(partitions_key), session.conf.get("some.setting")) == (
            "3",
            "on",
        )
    assert session.conf.get("some.setting", None) is None
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
