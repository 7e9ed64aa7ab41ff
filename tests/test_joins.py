"""Tests for join helper results and broadcast versus shuffle strategy selection."""

import re
from unittest.mock import patch

import pytest

from postpulse.operators.joins import (
    RepeatedJoin,
    broadcast_if_small,
    fits_broadcast,
    join_null_safe,
)
from postpulse.session import temporary_settings
from postpulse.storage.workspace import checkpoint
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, max_rows, is_broadcast):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast


def test_oversized_keys_are_not_broadcast(spark):
    assert not fits_broadcast(
        spark.range(40).selectExpr("repeat(string(id % 10), 1000000)")
    )


def test_null_safe_join_matches_null_keys(spark):
    left = make_dataframe(spark, [(None, 1), ("a", 2)], "key string, left int")
    right = make_dataframe(spark, [(None, 3), ("b", 4)], "key string, right int")
    joined = join_null_safe(left, right, ["key"], "full")
    assert collect_sorted_rows(joined) == [(None, 1, 3), ("a", 2, None), ("b", None, 4)]


@pytest.mark.parametrize(
    ("max_keys", "shuffled"), [(1000, []), (5, [{"key", "value"}])]
)
def test_repeated_join_shuffles_at_most_lookup_side(spark, max_keys, shuffled):
    df = checkpoint(
        spark.range(900).selectExpr("IF(id < 300, 0, id DIV 2) AS key", "id")
    )
    key_counts = checkpoint(df.groupBy("key").count())
    lookup = key_counts.filter("key != 200").selectExpr("key", "key * 7 AS value")
    with patch.object(spark.conf, "set") as mock_conf_set:
        joined = RepeatedJoin(df, key_counts, max_keys).to(lookup)
    mock_conf_set.assert_not_called()
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(joined)
    )
    assert [
        set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
    ] == shuffled
    assert collect_sorted_rows(joined) == collect_sorted_rows(df.join(lookup, "key"))
