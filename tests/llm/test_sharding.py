"""Tests for consistent-hash sharding: load balance, data movement and slot assignment."""

from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from postpulse.llm.sharding import HashRing, ShardRange, assign_shards
from tests.support import collect_sorted_rows


def make_numbered_docs(spark, num_rows):
    return spark.range(num_rows).selectExpr("id AS doc_id", "string(id) AS text")


def assert_shards_balanced_and_contiguous(sharded_df, num_shards, num_rows):
    shard_slots = (
        sharded_df.groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect()
    )
    assert {shard for shard, _ in shard_slots} <= set(range(num_shards))
    assert all(slots == list(range(len(slots))) for _, slots in shard_slots)
    counts = [len(slots) for _, slots in shard_slots] + [0] * (
        num_shards - len(shard_slots)
    )
    assert sum(counts) == num_rows and max(counts) - min(counts) <= 1


def test_overflow_moves_clockwise_after_primary_shard_assignment():
    ring = HashRing(3, virtual_nodes=1)
    first, second, third = ring.owners
    ranges = ring.place({(1, 0): 7, (1, 1): 2}, slack=0)
    assert ranges == [
        ShardRange(0, first, 0),
        ShardRange(3, second, 2),
        ShardRange(4, third, 0),
        ShardRange(7, second, 0),
    ]


@pytest.mark.parametrize("rows, shards", [(3, 8), (5003, 8), (700, 1)])
def test_shard_sizes_differ_by_at_most_one(spark, rows, shards):
    assert_shards_balanced_and_contiguous(
        assign_shards(make_numbered_docs(spark, rows), shards), shards, rows
    )


def test_keys_stay_on_primary_shard_with_spare_capacity(spark):
    ring = HashRing(8)
    sharded_df = assign_shards(make_numbered_docs(spark, 2000), 8, slack=1).withColumn(
        "at", F.xxhash64("text")
    )
    for key_hash, shard in collect_sorted_rows(sharded_df, "at", "shard"):
        assert (
            shard == ring.owners[bisect_left(ring.points, key_hash) % len(ring.points)]
        )


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    docs_df = make_numbered_docs(spark, 9000)
    original_rows = collect_sorted_rows(assign_shards(docs_df, 8))
    assert original_rows == collect_sorted_rows(
        assign_shards(docs_df.repartition(7), 8)
    )
    resharded_rows = collect_sorted_rows(assign_shards(docs_df, 9))
    assert (
        1000
        <= sum(old[2] != new[2] for old, new in zip(original_rows, resharded_rows))
        < 1600
    )


def test_duplicate_texts_share_a_shard(spark):
    docs_df = make_numbered_docs(spark, 4000).withColumn(
        "text", F.expr("if(doc_id < 1000, doc_id % 200, text)")
    )
    sharded_df = assign_shards(docs_df, 8)
    assert sharded_df.select("text", "shard").distinct().count() == 3200
    assert_shards_balanced_and_contiguous(sharded_df, 8, 4000)


def test_shards_stay_balanced_with_skewed_key_and_duplicate_ids(spark):
    docs_df = make_numbered_docs(spark, 4000).union(
        spark.range(2000).selectExpr("7L", "'same'")
    )
    assert_shards_balanced_and_contiguous(assign_shards(docs_df, 8), 8, 6000)
