"""Shard rows using consistent hashing with bounded loads (Mirrokni et al., 2018).

Each shard owns many virtual nodes on the ring. A row maps to the first node clockwise from its key
hash, and probes further clockwise past full shards. All rows in the arc between two adjacent nodes
share a probe sequence, so overflow is resolved from per-arc row counts. The number of arcs is
independent of the data. Hashing, counting and row numbering run in Spark SQL.
"""

import hashlib
from collections import Counter, deque
from collections.abc import Mapping
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.corpus import (
    constant,
    let,
    row_digest,
    unique_column_name,
    store,
    with_row_key,
)
from postpulse.operators.joins import broadcast_if_small
from postpulse.operators.ordered import compute_range_bucket

VIRTUAL_NODES = 256

# Rows with the same key and id are numbered by a single task unless they exceed this count.
_MAX_DUPLICATES = 1000


class ShardRange(NamedTuple):
    """Maps rows from index `first` up to the next range to `shard`, starting at `slot`."""

    first: int
    shard: int
    slot: int


class HashRing:
    """A ring of sorted `points` and their shard `owners`. Adding shards never moves a point."""

    def __init__(self, shards: int, virtual_nodes: int = VIRTUAL_NODES):
        if shards < 1 or virtual_nodes < 1:
            raise ValueError("a ring needs at least one shard and one virtual node")
        self.shards = shards
        nodes = (
            (shard, node) for shard in range(shards) for node in range(virtual_nodes)
        )
        self.points, self.owners = zip(
            *sorted((_hash_virtual_node(*node), node[0]) for node in nodes)
        )

    def place(
        self, arc_counts: Mapping[tuple[int, int], int], slack: float
    ) -> list[ShardRange]:
        """Assign row ranges to shards. Rows are counted and numbered by placement phase and arc.

        Within a phase, all rows probe their primary shard before any row probes its second.
        """
        total = sum(arc_counts.values())
        if slack > 0:
            capacities = [ceil((1 + slack) * total / self.shards)] * self.shards
        else:
            capacities = [
                (total + shard) // self.shards for shard in range(self.shards)
            ]
        phase_queues, start = {}, 0
        for (phase, arc), n_rows in sorted(arc_counts.items()):
            phase_queues.setdefault(phase, deque()).append((arc, start, n_rows))
            start += n_rows
        loads, ranges = [0] * self.shards, []
        for queue in phase_queues.values():
            while queue:
                point, start, n_rows = queue.popleft()
                shard = self.owners[point % len(self.owners)]
                n_assigned = min(n_rows, capacities[shard] - loads[shard])
                if n_assigned:
                    ranges.append(ShardRange(start, shard, loads[shard]))
                    loads[shard] += n_assigned
                if n_assigned < n_rows:
                    queue.append((point + 1, start + n_assigned, n_rows - n_assigned))
        return sorted(ranges)


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: str = "text",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within the shard.

    Shard row counts differ by at most one. With `slack`, a shard may instead exceed the mean by
    that fraction, and fewer rows move when shards or rows are added. Rows with duplicate keys,
    including null, are placed first and share a shard unless such groups alone fill it. Duplicate
    rows each get their own slot. The result is independent of the input partitioning.
    """
    ring = HashRing(shards, virtual_nodes)
    temp_col = unique_column_name(docs, "spot")
    keyed = with_row_key(docs, temp_col, _MAX_DUPLICATES)
    hashed = keyed.withColumn(
        temp_col, F.struct(F.xxhash64(key).alias("hash"), f"{temp_col}.*")
    )
    positions = store(hashed.select(temp_col), "ring-spots")
    position = F.col(temp_col)
    duplicate_keys = (
        positions.groupBy(position.hash.alias("hash"))
        .count()
        .filter("count > 1")
        .select("hash")
    )
    duplicate_keys = broadcast_if_small(store(duplicate_keys, "equal-keys"))

    # Buckets and arcs are both monotonic in position, so grouping by both yields few rows.
    positions = store(
        _with_placement_phase(positions, temp_col, duplicate_keys), "ring-order"
    )
    bucket = (compute_range_bucket(positions, [temp_col]) + 1).alias("slice")
    bucketed = positions.select(
        position.wave, _count_below(list(ring.points), position.hash), bucket
    )
    counts = (
        bucketed.toDF("wave", "arc", "slice").groupBy("wave", "arc", "slice").count()
    )
    arc_counts, bucket_counts = Counter(), Counter()
    for phase, arc, bucket_id, n_rows in counts.collect():
        arc_counts[phase, arc] += n_rows
        bucket_counts[bucket_id] += n_rows
    ranges = ring.place(arc_counts, slack)
    offsets = list(
        accumulate(
            (bucket_counts[n] for n in range(max(bucket_counts, default=0))), initial=0
        )
    )

    sort_key = F.struct(bucket, position.alias("spot"), row_digest().alias("content"))
    with_sort_key = _with_placement_phase(hashed, temp_col, duplicate_keys).withColumn(
        temp_col, sort_key
    )
    row_num = F.row_number().over(Window.partitionBy(position.slice).orderBy(position))
    indexed = with_sort_key.withColumn(
        temp_col, constant(offsets, "array<long>")[position.slice] + row_num - 1
    )
    range_idx = _count_below([r.first for r in ranges], F.col(temp_col) + 1) - 1
    shard = constant([r.shard for r in ranges], "array<int>")[range_idx]
    slot = constant([r.slot - r.first for r in ranges], "array<long>")[
        range_idx
    ] + F.col(temp_col)
    return indexed.withColumns({"shard": shard, "slot": slot}).drop(temp_col)


def _hash_virtual_node(shard: int, node: int) -> int:
    digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def _with_placement_phase(
    df: DataFrame, position_col: str, duplicate_keys: DataFrame
) -> DataFrame:
    """Prepend the phase (`wave`) to the position struct: 0 for duplicate keys, 1 for unique."""
    match_col = unique_column_name(df, "group")
    joined = df.join(
        duplicate_keys.toDF(match_col),
        F.col(position_col).hash == F.col(match_col),
        "left",
    )
    phase = F.isnull(match_col).cast("int").alias("wave")
    return joined.withColumn(position_col, F.struct(phase, f"{position_col}.*")).drop(
        match_col
    )


def _count_below(sorted_values: list[int], value: Column) -> Column:
    """Count the elements of `sorted_values` less than `value`, using binary search."""
    sorted_array = constant(sorted_values, "array<long>")
    steps = F.lit(
        [2**power for power in reversed(range(len(sorted_values).bit_length() or 1))]
    )

    def binary_search(target: Column) -> Column:
        def advance(low: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_array, low + step - 1) < target, low + step
            ).otherwise(low)

        return F.aggregate(steps, F.lit(0), advance)

    return let(value, binary_search)
