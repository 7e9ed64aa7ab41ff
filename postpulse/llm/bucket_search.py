"""Find similar sets within buckets of any size, without materializing all pairs in a bucket.

Deduplication needs only one match per set, so each pass has a search budget, `effort`: the number
of chunks a set probes in an oversized bucket, and the maximum number of candidates it returns.
Truncated searches are reported, and the caller retries the unresolved sets with a larger budget
until none remain. This preserves recall, and dense clusters resolve in the first passes.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.corpus import store
from postpulse.llm.packed import as_lists, counts_to_bounds, flatten_bytes
from postpulse.operators.joins import broadcast_if_small

CHUNK_ROWS = 2048

_SAMPLES_PER_CHUNK = 64
_GROUP_BYTES = 4 << 20
# Role flags are packed into the low bits of the tile id to avoid shuffling an extra column.
_TARGET, _PROBE, _SEES_PART = 1, 2, 4
_ROLE_BITS = 3


class Candidates(NamedTuple):
    """The (`node`, `partner`) pairs to verify and the (`bucket`, `node`) of truncated searches."""

    pairs: DataFrame
    unfinished: DataFrame


def exact_threshold(similarity: float) -> Fraction:
    """Convert a Jaccard threshold to a fraction so comparisons use exact integer arithmetic."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    return Fraction(similarity).limit_denominator(1_000_000)


def iter_search_budgets() -> Iterator[int]:
    """Yield the search budget for each pass. The first pass sends each row to only one tile."""
    return (32**pass_index for pass_index in count())


def max_match_size(threshold: Fraction, position: Column) -> Column:
    """Return the largest set size that can match a set of `size` from `position` onward.

    This is the positional filter, which reduces to the length filter at position 0.
    """
    size, (numer, denom) = F.col("size").cast("long"), threshold.as_integer_ratio()
    return (
        F.call_function("div", (size - position) * (numer + denom), F.lit(numer)) - size
    )


def find_candidates(
    members: DataFrame, threshold: Fraction, effort: int, chunk_rows: int = CHUNK_ROWS
) -> Candidates:
    """Find lower-ranked candidates that pass the length, positional and bitmap filters.

    Each row of `members` has a `bucket`, a `node`, the `size` and `bitmap` of its set, `largest`
    (the maximum size of a match), `probing` (whether to search for a match), and an optional
    `rank` that defaults to `node`.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_tiles(rows, threshold, effort) for rows in _rebatch_by_tile(batches)
        )

    # Tiles with colliding keys are searched together, which can only add candidates.
    tile_key = F.col("bucket").bitwiseXOR(F.shiftright("tile", _ROLE_BITS))
    tiles = (
        _deal_tiles(members, effort, chunk_rows)
        .repartition(tile_key)
        .sortWithinPartitions(tile_key)
    )
    results = tiles.mapInArrow(
        search, "bucket long, node long, partners array<long>, cut boolean"
    )
    by_node = results.groupBy("node").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("partners")))).alias(
            "partners"
        ),
        F.collect_set("bucket").alias("buckets"),
        F.collect_set(F.when(F.col("cut"), F.col("bucket"))).alias("cut_short"),
    )
    selected = F.slice("partners", 1, F.least(F.size("partners"), F.lit(effort))).alias(
        "partners"
    )
    unfinished = F.when(F.size("partners") > effort, F.col("buckets")).otherwise(
        F.col("cut_short")
    )
    candidates = store(
        by_node.select("node", selected, unfinished.alias("buckets")), "candidates"
    )
    return Candidates(
        candidates.select("node", F.explode("partners").alias("partner")),
        candidates.select(F.explode("buckets").alias("bucket"), "node"),
    )


def verify_pairs(
    pairs: DataFrame, texts: DataFrame, shingle: int, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity over word shingles meets the threshold.

    `texts` must contain the `text` of every `node` that appears in a pair.
    """
    numer, denom = threshold.as_integer_ratio()

    def to_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(min(shingle, len(words))))))

    def meets_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap * denom >= numer * (len(left) + len(right) - overlap)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                batch[side].cast(pa.binary()).to_pylist() for side in ("text", "other")
            )
            is_similar = list(
                map(meets_threshold, map(to_shingles, left), map(to_shingles, right))
            )
            yield batch.select(["node", "partner"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    partner_texts = texts.select(
        F.col("node").alias("partner"), F.col("text").alias("other")
    )
    text_pairs = pairs.join(partner_texts, "partner").join(
        texts.select("node", "text"), "node"
    )
    return text_pairs.mapInArrow(verify, "node long, partner long")


def _deal_tiles(members: DataFrame, effort: int, chunk_rows: int) -> DataFrame:
    """Split oversized buckets into tiles, each pairing a chunk of targets with a lane of probes.

    A lane is a hash partition of a chunk's probes. Each member is replicated as a target to every
    lane of its chunk, and as a probe to its own lane of that chunk and the next few. Bucket sizes
    are estimated from a sample and affect only how the work is partitioned.
    """
    sample_rate = min(1.0, _SAMPLES_PER_CHUNK / chunk_rows)
    sampled = members.select("bucket", "probing").sample(sample_rate, seed=0)
    bucket_sizes = sampled.groupBy("bucket").agg(
        F.ceil(F.count("*") / (sample_rate * chunk_rows)).alias("chunks"),
        (F.count_if("probing") / (sample_rate * chunk_rows)).alias("probes"),
    )
    chunks = F.col("chunks")
    lanes = F.col("lanes")
    step = F.col("step")
    probed_chunks = F.least(chunks, F.lit(effort))
    required_lanes = F.greatest(
        F.ceil(F.col("probes") * probed_chunks / chunks), F.lit(1)
    )
    oversized = bucket_sizes.filter(chunks > 1).select(
        "bucket", chunks, required_lanes.alias("lanes")
    )

    with_sizes = members.join(
        broadcast_if_small(store(oversized, "crowded")), "bucket", "left"
    )
    last_step = lanes - 1 + F.when(F.col("probing"), probed_chunks - 1).otherwise(0)
    replicated = with_sizes.fillna(1, ["chunks", "lanes"]).withColumn(
        "step", F.explode(F.sequence(F.lit(0), last_step))
    )
    chunk = F.pmod(F.xxhash64("bucket", "node"), chunks) + F.greatest(
        step - lanes + 1, F.lit(0)
    )
    lane = F.pmod(F.xxhash64("node"), lanes) + F.least(step, lanes)
    roles = {
        _TARGET: step < lanes,
        _PROBE: F.col("probing") & ((step == 0) | (step >= lanes)),
        _SEES_PART: chunks > effort,
    }
    tile = F.shiftleft(chunk % chunks * lanes + lane % lanes, _ROLE_BITS)
    tile += sum(flag * condition.cast("int") for flag, condition in roles.items())
    return replicated.withColumn("tile", tile).drop(
        "probing", "chunks", "lanes", "step"
    )


def _tile_keys(rows: pa.RecordBatch) -> np.ndarray:
    return rows["bucket"].to_numpy() ^ (rows["tile"].to_numpy() >> _ROLE_BITS)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of a few megabytes without splitting a tile."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        keys = _tile_keys(batch)
        last_tile_start = int(np.searchsorted(keys, keys[-1]))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _GROUP_BYTES and last_tile_start:
            yield pa.concat_batches([*buffered, batch[:last_tile_start]])
            buffered = []
            buffered_bytes = 0
            batch = batch[last_tile_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _search_tiles(
    rows: pa.RecordBatch, threshold: Fraction, effort: int
) -> pa.RecordBatch:
    """Scan the size-compatible targets in each probe's tile, stopping at `effort` candidates.

    Return one row per probe that found candidates (`partners`) or was truncated (`cut`).
    """
    numer, denom = threshold.as_integer_ratio()
    keys = _tile_keys(rows)
    rank_column = "rank" if "rank" in rows.schema.names else "node"
    tile = np.cumsum(np.diff(keys, prepend=keys[0]) != 0) << 32
    rows = rows.take(
        np.lexsort((rows[rank_column].to_numpy(), tile + rows["size"].to_numpy()))
    )
    bucket, node, rank, size, max_size, role = (
        rows[name].to_numpy().astype(np.int64, copy=False)
        for name in ("bucket", "node", rank_column, "size", "largest", "tile")
    )
    bitmaps = flatten_bytes(rows["bitmap"])[0].view(np.uint64).reshape(len(rows), -1)

    targets = np.flatnonzero(role & _TARGET)
    probes = np.flatnonzero(role & _PROBE)
    target_keys = (tile + size)[targets]
    cursor = np.searchsorted(target_keys, (tile - (-size * numer // denom))[probes])
    stop = np.searchsorted(
        target_keys, (tile + max_size.clip(0, 2**32 - 1))[probes], side="right"
    )
    match_counts = np.zeros(len(rows), np.int64)
    truncated = (role & _PROBE > 0) & (role & _SEES_PART > 0)
    pairs = [np.zeros((2, 0), np.int64)]
    while len(active := np.flatnonzero(cursor < stop)):
        probes = probes[active]
        cursor = cursor[active]
        stop = stop[active]
        right = targets[cursor]
        eligible = np.flatnonzero(
            (rank[right] < rank[probes]) & (max_size[right] >= size[probes])
        )
        left, right = probes[eligible], right[eligible]
        hamming = np.bitwise_count(bitmaps.take(left, 0) ^ bitmaps.take(right, 0)).sum(
            1, np.int64
        )
        is_candidate = hamming * (denom + numer) <= (denom - numer) * (
            size[left] + size[right]
        )
        eligible = eligible[is_candidate]
        left = left[is_candidate]
        pairs.append(np.stack([left, right[is_candidate]]))
        match_counts[left] += 1
        cursor += 1
        at_limit = eligible[
            (match_counts[left] >= effort) & (cursor[eligible] < stop[eligible])
        ]
        truncated[probes[at_limit]] = True
        stop[at_limit] = 0

    left, right = np.concatenate(pairs, axis=1)
    emitted = np.flatnonzero(truncated | (match_counts > 0))
    partners = as_lists(
        node[right[np.argsort(left, kind="stable")]],
        counts_to_bounds(match_counts[emitted]),
    )
    return pa.record_batch(
        {
            "bucket": bucket[emitted],
            "node": node[emitted],
            "partners": partners,
            "cut": truncated[emitted],
        }
    )
